"""Prefix-filter bucket assignment for batches of sparse vectors. See ``operators.filing`` for the rationale."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinscope.kernels.matrices import (
    flatten_values,
    list_starts_and_lengths,
    concat_ranges,
)

# Extra slack, as a fraction of the squared norm, so floating-point error cannot shorten a prefix.
_SAFETY_MARGIN = 1e-6
# Combines the hashes of a bucket's dimensions. Any large odd number works.
_HASH_MULTIPLIER = 6364136223846793005


class DimensionOrder(NamedTuple):
    """The sorted ``hashes`` of shared dimensions and their frequency ``ranks`` (1 is the rarest).

    Unlisted dimensions have rank 0. If ``is_complete`` is true, no two vectors share an unlisted dimension.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    is_complete: bool

    def ranks_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=np.int64)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.ranks[indices], 0)


class Postings(NamedTuple):
    """Inverted index entries sorted by ``row``, each with a ``bucket`` and the ``parent`` it was split from (or 0).

    ``is_unfiled`` has one flag per vector, set if it was not indexed because it exceeds the bucket limit.
    """

    row: np.ndarray
    bucket: np.ndarray
    parent: np.ndarray
    is_unfiled: np.ndarray


def prefix_postings(
    hashes: pa.Array,
    fractions: np.ndarray,
    slack: np.ndarray,
    order: DimensionOrder,
    split_buckets: np.ndarray,
    max_buckets: float,
) -> Postings:
    """Index each vector under every dimension that could be the first it shares with a matching vector.

    ``fractions`` holds each entry's fraction of its vector's squared norm, and ``slack`` is the
    fraction that a match may lack. Each bucket in ``split_buckets`` is replaced by one sub-bucket per
    dimension that could be shared next. The position after a vector's last dimension is a sentinel
    for no further shared dimensions. Vectors that need more than ``max_buckets`` buckets get none.
    """
    starts, lengths = list_starts_and_lengths(hashes)
    ends, rows = starts + lengths, np.arange(len(starts))
    entry_rows = np.repeat(rows, lengths)
    dims = flatten_values(hashes)
    ranks = order.ranks_of(dims)
    rarest_first = np.argsort(
        entry_rows * (len(order.hashes) + 1) + ranks, kind="stable"
    )
    dims = np.append(dims[rarest_first], 0)
    fractions = fractions[rarest_first]
    prefix_sums = np.concatenate([[0], np.cumsum(fractions)])

    scan_starts = starts + order.is_complete * np.bincount(
        entry_rows[ranks == 0], minlength=len(rows)
    )
    limit, bucket = prefix_sums[starts] + slack + _SAFETY_MARGIN, np.zeros(
        len(rows), dtype=np.int64
    )
    posting_batches = []
    bucket_counts = np.zeros(len(rows))
    while len(rows):
        counts = np.maximum(
            np.minimum(np.searchsorted(prefix_sums, limit), ends[rows] + 1)
            - scan_starts,
            0,
        )
        bucket_counts += np.bincount(rows, counts, len(bucket_counts))
        counts[bucket_counts[rows] > max_buckets] = 0
        positions = concat_ranges(scan_starts, counts)
        rows, limit, parent = (
            np.repeat(values, counts) for values in (rows, limit, bucket)
        )
        is_end = positions == ends[rows]
        bucket = (
            parent * _HASH_MULTIPLIER
            + np.where(is_end, _HASH_MULTIPLIER, dims[positions])
        ) // 2
        needs_split = np.isin(bucket, split_buckets) & ~is_end
        posting_batches.append(np.stack([rows, bucket, parent])[:, ~needs_split])
        rows, bucket, positions = (
            rows[needs_split],
            bucket[needs_split],
            positions[needs_split],
        )
        scan_starts, limit = positions + 1, limit[needs_split] + fractions[positions]
    postings = np.concatenate(posting_batches, axis=1)
    postings = postings[:, bucket_counts[postings[0]] <= max_buckets]
    return Postings(
        *postings[:, np.argsort(postings[0], kind="stable")],
        bucket_counts > max_buckets
    )
