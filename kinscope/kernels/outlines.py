"""Compact sketches (outlines) of sparse vectors, whose dot products are upper bounds on cosine similarity.

Dimensions are hashed into groups, and each group is represented by its norm, rounded up.
By the Cauchy-Schwarz inequality, this can only increase a dot product.
"""

from itertools import product

import numpy as np
import pyarrow as pa

from kinscope.kernels.matrices import (
    SparseRows,
    flatten_values,
    list_starts_and_lengths,
    squared_norm_fractions,
)
from kinscope.kernels.scoring import (
    LEFT,
    RIGHT,
    PREFILTER_MARGIN,
    iter_group_batches,
    chunk_rows,
)

_GROUPS = 128
# Each norm is quantized to 4 bits. One extra byte per vector stores the scale factor.
_QUANTIZATION_LEVELS = 15
_STEP_UNIT = 1 / (_QUANTIZATION_LEVELS * 250)
_SKETCH_TYPE = pa.binary(1 + _GROUPS // 2)

# Comparing this many earlier buckets by position resolves most pairs without a full search.
_LEADING_POSITIONS = 2


def outlines_of(hashes: pa.Array, weights: pa.Array) -> pa.Array:
    """Build a quantized sketch of each vector from its dimension hashes and weights."""
    n_rows = len(hashes)
    keys = (
        np.repeat(np.arange(n_rows), list_starts_and_lengths(hashes)[1]) * _GROUPS
        + flatten_values(hashes) % _GROUPS
    )
    norms = np.sqrt(
        np.bincount(
            keys, squared_norm_fractions(weights, np.multiply)[1], n_rows * _GROUPS
        )
    ).reshape(-1, _GROUPS)
    scales = (
        np.floor(norms.max(axis=1, keepdims=True) / (_QUANTIZATION_LEVELS * _STEP_UNIT))
        + 1
    )
    levels = np.ceil(norms / (scales * _STEP_UNIT)).clip(max=_QUANTIZATION_LEVELS)
    packed = np.hstack([scales, levels[:, ::2] * 16 + levels[:, 1::2]]).astype(np.uint8)
    return pa.Array.from_buffers(
        _SKETCH_TYPE, n_rows, [None, pa.py_buffer(packed.tobytes())]
    ).cast(pa.binary())


def may_match(rows: pa.Table, tile_ids: np.ndarray, threshold: float) -> np.ndarray:
    """Flag rows whose ``outline`` sketch allows a match within their tile.

    Pairs that share an earlier bucket are excluded. ``rows`` must contain complete tiles.
    """
    packed = np.frombuffer(b"".join(rows["outline"].to_numpy()), np.uint8).reshape(
        len(rows), -1
    )
    side = rows["side"].to_numpy()
    leading = _leading_buckets(rows)
    earlier = SparseRows(rows["earlier_buckets"])
    is_candidate = np.zeros(len(rows), dtype=bool)
    non_singleton_rows = np.flatnonzero(np.bincount(tile_ids)[tile_ids] > 1)
    for batch in iter_group_batches(tile_ids[non_singleton_rows], non_singleton_rows):
        batch = non_singleton_rows[batch]
        sides = (
            [
                (chunk, _unpack_norms(packed[chunk]))
                for chunk in chunk_rows(batch[side[batch] != other_side])
            ]
            for other_side in (RIGHT, LEFT)
        )
        for (left, left_norms), (right, right_norms) in product(*sides):
            if is_candidate[left].all() and is_candidate[right].all():
                continue
            i, j = np.divmod(
                np.flatnonzero(
                    left_norms @ right_norms.T >= threshold - PREFILTER_MARGIN
                ),
                len(right),
            )
            a, b = left[i], right[j]
            is_new_pair = (a != b) & (tile_ids[a] == tile_ids[b])
            for bucket, has_bucket in leading:
                is_new_pair &= ~(
                    has_bucket[a] & has_bucket[b] & (bucket[a] == bucket[b])
                )
            is_new_pair[is_new_pair] = ~earlier.share_dimension(
                a[is_new_pair], b[is_new_pair]
            )
            is_candidate[a[is_new_pair]] = is_candidate[b[is_new_pair]] = True
    return is_candidate


def _unpack_norms(packed: np.ndarray) -> np.ndarray:
    return np.hstack([packed[:, 1:] >> 4, packed[:, 1:] & 15]) * (
        packed[:, :1] * np.float32(_STEP_UNIT)
    )


def _leading_buckets(rows: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return per-row buckets and a validity mask for each leading position of ``earlier_buckets``."""
    starts, lengths = list_starts_and_lengths(rows["earlier_buckets"])
    buckets = flatten_values(rows["earlier_buckets"])
    offsets = range(min(lengths.max(), _LEADING_POSITIONS))
    return [
        (buckets.take(starts + offset, mode="clip"), lengths > offset)
        for offset in offsets
    ]
