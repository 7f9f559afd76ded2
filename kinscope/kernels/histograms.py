"""Cosine similarity histograms between two blocks of dense vectors, computed in chunks that fit the CPU cache."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinscope.functions.scores import SCORE_SCALE
from kinscope.kernels.matrices import dense_matrix

_CHUNK_ROWS = 384
_BYTE_VALUES = 256


class _VectorChunk(NamedTuple):
    """Vectors scaled so their floored dot products are bin indices, with their multiplicities in ``copies``."""

    scaled: np.ndarray
    transposed: np.ndarray
    copies: np.ndarray
    is_plain: bool


def cosine_histogram(left: pa.Table, right: pa.Table | None, bins: int) -> np.ndarray:
    """Count pairs per cosine bin between ``left`` and ``right``, or within ``left`` if ``right`` is None.

    The tables need ``weights`` and ``copies`` columns. Bins have equal width over [0, 1], and
    out-of-range scores are clipped to the first or last bin.
    """
    counts = np.zeros(bins + 1, dtype=np.int64)
    # When bin indices fit in a byte, count two adjacent indices as a single 16-bit value.
    packed_counts = np.zeros(
        (min(bins + 1, _BYTE_VALUES), _BYTE_VALUES), dtype=np.int64
    )
    left_chunks = _pieces(left, bins)
    right_chunks = left_chunks if right is None else _pieces(right, bins)
    for chunk_idx, a in enumerate(left_chunks):
        for b in right_chunks[chunk_idx if right is None else 0 :]:
            scores = a.scaled @ b.transposed
            if (
                a.is_plain
                and b.is_plain
                and a is not b
                and bins < _BYTE_VALUES
                and scores.size % 2 == 0
            ):
                packed_bins = scores.astype(np.uint8).reshape(-1).view(np.uint16)
                packed_counts += np.bincount(
                    packed_bins, minlength=packed_counts.size
                ).reshape(packed_counts.shape)
            else:
                pair_counts = np.outer(a.copies, b.copies)
                pair_counts = np.triu(pair_counts, 1) if a is b else pair_counts
                np.add.at(
                    counts,
                    scores.clip(0, bins).astype(np.intp).ravel(),
                    pair_counts.ravel(),
                )
    counts[: len(packed_counts)] += (
        packed_counts.sum(axis=1) + packed_counts.sum(axis=0)[: len(packed_counts)]
    )
    counts[bins - 1] += counts[bins]
    return counts[:bins]


def _pieces(rows: pa.Table, bins: int) -> list[_VectorChunk]:
    """Split rows into chunks of scaled vectors, dropping those that cannot be normalized.

    Rows with no duplicates and no negative weights (``is_plain``) are chunked separately.
    """
    with np.errstate(all="ignore"):
        matrix = dense_matrix(rows["weights"])
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_finite = np.isfinite(unit_vectors).all(axis=1)
    unit_vectors = unit_vectors[is_finite]
    copies = rows["copies"].to_numpy()[is_finite]
    # The extra column adds half a quantization step to each dot product, rounding it to nine decimal places.
    scaled = np.column_stack(
        [unit_vectors, np.full(len(unit_vectors), np.sqrt(0.5 / SCORE_SCALE))]
    ) * np.sqrt(bins)
    plain_mask = (copies == 1) & (unit_vectors >= 0).all(axis=1)
    chunks = []
    for is_plain in (True, False):
        row_indices = np.flatnonzero(plain_mask == is_plain)
        for start, end in pairwise(
            [*range(0, len(row_indices), _CHUNK_ROWS), len(row_indices)]
        ):
            chunk_rows = row_indices[start:end]
            chunks.append(
                _VectorChunk(
                    scaled[chunk_rows],
                    scaled[chunk_rows].T.copy(),
                    copies[chunk_rows],
                    is_plain,
                )
            )
    return chunks
