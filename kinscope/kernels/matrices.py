"""Conversions between Arrow list columns and matrices, and pairwise dot products of their rows."""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Use dense multiplication for columns that contribute to more than this fraction of the output cells.
_DENSITY_THRESHOLD = 1 / 200
_DENSE_COLUMNS_PER_BATCH = 2048
_PRODUCTS_PER_BATCH = 1 << 22
_SKETCH_WIDTH = 128

# Combines two vectors' weights for one dimension into its contribution to their dot product.
Overlap = Callable[[np.ndarray, np.ndarray], np.ndarray]


def dense_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_values(lists).astype(np.float64, copy=False).reshape(len(lists), -1)


def list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return ragged_column(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def ragged_column(
    lengths: np.ndarray,
    values: np.ndarray | pa.Array,
    is_null: np.ndarray | None = None,
) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if is_null is None else pa.array(is_null)
    )


def list_starts_and_lengths(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's start offset in the flattened values, and its length."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.cumsum(lengths) - lengths, lengths


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def squared_norm_fractions(
    weights: pa.Array, overlap: Overlap
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's squared norm and each element's fraction of it (0 where undefined)."""
    row_indices = np.repeat(
        np.arange(len(weights)), list_starts_and_lengths(weights)[1]
    )
    with np.errstate(all="ignore"):
        contributions = overlap(flatten_values(weights), flatten_values(weights))
        squared_norms = np.bincount(row_indices, contributions, len(weights))
        return squared_norms, np.nan_to_num(contributions / squared_norms[row_indices])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def ranks(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return zero-based dense ranks, with strings ordered by code point and nulls last."""
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int32) - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


class Entries(NamedTuple):
    """The non-zero entries of a matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def take(self, indices: np.ndarray) -> "Entries":
        return Entries(self.row[indices], self.column[indices], self.value[indices])

    def within(self, column_mask: np.ndarray) -> "Entries":
        """Return the entries in the columns selected by ``column_mask``."""
        return self.take(np.flatnonzero(column_mask[self.column]))

    def dense(self, n_rows: int, columns: np.ndarray, n_cols: int) -> np.ndarray:
        """Return the selected ``columns``, out of ``n_cols`` in total, as a dense matrix."""
        column_map = np.full(n_cols, len(columns), dtype=np.int32)
        column_map[columns] = np.arange(len(columns))
        matrix = np.zeros((n_rows, len(columns) + 1))
        matrix[self.row, column_map[self.column]] = self.value
        return matrix[:, :-1]


class DenseRows:
    """A batch of equal-length dense vectors."""

    def __init__(self, weights: pa.ChunkedArray):
        self.matrix = dense_matrix(weights)
        self.squares = np.einsum("ij,ij->i", self.matrix, self.matrix)

    @cached_property
    def outlines(self) -> np.ndarray:
        """Normalized float32 rows whose dot products are the cosine similarities."""
        return normalize_rows(self.matrix).astype(np.float32)

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the dot product of every ``left`` row with every ``right`` row."""
        return self.matrix[left] @ self.matrix[right].T


class SparseRows:
    """A batch of sparse vectors, given as lists of dimensions (any scalar type) and weights (default 1)."""

    def __init__(
        self,
        dims: pa.ChunkedArray,
        weights: pa.ChunkedArray | None = None,
        overlap: Overlap = np.multiply,
    ):
        self._overlap = overlap
        self.starts, self.lengths = list_starts_and_lengths(dims)
        codes = pc.dictionary_encode(pc.list_flatten(dims).combine_chunks())
        self._width = len(codes.dictionary)
        values = np.ones(len(codes)) if weights is None else flatten_values(weights)
        self._all = Entries(
            np.repeat(np.arange(len(dims)), self.lengths),
            codes.indices.to_numpy().astype(int),
            values,
        )
        with np.errstate(over="ignore"):
            self.squares = np.bincount(
                self._all.row, overlap(values, values), len(dims)
            )

    @cached_property
    def outlines(self) -> np.ndarray:
        """Compact dense sketches whose dot products are upper bounds on the cosine similarities.

        Dimensions are bucketed into a few groups, each represented by its norm. By the Cauchy-Schwarz
        inequality, this can only increase a dot product.
        """
        row, column, value = self._all
        with np.errstate(all="ignore"):
            fractions = value**2 / self.squares[row]
        sums = np.bincount(
            row * _SKETCH_WIDTH + column % _SKETCH_WIDTH,
            fractions,
            len(self.starts) * _SKETCH_WIDTH,
        )
        return np.sqrt(sums.reshape(-1, _SKETCH_WIDTH), dtype=np.float32)

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the dot product of every ``left`` row with every ``right`` row.

        Frequent dimensions use dense matrix multiplication. The rest are accumulated entry by
        entry, so the cost does not grow with the vocabulary size.
        """
        a, b = self._entries(left), self._entries(right)
        # Reindex columns by their last occurrence in ``a``. Columns missing from ``a`` share the last index.
        n_cols = len(a.row) + 1
        column_map = np.full(self._width, n_cols - 1, dtype=np.int32)
        column_map[a.column] = np.arange(n_cols - 1)
        a, b = (
            entries._replace(column=column_map[entries.column].astype(int))
            for entries in (a, b)
        )
        pair_counts = np.bincount(a.column, minlength=n_cols) * np.bincount(
            b.column, minlength=n_cols
        )
        is_dense = (pair_counts > _DENSITY_THRESHOLD * len(left) * len(right)) & (
            self._overlap is np.multiply
        )

        dense_columns = np.flatnonzero(is_dense)
        partial_products = (
            a.dense(len(left), columns, n_cols) @ b.dense(len(right), columns, n_cols).T
            for columns in np.array_split(
                dense_columns, len(dense_columns) // _DENSE_COLUMNS_PER_BATCH + 1
            )
        )
        result = next(partial_products)
        for partial_product in partial_products:
            result += partial_product
        is_sparse = (pair_counts > 0) & ~is_dense
        if is_sparse.any():
            _add_products(
                result, a.within(is_sparse), b.within(is_sparse), self._overlap
            )
        return result

    def share_dimension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check whether each row pair ``(a[i], b[i])`` has a dimension in common."""
        is_shared = np.zeros(len(a), dtype=bool)
        pending = np.flatnonzero((self.lengths[a] > 0) & (self.lengths[b] > 0))
        offset = 0
        while len(pending):
            lookup_keys = (
                b[pending] * self._width
                + self._all.column[self.starts[a[pending]] + offset]
            )
            is_shared[pending] = (
                self._cells.take(np.searchsorted(self._cells, lookup_keys), mode="clip")
                == lookup_keys
            )
            offset += 1
            pending = pending[~is_shared[pending] & (self.lengths[a[pending]] > offset)]
        return is_shared

    @cached_property
    def _cells(self) -> np.ndarray:
        return np.sort(self._all.row * self._width + self._all.column)

    def _entries(self, rows: np.ndarray) -> Entries:
        lengths = self.lengths[rows]
        indices = concat_ranges(self.starts[rows], lengths)
        return Entries(
            np.repeat(np.arange(len(rows)), lengths),
            self._all.column[indices],
            self._all.value[indices],
        )


def _add_products(result: np.ndarray, a: Entries, b: Entries, overlap: Overlap) -> None:
    """Join the entries of ``a`` and ``b`` on column and add each pair's product to ``result`` in place."""
    b = b.take(np.argsort(b.column))
    column_counts = np.bincount(b.column)
    match_counts = column_counts[a.column]
    match_starts = (np.cumsum(column_counts) - column_counts)[a.column]
    for batch in np.array_split(
        np.arange(len(match_counts)), match_counts.sum() // _PRODUCTS_PER_BATCH + 1
    ):
        a_indices = np.repeat(batch, match_counts[batch])
        b_indices = concat_ranges(match_starts[batch], match_counts[batch])
        flat_indices = a.row[a_indices] * result.shape[1] + b.row[b_indices]
        np.add.at(
            result.reshape(-1),
            flat_indices,
            overlap(a.value[a_indices], b.value[b_indices]),
        )


def vector_rows(
    rows: pa.Table, overlap: Overlap = np.multiply
) -> DenseRows | SparseRows:
    """Return a table's vectors: sparse if it has a ``dims`` column alongside ``weights``, otherwise dense."""
    if "dims" in rows.column_names:
        return SparseRows(rows["dims"], rows["weights"], overlap)
    return DenseRows(rows["weights"])
