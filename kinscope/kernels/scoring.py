"""Block-wise scoring of the tiles that Spark has shuffled to a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinscope.functions.scores import SCORE_SCALE
from kinscope.kernels.matrices import DenseRows, Overlap, SparseRows, ranks, vector_rows

# The join side of a row within its tile. Rows marked BOTH are compared with each other.
LEFT, RIGHT, BOTH = 0, 1, 2

NO_MATCH = -np.inf

# Small tiles are batched up to about this many rows; large tiles are split into square blocks of this size.
_ROWS_PER_BATCH = 128
_BLOCK_SIZE = 1024
# Scoring pairs individually is faster than scoring the block if it reads at most this many values per block cell.
_VALUES_PER_CELL = 4

# Bounds computed in single precision may be too low by up to this margin.
PREFILTER_MARGIN = 1e-3

ScoreFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Scoring(NamedTuple):
    """The properties of a similarity measure that a task needs for scoring."""

    score: ScoreFunction
    overlap: Overlap
    is_cosine: bool


class Matches(NamedTuple):
    """Matching pairs, as row indices into the task's table."""

    a: np.ndarray
    b: np.ndarray
    score: np.ndarray
    dot: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Matches":
        return Matches(*(column[indexer] for column in self))


class Block(NamedTuple):
    """The score matrix and match mask for a set of ``left`` rows against a set of ``right`` rows."""

    left: np.ndarray
    right: np.ndarray
    is_match: np.ndarray
    scores: np.ndarray
    dots: np.ndarray

    def mirrored(self) -> "Block":
        return Block(self.right, self.left, self.is_match.T, self.scores.T, self.dots.T)

    def strips(self, target_cells: int) -> Iterator["Block"]:
        """Split the block row-wise into chunks of about ``target_cells`` cells."""
        n_rows = max(1, target_cells // len(self.right))
        for rows in (
            slice(start, start + n_rows) for start in range(0, len(self.left), n_rows)
        ):
            yield Block(
                self.left[rows],
                self.right,
                self.is_match[rows],
                self.scores[rows],
                self.dots[rows],
            )

    def match_scores(self, others: float = NO_MATCH) -> np.ndarray:
        return np.where(self.is_match, self.scores, others)

    def matches(self, mask: np.ndarray | bool = True) -> Matches:
        i, j = np.divmod(np.flatnonzero(self.is_match & mask), len(self.right))
        return Matches(self.left[i], self.right[j], self.scores[i, j], self.dots[i, j])


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantize scores to whole billionths, exactly as ``quantize_score`` does in Spark."""
    return np.floor(scores * SCORE_SCALE + 0.5)


def score_block(
    vectors: DenseRows | SparseRows,
    left: np.ndarray,
    right: np.ndarray,
    candidates: np.ndarray,
    score_fn: ScoreFunction,
    threshold: float | np.ndarray,
) -> Block:
    """Score two sets of rows. Candidate pairs match if their score is finite and at least ``threshold``."""
    with np.errstate(all="ignore"):
        dots = vectors.products(left, right)
        scores = score_fn(
            dots, vectors.squares[left, None], vectors.squares[None, right]
        )
    is_match = candidates & (scores >= threshold) & np.isfinite(scores)
    return Block(left, right, is_match, scores, dots)


def iter_group_batches(
    group_ids: np.ndarray, sort_keys: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the row indices of one large group or several small groups at a time, ordered by ``sort_keys``."""
    sizes = np.bincount(group_ids)
    starts = np.cumsum(sizes) - sizes
    is_batch_start = (np.diff(starts // _ROWS_PER_BATCH, prepend=-1) > 0) | (
        sizes >= _ROWS_PER_BATCH
    )
    for start, end in pairwise([*starts[is_batch_start], len(group_ids)]):
        yield start + np.argsort(sort_keys[start:end], kind="stable")


def chunk_rows(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BLOCK_SIZE] for start in range(0, len(rows), _BLOCK_SIZE)
    ]


class Tiles:
    """Complete tiles of a similarity join, scored lazily, block by block, as a reducer consumes them.

    ``threshold`` is a constant or the name of a column of the left rows. ``symmetric`` indicates a
    self-join, where a match applies to both of its rows. The rows and columns of every block are
    sorted by id.
    """

    def __init__(
        self,
        rows: pa.Table,
        tile: np.ndarray,
        scoring: Scoring,
        threshold: float | str,
        symmetric: bool,
    ):
        self.rows = rows
        self.symmetric = symmetric
        self.id_rank = ranks(rows["id"])
        self._tile = tile
        self._scoring = scoring
        self._side = rows["side"].to_numpy()
        self._vectors = vector_rows(rows, scoring.overlap)
        self._earlier = SparseRows(rows["earlier_buckets"])
        if isinstance(threshold, str):
            self._threshold = rows[threshold].to_numpy()
        else:
            self._threshold = np.full(len(rows), threshold)

    def blocks(self) -> Iterator[Block]:
        """Yield scored blocks that together contain every match exactly once."""
        for left, right in self._block_sides():
            yield from self._block_of(left, right, self._possible(left, right))

    def matches(self) -> Iterator[Matches]:
        """Yield every match in these tiles exactly once.

        With many dense vectors, nearly every row has a neighbour even though few pairs match. So when
        few pairs in a block pass the prefilter, only those pairs are scored.
        """
        n_dims = (
            self._vectors.matrix.shape[1]
            if isinstance(self._vectors, DenseRows)
            else None
        )
        for left, right in self._block_sides():
            prefilter_mask = self._possible(left, right)
            can_score_pairs = n_dims is not None and prefilter_mask is not None
            if (
                can_score_pairs
                and np.count_nonzero(prefilter_mask) * n_dims
                <= _VALUES_PER_CELL * prefilter_mask.size
            ):
                i, j = np.divmod(np.flatnonzero(prefilter_mask), len(right))
                yield self._matches_among(left[i], right[j])
            else:
                yield from (
                    block.matches()
                    for block in self._block_of(left, right, prefilter_mask)
                )

    def directed_blocks(self) -> Iterator[Block]:
        """Yield each block, plus its transpose in a self-join so that both rows of a match appear on the left."""
        for block in self.blocks():
            yield block
            if self.symmetric:
                yield block.mirrored()

    def oriented(self, matches: Matches) -> Matches:
        """In a self-join, put the smaller id of every match first."""
        if not self.symmetric:
            return matches
        a, b = matches.a, matches.b
        swap = self.id_rank[a] > self.id_rank[b]
        return matches._replace(a=np.where(swap, b, a), b=np.where(swap, a, b))

    def _block_sides(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in iter_group_batches(self._tile, self.id_rank):
            side = self._side[batch]
            yield from product(
                chunk_rows(batch[side != RIGHT]), chunk_rows(batch[side != LEFT])
            )

    def _block_of(
        self, left: np.ndarray, right: np.ndarray, prefilter_mask: np.ndarray | None
    ) -> Iterator[Block]:
        """Yield a scored block of the rows with a pair in ``prefilter_mask``, or nothing if it has no candidates."""
        if prefilter_mask is not None:
            left = left[prefilter_mask.any(axis=1)]
            right = right[prefilter_mask.any(axis=0)]
        if len(left) and (candidates := self._candidates(left, right)).any():
            yield self._scored(left, right, candidates)

    def _matches_among(self, a: np.ndarray, b: np.ndarray) -> Matches:
        """Return the matches among the given pairs of dense rows, applying the same rules as ``_candidates``."""
        rank_a, rank_b = self.id_rank[a], self.id_rank[b]
        valid = np.where(self._side[a] == LEFT, rank_a != rank_b, rank_a < rank_b) & (
            self._tile[a] == self._tile[b]
        )
        valid[valid] = ~self._earlier.share_dimension(a[valid], b[valid])
        a, b, vectors = a[valid], b[valid], self._vectors
        with np.errstate(all="ignore"):
            dots = np.einsum("ij,ij->i", vectors.matrix[a], vectors.matrix[b])
            scores = self._scoring.score(dots, vectors.squares[a], vectors.squares[b])
        return Matches(a, b, scores, dots).take(
            (scores >= self._threshold[a]) & np.isfinite(scores)
        )

    def _scored(
        self, left: np.ndarray, right: np.ndarray, candidates: np.ndarray
    ) -> Block:
        """Score the block after pruning rows and columns that have no candidate pair."""
        row_mask = candidates.any(axis=1)
        col_mask = candidates.any(axis=0)
        if not (row_mask.all() and col_mask.all()):
            left = left[row_mask]
            right = right[col_mask]
            candidates = candidates[row_mask].compress(col_mask, axis=1)
        return score_block(
            self._vectors,
            left,
            right,
            candidates,
            self._scoring.score,
            self._threshold[left, None],
        )

    def _possible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray | None:
        """Return the block's prefilter mask from a cheap cosine upper bound, or None if no bound applies."""
        cutoffs = (self._threshold[left, None].clip(-2, 2) - PREFILTER_MARGIN).astype(
            np.float32
        )
        if not (self._scoring.is_cosine and (cutoffs > 0).any()):
            return None
        sketches = self._vectors.outlines
        prefilter_mask = sketches[left] @ sketches[right].T >= cutoffs
        prefilter_mask[
            *np.intersect1d(left, right, assume_unique=True, return_indices=True)[1:]
        ] = False
        return prefilter_mask

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the mask of candidate pairs: different ids, same tile, and no shared earlier bucket."""
        rank_left = self.id_rank[left, None]
        rank_right = self.id_rank[None, right]
        candidates = rank_left < rank_right
        is_left_only = self._side[left] == LEFT
        candidates[is_left_only] = rank_left[is_left_only] != rank_right
        tile_left = self._tile[left, None]
        tile_right = self._tile[None, right]
        if min(tile_left.min(), tile_right.min()) < max(
            tile_left.max(), tile_right.max()
        ):
            candidates &= tile_left == tile_right
        if self._earlier.lengths[left].any() and self._earlier.lengths[right].any():
            candidates &= self._earlier.products(left, right) == 0
        return candidates
