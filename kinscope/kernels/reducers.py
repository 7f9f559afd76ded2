"""Reducers that aggregate the per-tile scores of a similarity join.

Only ``AllMatches`` emits every match. The others pre-aggregate each tile to a few rows per vector
inside the task, and Spark merges those partial results.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from kinscope.functions.scores import SCORE_SCALE
from kinscope.kernels.graphs import spanning_forest
from kinscope.kernels.matrices import SparseRows, ranks
from kinscope.kernels.scoring import (
    NO_MATCH,
    Matches,
    ScoreFunction,
    Tiles,
    score_block,
    quantize_scores,
)

_MATCHES_PER_BATCH = 1 << 16
# Scores closer than this may be quantized to the same value.
_TIE_MARGIN = 2 / SCORE_SCALE


class Reducer(Protocol):
    """Reduces tiles to result rows that reference input rows by index.

    ``reduce`` yields dicts of arrays. ``a`` and ``b`` hold input row indices, which the join uses to
    populate the ``carried`` columns. ``values`` is the DDL schema of the remaining arrays.
    """

    values: str

    @property
    def carried(self) -> dict[str, tuple[str, str]]:
        """Mapping from each pass-through output column to its side (``a`` or ``b``) and input column."""

    def reduce(self, tiles: Tiles) -> Iterator[dict[str, np.ndarray]]: ...


def _pair_column_mapping(columns: Iterable[str]) -> dict[str, tuple[str, str]]:
    return {f"{column}_{side}": (side, column) for column in columns for side in "ab"}


def _left_column_mapping(columns: Iterable[str]) -> dict[str, tuple[str, str]]:
    return {column: ("a", column) for column in columns}


def _concat_matches(chunks: list[Matches]) -> Matches:
    return Matches(*map(np.concatenate, zip(*chunks)))


def _batch_matches(chunks: Iterable[Matches]) -> Iterator[Matches]:
    """Combine small chunks of matches into batches to amortize NumPy and Arrow call overhead."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk.a)
        if size >= _MATCHES_PER_BATCH:
            yield _concat_matches(buffer)
            buffer, size = [], 0
    if size:
        yield _concat_matches(buffer)


def _reduce_matches(
    chunks: Iterable[Matches], select: Callable[[Matches], Matches]
) -> list[Matches]:
    """Fold the chunks with ``select``, retaining only the selected matches. Return at most one ``Matches``."""
    selected: list[Matches] = []
    for batch in _batch_matches(chunks):
        selected = [select(_concat_matches([*selected, batch]))]
    return selected


def _sort_by_score(tiles: Tiles, matches: Matches) -> Matches:
    rank = tiles.id_rank
    return matches.take(
        np.lexsort((rank[matches.b], rank[matches.a], -quantize_scores(matches.score)))
    )


def top_k_lower_bound(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a lower bound on each row's top ``count`` scores, computed from the maxima of column groups."""
    n_rows, n_cols = scores.shape
    n_groups = min(n_cols, 8 * count)
    if n_groups < count:
        return np.full(n_rows, NO_MATCH)
    maxima = (
        scores[:, : n_cols - n_cols % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    return np.partition(maxima, -count, axis=1)[:, -count]


@dataclass(frozen=True)
class AllMatches:
    """Emits every match as ``<column>_a`` and ``<column>_b`` for each column, plus ``score`` and ``dot``."""

    columns: tuple[str, ...] = ("id",)
    values = "score double, dot double"

    @property
    def carried(self):
        return _pair_column_mapping(self.columns)

    def reduce(self, tiles: Tiles):
        for matches in _batch_matches(map(tiles.oriented, tiles.matches())):
            for start in range(0, len(matches.a), _MATCHES_PER_BATCH):
                yield matches.take(slice(start, start + _MATCHES_PER_BATCH))._asdict()


@dataclass(frozen=True)
class TopKMatches:
    """Emits the top ``count`` matches across the tiles as ``id_a``, ``id_b`` and ``score``."""

    count: int
    values = "score double"
    carried = _pair_column_mapping(["id"])

    def reduce(self, tiles: Tiles):
        def iter_candidates() -> Iterator[Matches]:
            cutoff = NO_MATCH
            for block in tiles.blocks():
                cutoff = max(
                    cutoff,
                    *top_k_lower_bound(block.match_scores().reshape(1, -1), self.count),
                )
                yield tiles.oriented(
                    block.matches(block.scores >= cutoff - _TIE_MARGIN)
                )

        def select_top_k(matches: Matches) -> Matches:
            return _sort_by_score(tiles, matches).take(slice(self.count))

        return (
            matches._asdict()
            for matches in _reduce_matches(iter_candidates(), select_top_k)
        )


@dataclass(frozen=True)
class TopKPerRow:
    """Emits each row's top ``count`` neighbours, optionally restricted to greater ids.

    The output has ``<column>_a`` for the row, ``<column>_b`` for the neighbour, ``score``, and
    ``n_matches``, which sums to the row's total number of neighbours.
    """

    count: int
    later_only: bool = False
    columns: tuple[str, ...] = ("id",)
    values = "score double, n_matches bigint"

    @property
    def carried(self):
        return _pair_column_mapping(self.columns)

    def reduce(self, tiles: Tiles):
        rank = tiles.id_rank
        n_matches = np.zeros(len(rank), dtype=np.int64)
        cutoffs = np.full(len(rank), NO_MATCH)

        def iter_candidates() -> Iterator[Matches]:
            for block in tiles.directed_blocks():
                rows = block.left
                if self.later_only:
                    has_greater_id = rank[rows, None] < rank[None, block.right]
                    block = block._replace(is_match=block.is_match & has_greater_id)
                n_matches[rows] += block.is_match.sum(axis=1, dtype=np.int32)
                meets_cutoff = block.is_match & (
                    block.scores >= cutoffs[rows, None] - _TIE_MARGIN
                )
                if np.count_nonzero(meets_cutoff) > 2 * self.count * len(rows):
                    cutoffs[rows] = np.maximum(
                        cutoffs[rows],
                        top_k_lower_bound(block.match_scores(), self.count),
                    )
                    meets_cutoff = block.scores >= cutoffs[rows, None] - _TIE_MARGIN
                yield block.matches(meets_cutoff)

        def select_top_k(matches: Matches) -> Matches:
            ordered = matches.take(
                np.lexsort(
                    (rank[matches.b], -quantize_scores(matches.score), matches.a)
                )
            )
            score_rank = np.arange(len(ordered.a)) - np.searchsorted(
                ordered.a, ordered.a
            )
            kth_matches = ordered.take(score_rank == self.count - 1)
            cutoffs[kth_matches.a] = kth_matches.score
            return ordered.take(score_rank < self.count)

        for top_matches in _reduce_matches(iter_candidates(), select_top_k):
            is_first = np.diff(top_matches.a, prepend=-1) > 0
            yield {
                **top_matches._asdict(),
                "n_matches": n_matches[top_matches.a] * is_first,
            }


@dataclass(frozen=True)
class SpanningForest:
    """Emits a maximum spanning forest of the match graph as ``id_a``, ``id_b`` and ``score``."""

    values = "score double"
    carried = _pair_column_mapping(["id"])

    def reduce(self, tiles: Tiles):
        rank = tiles.id_rank

        def select_forest_edges(matches: Matches) -> Matches:
            ordered = _sort_by_score(tiles, matches)
            edges, _ = spanning_forest(rank[ordered.a], rank[ordered.b], len(rank))
            return ordered.take(edges)

        candidates = (tiles.oriented(block.matches()) for block in tiles.blocks())
        return (
            matches._asdict()
            for matches in _reduce_matches(candidates, select_forest_edges)
        )


@dataclass(frozen=True)
class ConnectedRows:
    """Emits each matched ``id`` with the smallest id in its connected component as ``root``.

    Only matches between different components are materialized, in batches of bounded size.
    """

    values = "struct<>"
    carried = {"id": ("a", "id"), "root": ("b", "id")}

    def reduce(self, tiles: Tiles):
        rank = tiles.id_rank
        rank_to_row = np.unique(rank, return_index=True)[1]
        root = np.arange(len(rank_to_row))

        def iter_cross_component_matches() -> Iterator[Matches]:
            for block in tiles.blocks():
                for chunk in block.strips(_MATCHES_PER_BATCH):
                    yield chunk.matches(
                        root[rank[chunk.left], None] != root[rank[chunk.right]]
                    )

        for matches in _batch_matches(iter_cross_component_matches()):
            _, merged_root = spanning_forest(
                root[rank[matches.a]], root[rank[matches.b]], len(root)
            )
            root[:] = merged_root[root]
        matched_ranks = np.flatnonzero(np.bincount(root)[root] > 1)
        yield {"a": rank_to_row[matched_ranks], "b": rank_to_row[root[matched_ranks]]}


@dataclass(frozen=True)
class NeighbourMinimum:
    """Emits, per ``id``, the ``smallest`` value of a column among its neighbours and that match's ``score``."""

    column: str
    values = "score double"

    @property
    def carried(self):
        return {"id": ("a", "id"), "smallest": ("b", self.column)}

    def reduce(self, tiles: Tiles):
        value_rank = ranks(tiles.rows[self.column])

        def iter_candidates() -> Iterator[Matches]:
            for block in tiles.directed_blocks():
                min_indices = np.where(
                    block.is_match, value_rank[block.right], len(value_rank)
                ).argmin(axis=1)
                yield block.matches(np.arange(len(block.right)) == min_indices[:, None])

        def select_minimum(matches: Matches) -> Matches:
            ordered = matches.take(np.lexsort((value_rank[matches.b], matches.a)))
            return ordered.take(np.diff(ordered.a, prepend=-1) > 0)

        return (
            matches._asdict()
            for matches in _reduce_matches(iter_candidates(), select_minimum)
        )


@dataclass(frozen=True)
class NeighbourTotals:
    """Aggregates each row's neighbours, optionally grouped by column ``by`` (emitted as ``partner_label``).

    ``n_partners`` is the sum of their ``copies``, and ``total`` is the sum of ``weight`` times score.
    """

    weight: str = "copies"
    by: str | None = None
    columns: tuple[str, ...] = ("id",)
    values = "n_partners bigint, total double"

    @property
    def carried(self):
        return _left_column_mapping(self.columns) | (
            {"partner_label": ("b", self.by)} if self.by else {}
        )

    def reduce(self, tiles: Tiles):
        copies = tiles.rows["copies"].to_numpy()
        weight = tiles.rows[self.weight].to_numpy()
        label = (
            ranks(tiles.rows[self.by])
            if self.by
            else np.zeros(len(copies), dtype=np.int32)
        )
        for block in tiles.directed_blocks():
            order = (
                np.argsort(label[block.right], kind="stable")
                if self.by
                else slice(None)
            )
            neighbours = block.right[order]
            group_starts = np.flatnonzero(np.diff(label[neighbours], prepend=-1))
            counts = np.add.reduceat(
                block.is_match[:, order] * copies[neighbours], group_starts, axis=1
            )
            weighted_scores = (
                block.match_scores(others=0)[:, order] * weight[neighbours]
            )
            i, j = np.nonzero(counts)
            yield {
                "a": block.left[i],
                "b": neighbours[group_starts[j]],
                "n_partners": counts[i, j].astype(np.int64),
                "total": np.add.reduceat(weighted_scores, group_starts, axis=1)[i, j],
            }


@dataclass(frozen=True)
class NeighbourCounts:
    """Emits ``n_partners`` per row and ``level``: the total ``copies`` of neighbours that meet the level's cutoff.

    If ``second_score`` is set, cutoffs apply to that score, computed from ``second_dims`` and ``second_weights``.
    """

    cutoffs: tuple[float, ...] = (NO_MATCH,)
    second_score: ScoreFunction | None = None
    values = "level bigint, n_partners bigint"
    carried = _left_column_mapping(["id", "copies"])

    def reduce(self, tiles: Tiles):
        copies = tiles.rows["copies"].to_numpy().astype(np.float64)
        counts = np.zeros((len(copies), len(self.cutoffs)))
        if self.second_score:
            vectors = SparseRows(
                tiles.rows["second_dims"], tiles.rows["second_weights"]
            )
        for block in tiles.directed_blocks():
            if self.second_score:
                block = score_block(
                    vectors,
                    block.left,
                    block.right,
                    block.is_match,
                    self.second_score,
                    NO_MATCH,
                )
            for level, cutoff in enumerate(self.cutoffs):
                meets_cutoff = block.is_match & (block.scores >= cutoff)
                counts[block.left, level] += meets_cutoff @ copies[block.right]
        rows, levels = np.nonzero(counts)
        yield {
            "a": rows,
            "level": levels,
            "n_partners": counts[rows, levels].astype(np.int64),
        }


@dataclass(frozen=True)
class ScoreHistogram:
    """Emits ``n_pairs`` per equal-width ``bin`` between 0 and 1, weighting each pair by ``copies``.

    Out-of-range scores are clipped to the first or last bin.
    """

    bins: int
    values = "bin bigint, n_pairs bigint"
    carried = _left_column_mapping([])

    def reduce(self, tiles: Tiles):
        copies = tiles.rows["copies"].to_numpy()
        counts = np.zeros(self.bins, dtype=np.int64)
        for block in tiles.blocks():
            bin_indices = ((block.scores + 0.5 / SCORE_SCALE) * self.bins).astype(
                np.int64
            )
            pair_counts = (
                np.outer(copies[block.left], copies[block.right]) * block.is_match
            )
            np.add.at(
                counts, bin_indices.clip(0, self.bins - 1).ravel(), pair_counts.ravel()
            )
        yield {"bin": np.arange(self.bins), "n_pairs": counts}
