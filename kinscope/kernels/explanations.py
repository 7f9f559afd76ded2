"""Similarity explanations for matched pairs, computed in the task that already holds both vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinscope.kernels.matrices import (
    flatten_values,
    list_starts_and_lengths,
    concat_ranges,
)
from kinscope.kernels.reducers import AllMatches
from kinscope.kernels.scoring import Matches, Tiles

_ENTRIES_PER_BATCH = 1 << 18


def _segment_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment, given the segment offsets ``starts``."""
    segment_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == segment_max)
    return max_indices[np.searchsorted(max_indices, starts)]


@dataclass(frozen=True)
class ExplainedMatches:
    """Reducer that emits and explains every match between vectors whose dimensions are field names.

    ``n_shared`` counts the shared fields. ``top_field`` contributes most to the dot product, and
    ``top_share`` is its fraction of the total. ``gap_field`` has the largest weight difference, or
    is null if no weights differ. Ties are broken by the smallest field name.
    """

    values = "score double, n_shared int, top_field string, top_share double, gap_field string"
    carried = AllMatches().carried

    def reduce(self, tiles: Tiles):
        dims = pc.list_flatten(tiles.rows["dims"])
        names = dims.unique().sort()
        field_ids = pc.index_in(dims, names).to_numpy()
        weights = flatten_values(tiles.rows["weights"])
        starts, lengths = list_starts_and_lengths(tiles.rows["dims"])

        def explain(matches: Matches) -> dict:
            pair_rows = np.column_stack([matches.a, matches.b]).ravel()
            entry_indices = concat_ranges(starts[pair_rows], lengths[pair_rows])
            keys = (
                np.repeat(
                    np.arange(len(pair_rows)) // 2 * len(names), lengths[pair_rows]
                )
                + field_ids[entry_indices]
            )
            # Sorting by (pair, field) makes the two weights of a shared field adjacent.
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            sorted_weights = weights[entry_indices[order]]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            last = np.flatnonzero(np.diff(keys, append=-1))
            w1 = sorted_weights[first]
            w2 = sorted_weights[last] * (last > first)
            keys = keys[first]
            pair_starts = np.searchsorted(keys, np.arange(len(matches.a)) * len(names))
            top_idx = _segment_argmax(w1 * w2, pair_starts)
            gap_idx = _segment_argmax(abs(w1 - w2), pair_starts)
            return matches._asdict() | {
                "n_shared": np.add.reduceat(last > first, pair_starts, dtype=np.int32),
                "top_field": names.take(keys[top_idx] % len(names)),
                "top_share": w1[top_idx] * w2[top_idx] / matches.dot,
                "gap_field": names.take(
                    pa.array(
                        keys[gap_idx] % len(names), mask=w1[gap_idx] == w2[gap_idx]
                    )
                ),
            }

        for match_columns in AllMatches().reduce(tiles):
            matches = Matches(**match_columns)
            batch_ids = (
                np.cumsum(lengths[matches.a] + lengths[matches.b]) // _ENTRIES_PER_BATCH
            )
            for match_indices in np.split(
                np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                yield explain(matches.take(match_indices))
