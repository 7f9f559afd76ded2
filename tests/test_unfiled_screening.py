"""Tests that only candidate matches are replicated for vectors with too many entries to bucket."""

import pyarrow as pa

from kinscope.operators import filing, screening, tiles
from kinscope.operators.sparse_join import similar_pairs


def test_only_candidate_matches_are_replicated_for_unbucketed_vectors(
    spark, monkeypatch
):
    original_score_tiles = tiles.score_tiles
    replicated_ids = []

    def score_tiles_spy(tiling, *args):
        replicated_ids.extend(
            row.id for row in tiling.rows.where(f"bucket > {2**62}").collect()
        )
        return original_score_tiles(tiling, *args)

    monkeypatch.setattr(tiles, "score_tiles", score_tiles_spy)
    monkeypatch.setattr(filing, "MAX_BUCKETS_TO_UNFILE", 3)
    monkeypatch.setattr(screening, "MIN_COPIED_ENTRIES", 0)
    monkeypatch.setattr(screening, "MIN_ENTRIES_PER_COPY", 0)
    # Pairs of identical short vectors, plus three matching long vectors, of which only the first is bucketed.
    dims = [[100 + n // 2, 200 + n // 2] for n in range(40)] + [
        list(range(width)) for width in (15, 16, 17)
    ]
    vectors = pa.table(
        {
            "id": range(len(dims)),
            "dims": dims,
            "weights": [[1.0] * len(row) for row in dims],
        }
    )
    pairs = (
        similar_pairs(spark.createDataFrame(vectors), 0.9)
        .select("id_a", "id_b")
        .collect()
    )
    assert sorted(pairs) == [
        *((n, n + 1) for n in range(0, 40, 2)),
        (40, 41),
        (40, 42),
        (41, 42),
    ]
    assert set(replicated_ids) == {40, 41, 42}
