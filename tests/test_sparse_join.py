"""Tests that the sparse join returns each matching pair exactly once, regardless of bucketing and tiling."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from kinscope.kernels.matrices import squared_norm_fractions
from kinscope.kernels.prefixes import DimensionOrder, prefix_postings
from kinscope.operators import filing, tiles
from kinscope.operators.filing import prefix_buckets
from kinscope.operators.measures import COSINE, NEGATIVE_DISTANCE, WEIGHTED_JACCARD
from kinscope.operators.sparse_join import similar_pairs
from kinscope.storage.scratch import materialize
from tests.brute_force import cosines
from tests.comparison import assert_same_rows

BRUTE_FORCE_SCORERS = {
    COSINE: cosines,
    NEGATIVE_DISTANCE: lambda rows: -np.linalg.norm(rows[:, None] - rows, axis=2),
    WEIGHTED_JACCARD: lambda rows: np.minimum(rows[:, None], rows).sum(2)
    / np.maximum(rows[:, None], rows).sum(2),
}


def _random_rows(
    seed: int, n_rows: int, width: int = 16, filled: float = 0.25
) -> np.ndarray:
    """Generate non-zero rows of small integers, which produce many ties and scores exactly at a threshold."""
    rng = np.random.default_rng(seed)
    rows = rng.integers(1, 4, (n_rows, width)) * (rng.random((n_rows, width)) < filled)
    return rows[rows.any(axis=1)].astype(float)


def _make_sparse_table(rows: np.ndarray) -> pa.Table:
    dims = [np.flatnonzero(row) for row in rows]
    weights = [row[row != 0] for row in rows]
    return pa.table({"id": range(len(rows)), "dims": dims, "weights": weights})


def _vectors(spark, rows: np.ndarray) -> DataFrame:
    return materialize(spark.createDataFrame(_make_sparse_table(rows)).coalesce(2))


def _get_expected_pairs(
    scores: np.ndarray, threshold: float, pair_mask: np.ndarray
) -> list[tuple]:
    return [
        (int(a), int(b), float(scores[a, b]))
        for a, b in zip(*np.nonzero((scores >= threshold) & pair_mask))
    ]


def _upper_triangle_mask(size: int) -> np.ndarray:
    return np.arange(size)[:, None] < np.arange(size)


@pytest.fixture
def crowding(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the skew thresholds so that buckets of a dozen rows count as oversized."""
    monkeypatch.setattr(filing, "CROWDED_PAIRS_PER_ROW", 5)
    monkeypatch.setattr(filing, "TRIAL_SHARE", 1.0)
    monkeypatch.setattr(tiles, "PAIRS_PER_SHUFFLED_ROW", 1)


@pytest.mark.parametrize("seed", range(25))
def test_matching_vectors_share_bucket_for_any_dimension_order_and_splits(seed):
    rng, rows = np.random.default_rng(seed), _random_rows(seed, 150, width=10)
    rows *= rng.choice([1, 1, 1, -1], rows.shape) * 10.0 ** rng.integers(
        -9, 9, (len(rows), 1)
    )
    threshold = rng.choice([0.0, 0.5, 0.9, 0.99])
    dims, weights = (
        _make_sparse_table(rows)[name].combine_chunks() for name in ("dims", "weights")
    )
    _, norm_fractions = squared_norm_fractions(weights, np.multiply)
    slack = np.full(len(rows), 1 - threshold**2)
    order = DimensionOrder(np.arange(2, 9), rng.permutation(7) + 1, is_complete=False)
    splits = np.zeros(0, dtype=int)
    for _ in range(4):
        postings = prefix_postings(dims, norm_fractions, slack, order, splits, math.inf)
        buckets, bucket_indices = np.unique(postings.bucket, return_inverse=True)
        membership = np.zeros((len(rows), len(buckets)))
        membership[postings.row, bucket_indices] = 1
        assert (membership @ membership.T)[cosines(rows) >= threshold].all()
        splits = np.append(splits, rng.choice(buckets, len(buckets) // 2))


@pytest.mark.parametrize(
    ("measure", "threshold"),
    [
        (COSINE, 0.9),
        (COSINE, 0.0),
        (COSINE, math.nan),
        (NEGATIVE_DISTANCE, -2.0),
        (WEIGHTED_JACCARD, 0.6),
    ],
    ids=["cosine", "all_pairs", "no_threshold", "distance", "overlap"],
)
def test_join_with_split_buckets_matches_brute_force(
    spark, crowding, measure, threshold
):
    rows = _random_rows(1, 200)
    actual = similar_pairs(_vectors(spark, rows), threshold, measure=measure).collect()
    assert_same_rows(
        actual,
        _get_expected_pairs(
            BRUTE_FORCE_SCORERS[measure](rows),
            threshold,
            _upper_triangle_mask(len(rows)),
        ),
    )


def test_join_of_overlapping_inputs_with_unbucketed_vectors_matches_brute_force(
    spark, crowding, monkeypatch
):
    monkeypatch.setattr(filing, "MAX_BUCKETS_TO_UNFILE", 4)
    rows = np.vstack([_random_rows(2, 200), _random_rows(3, 30, filled=0.9)])
    vectors_df = _vectors(spark, rows)
    ids = np.arange(len(rows))
    left_df = vectors_df.where("id % 2 = 0")
    right_df = vectors_df.where("id % 3 > 0")
    n_unbucketed = vectors_df.where(
        prefix_buckets(left_df, right_df, 0.8).isNull()
    ).count()
    assert 0 < n_unbucketed < len(rows)
    pair_mask = np.outer(ids % 2 == 0, ids % 3 > 0) & (ids[:, None] != ids)
    assert_same_rows(
        similar_pairs(left_df, 0.8, others=right_df).collect(),
        _get_expected_pairs(cosines(rows), 0.8, pair_mask),
    )


def _count_candidate_pairs(vectors_df: DataFrame) -> float:
    bucketed_df = vectors_df.withColumn(
        "buckets", prefix_buckets(vectors_df, None, 0.9)
    )
    bucket_sizes_df = (
        bucketed_df.selectExpr("explode(buckets) AS bucket").groupBy("bucket").count()
    )
    return bucket_sizes_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]


def test_splitting_prunes_most_candidates_when_all_dimensions_are_frequent(
    spark, request
):
    vectors_df = _vectors(spark, _random_rows(4, 3000, width=100, filled=0.06))
    n_unsplit_pairs = _count_candidate_pairs(vectors_df)
    request.getfixturevalue("crowding")
    assert _count_candidate_pairs(vectors_df) < n_unsplit_pairs / 5


def test_oversized_bucket_of_identical_vectors_is_not_split(spark, crowding):
    assert (
        _count_candidate_pairs(_vectors(spark, np.ones((100, 10)))) == 2 * 100 * 99 / 2
    )


def test_tile_size_is_bounded_when_all_rows_share_one_bucket(spark, monkeypatch):
    @dataclass
    class TileSizeReducer:
        values = "size bigint"
        carried = {}

        def reduce(self, task):
            sizes = task.rows.group_by("tile").aggregate([("id", "count")])
            yield {"size": sizes["id_count"]}

    monkeypatch.setattr(tiles, "MIN_TILE_SIDE", 100)
    monkeypatch.setattr(tiles, "MAX_TILE_SIDE", 100)
    skewed_df = spark.range(2000).selectExpr(
        "id", "array(1D) AS weights", "array(7L) AS buckets"
    )
    sizes = [
        row.size
        for row in tiles.join_buckets(skewed_df, None, TileSizeReducer()).collect()
    ]
    assert len(sizes) == 20 * 21 // 2
    assert max(sizes) <= 2 * 100 * 1.3
