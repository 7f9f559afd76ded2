"""Tests that prefiltering with sketches (outlines) reduces replication of long vectors without dropping pairs."""

import numpy as np
import pyarrow as pa
import pytest

from kinscope.kernels.outlines import may_match, outlines_of
from kinscope.kernels.scoring import BOTH
from kinscope.operators import filing, screening, sparse_join
from tests.brute_force import cosines
from tests.comparison import assert_same_rows


def _generate_vectors() -> np.ndarray:
    """Generate 300 long vectors; the first 20 form ten close pairs."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 2000)) * (rng.random((300, 2000)) < 0.03)
    matrix[10:20] = matrix[:10] * rng.uniform(0.5, 1.5, (10, 2000))
    return matrix


def _assert_finds_all_pairs(spark, matrix: np.ndarray) -> None:
    dims = [np.flatnonzero(row) for row in matrix]
    weights = [row[row != 0] for row in matrix]
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(len(matrix)), "dims": dims, "weights": weights})
    )
    scores = cosines(matrix)
    expected = [
        (int(a), int(b), float(scores[a, b]))
        for a, b in zip(*np.nonzero(np.triu(scores, 1) >= 0.9))
    ]
    assert len(expected) == 10
    assert_same_rows(sparse_join.similar_pairs(vectors_df, 0.9).collect(), expected)


def test_unmatched_vectors_are_not_replicated_when_vocabulary_exceeds_ranking_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(screening, "MIN_COPIED_ENTRIES", 0)
    monkeypatch.setattr(filing, "MAX_RANKED_DIMENSIONS", 700)
    original_join = sparse_join.join_buckets
    replica_counts = []

    def counting_join(left, *args, **kwargs):
        replica_counts.append(left.selectExpr("sum(size(buckets))").first()[0])
        return original_join(left, *args, **kwargs)

    monkeypatch.setattr(sparse_join, "join_buckets", counting_join)
    _assert_finds_all_pairs(spark, _generate_vectors())
    assert sum(replica_counts) < 100


@pytest.mark.parametrize("length", [1, 2, 30, 5000])
def test_prefilter_keeps_pair_with_cosine_equal_to_threshold(length):
    rng = np.random.default_rng(length)
    for scale in 10.0 ** rng.integers(-9, 9, 50):
        matrix = scale * rng.lognormal(size=length) * rng.uniform(0.2, 1, (2, length))
        hashes = pa.array([rng.integers(-(2**63), 2**63, length)] * 2)
        earlier_buckets = pa.array([[], []], pa.list_(pa.int64()))
        outlines = outlines_of(hashes, pa.array(list(matrix)))
        tile = pa.table(
            {
                "outline": outlines,
                "side": [BOTH] * 2,
                "earlier_buckets": earlier_buckets,
            }
        )
        assert may_match(tile, np.zeros(2, dtype=int), cosines(matrix)[0, 1]).all()
        assert not may_match(tile, np.arange(2), 0.1).any()
