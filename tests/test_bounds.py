"""Tests that the pruning bounds in the cluster report and largest-gap measure preserve exact results."""

from itertools import combinations

import numpy as np
import pytest

from kinscope.operators import cluster_report
from kinscope.operators.graph import SimilarityGraph
from kinscope.operators.sparse_join import similar_pairs
from kinscope.operators.tiles import join_buckets
from kinscope.queries.pairs import LARGEST_GAP
from tests.comparison import assert_same_rows


def _make_packed_df(spark, matrix: np.ndarray):
    rows = [
        (i, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for i, row in enumerate(matrix)
    ]
    return spark.createDataFrame(
        rows, "id bigint, dims array<int>, weights array<double>"
    )


def test_min_cosine_of_large_cluster_compares_only_outlying_members(spark, monkeypatch):
    # The least similar pair does not include the member farthest from the centroid.
    outliers = [[1, 0.40, 0], [1, 0, 0.37], [1, 0, -0.37]]
    matrix = np.vstack(
        [outliers, [1, 0, 0] + np.random.default_rng(1).normal(size=(1500, 3)) / 30]
    )
    pair_counts = []

    def counting_join(left, right, *args, **kwargs):
        pair_counts.append(left.count() * right.count())
        return join_buckets(left, right, *args, **kwargs)

    monkeypatch.setattr(cluster_report, "join_buckets", counting_join)
    report_df = cluster_report.describe_clusters(
        SimilarityGraph(_make_packed_df(spark, matrix), 0.9), top_count=1
    )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    mean = cosines[np.triu_indices(len(matrix), 1)].mean()
    assert_same_rows(
        report_df.collect(),
        [(0, len(matrix), cosines.min(), mean, cosines.sum(axis=1).argmax(), [0])],
    )
    assert cosines.min() < cosines[0].min() and sum(pair_counts) < len(matrix)


@pytest.mark.parametrize("threshold", [0.0, 0.6, 0.9, 1.0])
def test_largest_gap_pairs_match_brute_force(spark, threshold):
    rng = np.random.default_rng(2)
    templates = rng.integers(1, 200, (6, 300)) * (rng.random((6, 300)) < 0.02)
    noise = rng.integers(1, 25, (60, 300)) * (rng.random((60, 300)) < 0.01)
    # One document has many small fields that the other two lack, each exactly a tenth of the maximum weight.
    edge_cases = [[70_000] + [7000] * 299, [70_000] + [0] * 299, [70_000] + [0] * 299]
    matrix = np.vstack([np.repeat(templates, 10, axis=0) + noise, edge_cases]).astype(
        float
    )
    scores = [
        (id_a, id_b, float(1 - np.abs(a - b).max() / max(a.max(), b.max())))
        for (id_a, a), (id_b, b) in combinations(enumerate(matrix), 2)
    ]
    expected = [pair for pair in scores if pair[2] >= threshold]
    assert expected
    assert_same_rows(
        similar_pairs(
            _make_packed_df(spark, matrix), threshold, measure=LARGEST_GAP
        ).collect(),
        expected,
    )
