"""Tests that the code paths for small and large clusters compute the same statistics."""

import numpy as np
import pyarrow as pa

from kinscope.operators import cluster_report
from kinscope.operators.graph import SimilarityGraph
from tests.brute_force import cosines
from tests.comparison import assert_same_rows


def test_only_large_clusters_use_entry_level_join(spark, monkeypatch):
    original_products = cluster_report._products
    row_counts = []
    monkeypatch.setattr(cluster_report, "MAX_SMALL_NODES", 10)
    monkeypatch.setattr(
        cluster_report,
        "_products",
        lambda df, by: row_counts.append(df.count()) or original_products(df, by),
    )
    labels = np.repeat(np.arange(4), [20, 6, 5, 2])
    matrix = (labels[:, None] == np.arange(12) // 3) * np.random.default_rng(0).uniform(
        1, 1.3, (len(labels), 12)
    )
    matrix[21], matrix[32] = matrix[20], matrix[31]
    dims = [np.flatnonzero(row) for row in matrix]
    weights = [row[row != 0] for row in matrix]
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(len(matrix)), "dims": dims, "weights": weights})
    )
    expected = []
    for ids in (np.flatnonzero(labels == label).tolist() for label in range(4)):
        scores = cosines(matrix[ids])
        pair_scores = scores[np.triu_indices(len(ids), 1)]
        medoid_id = ids[scores.sum(axis=1).round(9).argmax()]
        expected.append(
            (
                ids[0],
                len(ids),
                pair_scores.min(),
                pair_scores.mean(),
                medoid_id,
                [int(matrix[ids].sum(axis=0).argmax())],
            )
        )
    assert_same_rows(
        cluster_report.describe_clusters(
            SimilarityGraph(vectors_df, 0.9), top_count=1
        ).collect(),
        expected,
    )
    assert row_counts == [20, 20]
