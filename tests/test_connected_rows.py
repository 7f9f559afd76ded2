"""Tests that connected components use one Python worker per task and little memory, even with many near-duplicates."""

import numpy as np
import pyarrow as pa

from kinscope.kernels import reducers
from kinscope.kernels.scoring import BOTH, Scoring, Tiles
from kinscope.operators import components
from kinscope.operators.clustering import leader_clusters
from kinscope.operators.graph import SimilarityGraph
from kinscope.operators.measures import COSINE


def _generate_near_duplicate_groups(num_rows: int, num_groups: int) -> dict:
    """Generate near-duplicate vectors in ``num_groups`` groups, followed by one unrelated vector."""
    dims = [[n % num_groups, num_groups + n % num_groups] for n in range(num_rows)] + [
        [2 * num_groups, 2 * num_groups + 1]
    ]
    return {
        "id": range(num_rows + 1),
        "dims": dims,
        "weights": [[1.0, 1 + n / (10 * num_rows)] for n in range(num_rows + 1)],
    }


def test_edges_are_scored_and_connected_in_single_map_in_arrow(spark, monkeypatch):
    original_materialize = components.materialize
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(components, "materialize", materialize_spy)
    clusters_df = leader_clusters(
        SimilarityGraph(
            spark.createDataFrame(pa.table(_generate_near_duplicate_groups(60, 3))), 0.9
        )
    )
    assert sorted(clusters_df.select("id", "leader_id").collect()) == [
        *((n, n % 3) for n in range(60)),
        (60, 60),
    ]
    assert [plan.count("MapInArrow") for plan in plans] == [1]


def test_dense_components_materialize_few_edges(monkeypatch):
    original_spanning_forest = reducers.spanning_forest
    edge_counts = []
    monkeypatch.setattr(
        reducers,
        "spanning_forest",
        lambda a, *args: edge_counts.append(len(a))
        or original_spanning_forest(a, *args),
    )
    empty_buckets = pa.array([[]] * 3001, pa.list_(pa.int64()))
    rows = pa.table(
        _generate_near_duplicate_groups(3000, 2)
        | {"side": [BOTH] * 3001, "earlier_buckets": empty_buckets}
    )
    tiles = Tiles(
        rows,
        np.zeros(3001, dtype=int),
        Scoring(COSINE.score, COSINE.overlap, True),
        0.9,
        True,
    )
    (actual,) = reducers.ConnectedRows().reduce(tiles)
    assert list(zip(actual["a"], actual["b"])) == [(n, n % 2) for n in range(3000)]
    assert sum(edge_counts) < 1500**2 / 5
