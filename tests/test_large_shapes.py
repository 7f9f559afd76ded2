"""Tests for inputs whose shape, not size, slows a naive plan: long chains, high lower bounds, one long vector."""

import numpy as np
import pyarrow as pa
import pytest
from kinscope.operators.clustering import leader_clusters
from kinscope.operators.graph import GraphEdges, SimilarityGraph
from kinscope.operators.packing import materialize_vectors
from kinscope.storage.scratch import store


def test_long_chain_in_id_order_takes_one_pass_per_range(spark, monkeypatch):
    # Adjacent vectors share 10 of 11 dimensions (cosine 0.91); vectors two apart share only 9.
    entries_df = spark.range(5000).selectExpr(
        "id", "explode(sequence(id, id + 10)) AS dim", "1D AS weight"
    )
    graph = SimilarityGraph(materialize_vectors(entries_df), 0.9)
    group_keys = []
    original_map = graph.map_subgraphs
    monkeypatch.setattr(
        graph,
        "map_subgraphs",
        lambda df, key, *args: group_keys.append(key) or original_map(df, key, *args),
    )
    actual = leader_clusters(graph).select("id", "leader_id").collect()
    assert sorted(actual) == [(node, node - node % 2) for node in range(5000)]
    assert group_keys.count("range") == 3


def test_only_edges_with_low_degree_endpoint_are_materialized(spark):
    clique_df = spark.range(300).selectExpr(
        "id", "array(0L, 1L) AS dims", "array(1000D, id + 1D) AS weights"
    )
    pair_df = spark.range(300, 302).selectExpr(
        "id", "array(2L, 3L)", "array(1000D, id)"
    )
    graph = SimilarityGraph(clique_df.union(pair_df), 0.9)
    edges = GraphEdges(graph, graph.nodes)
    assert edges.crowded.count() == 300
    assert sorted(
        row.id for row in edges.deliveries(graph.copies.stored).collect()
    ) == [300, 301]
