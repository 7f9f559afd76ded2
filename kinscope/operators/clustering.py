"""Similarity graph clustering: connected components, leader clustering, DBSCAN and single linkage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.scores import SCORE_SCALE, ranking_order, quantize_score
from kinscope.functions.vectors import self_cosine
from kinscope.kernels.graphs import assign_leaders, spanning_forest
from kinscope.kernels.reducers import TopKPerRow, SpanningForest
from kinscope.kernels.scoring import Block, quantize_scores
from kinscope.operators import graph as graphs
from kinscope.operators.components import maximum_spanning_forest
from kinscope.operators.graph import SimilarityGraph
from kinscope.operators.lookup import lookup_join
from kinscope.operators.partitioning import with_row_numbers
from kinscope.operators.ranking import top_n_per_group
from kinscope.storage.scratch import materialize, scratch_table, store


def transitive_clusters(graph: SimilarityGraph) -> DataFrame:
    """Cluster documents by connected component, returning ``id``, ``component_id`` and ``component_size``."""
    nodes = graph.components(graph.nodes)
    sizes = nodes.groupBy("component_id").agg(F.expr("sum(copies) AS component_size"))
    nodes_with_size = lookup_join(
        nodes.select("id", "component_id"), sizes, "component_id"
    )
    return graph.copies.to_members(nodes_with_size).select(
        "id", "component_id", "component_size"
    )


def leader_clusters(graph: SimilarityGraph) -> DataFrame:
    """Assign each document to a leader, returning ``id``, ``leader_id`` and their ``score`` (null for leaders).

    A document is a leader unless it is similar to a leader with a smaller id, in which case it is
    assigned to the smallest such leader. Every member is therefore directly similar to its leader.

    Large components are range-partitioned by id. In each iteration, a task resolves all nodes in its
    range that do not depend on an unresolved node in an earlier range, so dependency chains are
    resolved a whole range at a time.
    """

    def solve_local(nodes: pa.Table, block: Block) -> dict:
        leader = assign_leaders(block.is_match)
        score = block.scores[np.arange(len(leader)), leader]
        return {
            "id": nodes["id"],
            "leader_id": nodes["id"].take(leader),
            "score": score,
        }

    def find_confirmed_leaders(nodes: pa.Table, block: Block) -> dict:
        leader = assign_leaders(block.is_match, nodes["is_waiting"].to_numpy())
        return {"id": nodes["id"].filter(leader == np.arange(len(leader)))}

    def solve_distributed(nodes: DataFrame) -> DataFrame:
        leaders, unresolved = nodes.limit(0), store(nodes)
        while unresolved.rows:
            numbered = with_row_numbers(unresolved.frame, ["id"], "range")
            partitioned = materialize(
                numbered.withColumn(
                    "range", F.expr(f"range DIV {graphs.MAX_TASK_NODES}")
                )
            )
            partitioned = lookup_join(
                partitioned, graph.smallest_linked("range", partitioned), "id", "left"
            )
            partitioned = partitioned.withColumn(
                "is_waiting", F.expr("coalesce(smallest < range, false)")
            )
            confirmed_ids = graph.map_subgraphs(
                partitioned, "range", find_confirmed_leaders, f"id {graph.id_type}"
            )
            new_leaders = materialize(
                lookup_join(unresolved.frame, confirmed_ids, "id", "semi")
            )
            new_followers = graph.smallest_linked("id", unresolved.frame, new_leaders)
            resolved_ids = new_leaders.select("id").union(new_followers.select("id"))
            unresolved = store(
                lookup_join(unresolved.frame, resolved_ids, "id", "anti"), scratch_table
            )
            leaders = scratch_table(leaders.unionByName(new_leaders))
        followers = graph.smallest_linked("id", nodes, leaders).toDF(
            "id", "leader_id", "score"
        )
        return followers.union(leaders.select("id", "id", self_cosine("weights")))

    schema = f"id {graph.id_type}, leader_id {graph.id_type}, score double"
    assignments = graph.solve(graph.nodes, solve_local, solve_distributed, schema)
    return graph.copies.to_members(assignments).selectExpr(
        "id", "leader_id", "if(id != leader_id, score, NULL) AS score"
    )


def density_clusters(graph: SimilarityGraph, min_neighbours: int) -> DataFrame:
    """Run DBSCAN, returning ``id``, ``role`` and ``cluster_id`` for core and border documents; noise is dropped.

    Core documents have at least ``min_neighbours`` similar documents, and clusters expand only through
    them. A border document takes the smallest cluster id among its core neighbours.
    """
    # The top min_neighbours edges are enough to identify core nodes, and include every edge of a non-core node.
    edges = materialize(
        graph.join(TopKPerRow(min_neighbours, columns=("id", "copies")), graph.nodes)
    )
    core_ids = (
        edges.selectExpr("id_a AS id", "copies_b AS n")
        .union(graph.nodes.selectExpr("id", "copies - 1"))
        .groupBy("id")
        .agg(F.expr("sum(n) AS n"))
        .where(f"n >= {min_neighbours}")
    )
    cores = graph.components(lookup_join(graph.nodes, core_ids, "id", "semi"))
    cores = cores.selectExpr("id", "true AS is_core", "component_id AS cluster_id")
    candidates = lookup_join(
        edges, cores.withColumnRenamed("id", "id_b"), "id_b"
    ).selectExpr("id_a", "false", "cluster_id")
    assignments = (
        cores.union(candidates)
        .groupBy("id")
        .agg(
            F.expr("if(max(is_core), 'core', 'border') AS role"),
            F.expr("min(cluster_id) AS cluster_id"),
        )
    )
    return graph.copies.to_members(assignments).select("id", "role", "cluster_id")


def single_link_forest(graph: SimilarityGraph) -> DataFrame:
    """Return the edges (``id_a``, ``id_b``, ``score``) of the graph's maximum spanning forest.

    Edges are ranked by rounded score, then by their ids. Dropping the edges below any threshold
    leaves the connected components at that threshold.
    """

    def solve_local(nodes: pa.Table, block: Block) -> dict:
        a, b = np.nonzero(np.triu(block.is_match))
        order = np.argsort(-quantize_scores(block.scores[a, b]), kind="stable")
        forest_indices = order[spanning_forest(a[order], b[order], len(nodes))[0]]
        a, b = a[forest_indices], b[forest_indices]
        return {
            "id_a": nodes["id"].take(a),
            "id_b": nodes["id"].take(b),
            "score": block.scores[a, b],
        }

    def solve_distributed(nodes: DataFrame) -> DataFrame:
        return maximum_spanning_forest(graph.join(SpanningForest(), nodes))

    schema = f"id_a {graph.id_type}, id_b {graph.id_type}, score double"
    forest = materialize(
        graph.solve(graph.nodes, solve_local, solve_distributed, schema)
    )
    # Attach each duplicate to the smallest id whose score with it rounds to 1: either its group's
    # representative or the node that the representative is attached to.
    parent_edges = forest.where(quantize_score() >= SCORE_SCALE).unionByName(
        graph.copies.own_matches()
    )
    parent_edges = top_n_per_group(
        parent_edges, ["id_b"], ranking_order("id_a")
    ).withColumnRenamed("id_b", "id")
    duplicates = graph.copies.to_members(parent_edges).where("id != group_id")
    return forest.union(duplicates.select("id_a", "id", "score"))
