"""Label propagation and PageRank over the edges of a similarity graph."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.vectors import self_cosine
from kinscope.kernels.graphs import propagate_labels
from kinscope.kernels.matrices import ranks
from kinscope.kernels.reducers import NeighbourTotals
from kinscope.kernels.scoring import Block
from kinscope.operators.graph import GraphEdges, SimilarityGraph
from kinscope.operators.lookup import lookup_join
from kinscope.operators.ranking import top_n_per_group
from kinscope.storage.scratch import (
    MaterializedFrame,
    materialize,
    create_scratch_folder,
    scratch_table,
    store,
)


def spread_labels(
    graph: SimilarityGraph, seed_label_expr: str, by_majority: bool
) -> DataFrame:
    """Propagate seed labels to unlabelled nodes breadth-first, one hop per iteration.

    ``seed_label_expr`` is an SQL expression on the nodes that is null for unlabelled ones. A document
    gets the smallest of the labels that reach it first or, with ``by_majority``, the smallest of the
    most frequent ones. Returns ``id``, ``label`` and ``wave`` (the hop count, 0 for a seed) for every
    document that ends up with a label.
    """

    def solve_local(nodes: pa.Table, block: Block) -> dict:
        labels = nodes["label"]
        seed_ranks = np.where(labels.is_valid().to_numpy(), ranks(labels), -1)
        label_ranks, hops = propagate_labels(
            block.is_match,
            seed_ranks,
            nodes["copies"].to_numpy() if by_majority else None,
        )
        reached = np.flatnonzero(label_ranks >= 0)
        return {
            "id": nodes["id"].take(reached),
            "taken": labels.unique().sort().take(label_ranks[reached]),
            "wave": hops[reached].astype(np.int32),
        }

    def get_candidate_labels(
        edges: GraphEdges, frontier: MaterializedFrame
    ) -> DataFrame:
        """Return ``id``, ``label`` and ``copies`` for the labels sent to each neighbour of the frontier."""
        messages = edges.deliveries(frontier).select("id", "label", "copies")
        if edges.crowded is None:
            return messages
        senders = materialize(lookup_join(edges.crowded, frontier, "id"))
        if not by_majority:
            min_labels = graph.smallest_linked("label", edges.crowded, senders)
            return messages.union(min_labels.selectExpr("id", "smallest", "1"))
        votes = graph.join(
            NeighbourTotals(by="label"),
            edges.crowded.withColumn("copies", F.lit(0)),
            senders,
        )
        return messages.union(votes.select("id", "partner_label", "n_partners"))

    def solve_distributed(nodes: DataFrame) -> DataFrame:
        spark = nodes.sparkSession
        edges = GraphEdges(graph, nodes)
        copy_counts = store(nodes.select("id", "copies"), scratch_table)
        frontiers_path = create_scratch_folder(spark, "waves")

        def checkpoint_frontier(df: DataFrame) -> DataFrame:
            df.write.parquet(f"{frontiers_path}/wave={hop}")
            return spark.read.schema(df.schema).parquet(f"{frontiers_path}/wave={hop}")

        reached = previous_frontier = nodes.where("label IS NOT NULL").select(
            "id", "label", "copies"
        )
        for hop in count():
            if not (frontier := store(reached, checkpoint_frontier)).rows:
                return spark.read.parquet(frontiers_path).selectExpr(
                    "id", "label AS taken", "wave"
                )
            votes = (
                get_candidate_labels(edges, frontier)
                .groupBy("id", "label")
                .agg(F.expr("sum(copies) AS votes"))
            )
            assigned = top_n_per_group(
                votes, ["id"], [F.desc("votes"), "label"] if by_majority else ["label"]
            )
            # A neighbour of the frontier is either unvisited or in the current or previous frontier.
            assigned = assigned.join(
                frontier.frame.select("id").union(previous_frontier.select("id")),
                "id",
                "anti",
            )
            reached = lookup_join(assigned.drop("votes"), copy_counts, "id")
            previous_frontier = frontier.frame

    seeded = graph.nodes.withColumn("label", F.expr(seed_label_expr))
    schema = f"id {graph.id_type}, taken {dict(seeded.dtypes)['label']}, wave int"
    labelled = graph.copies.to_members(
        graph.solve(seeded, solve_local, solve_distributed, schema)
    )
    return labelled.selectExpr("id", "taken AS label", "wave")


def compute_pagerank(
    graph: SimilarityGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``id``, ``n_neighbours`` and ``centrality`` for every document that has a match.

    Runs PageRank with similarity scores as edge weights. Ranks start at 1, and in each iteration a
    document distributes its rank in proportion to its scores. The most representative members of a
    cluster rank highest.
    """

    def solve_local(nodes: pa.Table, block: Block) -> dict:
        copy_counts = nodes["copies"].to_numpy()
        adjacency = block.is_match * copy_counts + np.diag(copy_counts - 1)
        edge_weights = adjacency * block.scores
        n_neighbours = adjacency.sum(axis=1)
        weighted_degree = np.where(n_neighbours > 0, edge_weights.sum(axis=1), 1)
        pagerank = np.ones(len(nodes))
        for _ in range(iterations):
            pagerank = (1 - damping) + damping * (
                edge_weights @ (pagerank / weighted_degree)
            )
        return {"id": nodes["id"], "n_neighbours": n_neighbours, "centrality": pagerank}

    def aggregate_messages(
        edges: GraphEdges, state: DataFrame, message_expr: str
    ) -> DataFrame:
        """Add each node's neighbour count (``n_partners``) and score-weighted message sum (``total``) to ``state``."""
        senders = store(
            state.selectExpr("id", "copies", f"copies * ({message_expr}) AS sent"),
            scratch_table,
        )
        messages = edges.deliveries(senders).selectExpr(
            "id", "copies AS n_partners", "sent * score AS total"
        )
        if edges.crowded is not None:
            messages = messages.union(
                graph.join(
                    NeighbourTotals(weight="sent"),
                    lookup_join(edges.crowded, senders, "id"),
                )
            )
        totals = (
            messages.groupBy("id")
            .sum("n_partners", "total")
            .toDF("id", "n_others", "from_others")
        )
        return state.join(totals, "id").selectExpr(
            *state.columns,
            "n_others + copies - 1 AS n_partners",
            f"from_others + (copies - 1) * own_score * ({message_expr}) AS total",
        )

    def solve_distributed(nodes: DataFrame) -> DataFrame:
        edges = GraphEdges(graph, nodes)
        state = nodes.select("id", "copies", self_cosine("weights").alias("own_score"))
        static_columns = [*state.columns, "n_neighbours", "strength"]
        state = scratch_table(
            aggregate_messages(edges, state, "1D")
            .toDF(*static_columns)
            .withColumn("centrality", F.lit(1.0))
        )
        for _ in range(iterations):
            rank_expr = f"{1 - damping}D + {damping}D * total AS centrality"
            state = scratch_table(
                aggregate_messages(edges, state, "centrality / strength").selectExpr(
                    *static_columns, rank_expr
                )
            )
        return state.select("id", "n_neighbours", "centrality")

    schema = f"id {graph.id_type}, n_neighbours bigint, centrality double"
    ranked = graph.solve(graph.nodes, solve_local, solve_distributed, schema).where(
        "n_neighbours > 0"
    )
    return graph.copies.to_members(ranked).select("id", "n_neighbours", "centrality")
