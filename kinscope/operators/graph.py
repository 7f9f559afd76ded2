"""Similarity graph with distinct vectors as nodes and similar pairs as edges.

A dense cluster of near-duplicates has quadratically many edges, so these are never materialized:
the similarity join reduces them within each tile. Iterative algorithms materialize all other edges
once, as ``GraphEdges``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.kernels.matrices import ranks, vector_rows
from kinscope.kernels.reducers import (
    AllMatches,
    ConnectedRows,
    NeighbourCounts,
    Reducer,
    NeighbourMinimum,
)
from kinscope.kernels.scoring import Block, iter_group_batches, score_block
from kinscope.operators.components import merge_partial_components
from kinscope.operators.copies import DuplicateGroups
from kinscope.operators.filing import prefix_buckets
from kinscope.operators.lookup import lookup_join, derive_lookup_table
from kinscope.operators.measures import COSINE
from kinscope.operators.partitioning import map_groups, choose_task_count
from kinscope.operators.ranking import top_n_per_group
from kinscope.operators.tiles import join_buckets
from kinscope.storage.scratch import (
    MaterializedFrame,
    materialize,
    scratch_table,
    store,
)

# Maximum component size for which a single task computes the full score matrix.
MAX_TASK_NODES = 2048
_NODES_PER_TASK = 50_000
# Nodes with more edges than this are treated as high-degree.
MAX_MATERIALIZED_EDGES = 256

TaskFunction = Callable[[pa.Table, Block], dict[str, pa.ChunkedArray | np.ndarray]]


class SimilarityGraph:
    """Graph of packed vectors, connected when their cosine similarity meets a threshold below 1."""

    def __init__(self, vectors: DataFrame, threshold: float):
        if not threshold < 1:
            raise ValueError(
                "the threshold must be below 1, so that equal vectors are linked"
            )
        self.threshold = threshold
        self.copies = DuplicateGroups(vectors)
        distinct = self.copies.distinct
        self.nodes = materialize(
            distinct.withColumn("buckets", prefix_buckets(distinct, None, threshold))
        )
        self.id_type = dict(self.nodes.dtypes)["id"]

    def join(
        self, reducer: Reducer, nodes: DataFrame, targets: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``reducer`` to the edges among ``nodes``, or from ``nodes`` to ``targets``."""
        return join_buckets(nodes, targets, reducer, threshold=self.threshold)

    def smallest_linked(
        self, column: str, nodes: DataFrame, targets: DataFrame | None = None
    ) -> DataFrame:
        """Return each connected node's ``id``, its neighbours' ``smallest`` column value and that edge's ``score``."""
        return top_n_per_group(
            self.join(NeighbourMinimum(column), nodes, targets), ["id"], ["smallest"]
        )

    def components(self, nodes: DataFrame) -> DataFrame:
        """Add ``component_id``, each node's connected component in the subgraph induced by ``nodes``."""
        # Computing components in a separate step after the join would need a second Python worker per task.
        labels = merge_partial_components(self.join(ConnectedRows(), nodes))
        return lookup_join(nodes, labels, "id", "left").withColumn(
            "component_id", F.coalesce("component_id", "id")
        )

    def map_subgraphs(
        self, nodes: DataFrame, key: str, local_fn: TaskFunction, schema: str
    ) -> DataFrame:
        """Call ``local_fn(nodes, block)`` on complete, bounded-size groups in id order, with intra-group edges."""
        threshold = self.threshold

        def process_groups(rows: pa.Table, group_ids: np.ndarray) -> Iterator[pa.Table]:
            vectors = vector_rows(rows)
            for indices in iter_group_batches(group_ids, ranks(rows["id"])):
                pair_mask = (group_ids[indices, None] == group_ids[indices]) & (
                    indices[:, None] != indices
                )
                block = score_block(
                    vectors, indices, indices, pair_mask, COSINE.score, threshold
                )
                yield pa.table(local_fn(rows.take(indices), block))

        n_tasks = choose_task_count(
            nodes.sparkSession, self.copies.stored.rows / _NODES_PER_TASK
        )
        return map_groups(
            nodes.repartition(n_tasks, key), [key], process_groups, schema
        )

    def solve(
        self,
        nodes: DataFrame,
        local_fn: TaskFunction,
        distributed_fn: Callable[[DataFrame], DataFrame],
        schema: str,
    ) -> DataFrame:
        """Run an algorithm that processes each connected component independently.

        Small components are partitioned across tasks, where ``local_fn(nodes, block)`` receives complete
        components in id order with their square score matrix. This takes one shuffle regardless of the
        number of iterations. Nodes of large components are passed to the iterative ``distributed_fn``.
        """
        nodes = self.components(nodes)
        component_sizes = nodes.groupBy("component_id").count()
        large_components = store(
            component_sizes.where(f"count > {MAX_TASK_NODES}").select("component_id")
        )
        local_nodes = (
            lookup_join(nodes, large_components, "component_id", "anti")
            if large_components.rows
            else nodes
        )
        result = self.map_subgraphs(local_nodes, "component_id", local_fn, schema)
        if large_components.rows:
            distributed_nodes = lookup_join(
                nodes, large_components, "component_id", "semi"
            ).drop("component_id")
            result = result.unionByName(distributed_fn(materialize(distributed_nodes)))
        return result


class GraphEdges:
    """Edges among materialized ``nodes``, prepared for iterative message passing.

    Edges with a low-degree endpoint are scored once and materialized, at most ``MAX_MATERIALIZED_EDGES``
    per such node. Only edges between high-degree nodes need a similarity join on each iteration.
    ``crowded`` holds those nodes, or None if there are none.
    """

    def __init__(self, graph: SimilarityGraph, nodes: DataFrame):
        vectors = nodes.selectExpr("id", "dims", "weights", "buckets")
        counts = graph.join(NeighbourCounts(), vectors.withColumn("copies", F.lit(1)))
        degree_flags = counts.groupBy("id").agg(
            F.expr(f"sum(n_partners) > {MAX_MATERIALIZED_EDGES} AS is_crowded")
        )
        high_degree = store(degree_flags.where("is_crowded"))
        flagged = scratch_table(lookup_join(vectors, high_degree, "id", "left"))
        self.crowded = (
            scratch_table(flagged.where("is_crowded").drop("is_crowded"))
            if high_degree.rows
            else None
        )
        edges = graph.join(
            AllMatches(("id", "is_crowded")),
            flagged.where("is_crowded IS NULL"),
            flagged,
        )
        endpoints_sql = (
            "stack(2, id_a, id_b, if(is_crowded_b, id_b, NULL), id_a) AS (id, sender)"
        )
        self._listed = scratch_table(
            edges.selectExpr(endpoints_sql, "score").where("id IS NOT NULL")
        )

    def deliveries(self, senders: MaterializedFrame) -> DataFrame:
        """Return a message per materialized edge of each sender: recipient ``id``, ``score`` and sender attributes."""
        renamed = senders.frame.withColumnRenamed("id", "sender")
        return lookup_join(
            self._listed, derive_lookup_table(senders, renamed), "sender"
        ).drop("sender")
