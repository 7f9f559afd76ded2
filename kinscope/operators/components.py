"""Connected components and spanning forests of an edge list."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.scores import ranking_order
from kinscope.kernels.graphs import spanning_forest
from kinscope.operators.lookup import lookup_join
from kinscope.operators.pair_scores import join_pair_attributes
from kinscope.operators.ranking import top_n_per_group
from kinscope.storage.scratch import (
    MaterializedFrame,
    materialize,
    scratch_table,
    store,
)

# Contraction stops once the remaining edges fit in a single task.
MAX_TASK_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest connected id) for every id in ``id_a`` and ``id_b``.

    Each task first computes partial components from its local edges. Only the edges between partial
    components remain, and those are contracted in a logarithmic number of iterations.
    """

    def find_partial_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_roots(pa.Table.from_batches([batch])).to_batches()

    return merge_partial_components(
        edges.select("id_a", "id_b").mapInArrow(
            find_partial_components, _roots_schema(edges)
        )
    )


def merge_partial_components(pieces: DataFrame) -> DataFrame:
    """Merge overlapping partial components, returning the same columns as ``connected_components``.

    ``pieces`` maps each ``id`` to ``root``, the smallest id in its partial component.
    """
    pieces = materialize(pieces)
    min_roots = store(pieces.groupBy("id").agg(F.expr("min(root) AS piece")))
    cross_edges = (
        lookup_join(pieces, min_roots, "id")
        .where("root != piece")
        .selectExpr("root AS id_a", "piece AS id_b")
    )
    merged = _components_by_contraction(store(cross_edges.distinct())).toDF(
        "piece", "root"
    )
    return lookup_join(min_roots.frame, merged, "piece", "left").selectExpr(
        "id", "coalesce(root, piece) AS component_id"
    )


def _roots_schema(edges: DataFrame) -> str:
    id_type = dict(edges.dtypes)["id_a"]
    return f"id {id_type}, root {id_type}"


def _find_roots(edges: pa.Table) -> pa.Table:
    """Map each id in ``edges`` to the smallest id reachable through those edges."""
    ids = pc.unique(
        pa.chunked_array(edges["id_a"].chunks + edges["id_b"].chunks)
    ).sort()
    a, b = (
        pc.index_in(edges[endpoint], ids).to_numpy() for endpoint in ("id_a", "id_b")
    )
    _, root = spanning_forest(a, b, len(ids))
    return pa.table({"id": ids, "root": ids.take(root)})


def _components_by_contraction(edges: MaterializedFrame) -> DataFrame:
    """Compute the ``root`` of each ``id`` by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

    Each node merges into the neighbour with the lowest hash. Unlike ids, hashes do not increase
    monotonically along a path, so each iteration shrinks the graph by a constant factor.
    """
    if edges.rows <= MAX_TASK_EDGES:
        return edges.frame.groupBy().applyInArrow(
            _find_roots, _roots_schema(edges.frame)
        )
    adjacency = edges.frame.selectExpr(
        "stack(4, id_a, id_b, id_b, id_a, id_a, id_a, id_b, id_b) AS (id, other)"
    )
    node_map = materialize(
        adjacency.groupBy("id").agg(
            F.expr(f"min_by(other, xxhash64(other, {edges.rows})) AS node")
        )
    )
    contracted = (
        join_pair_attributes(edges.frame, node_map)
        .where("node_a != node_b")
        .selectExpr("least(node_a, node_b) AS id_a", "greatest(node_a, node_b) AS id_b")
    )
    roots = _components_by_contraction(
        store(contracted.distinct(), scratch_table)
    ).toDF("node", "top")
    labels = scratch_table(
        lookup_join(node_map, roots, "node", "left").selectExpr(
            "id", "coalesce(top, node) AS top"
        )
    )
    return lookup_join(
        labels, labels.groupBy("top").agg(F.expr("min(id) AS root")), "top"
    ).select("id", "root")


def maximum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges (``id_a``, ``id_b``, ``score``) of the maximum spanning forest.

    Uses Boruvka's algorithm: in each iteration, every tree selects its highest-scoring outgoing edge,
    which at least halves the number of trees.
    """
    forest = edges.limit(0)
    outgoing = store(
        edges.selectExpr("struct(id_a, id_b) AS edge", "score", "id_a", "id_b")
    )
    while outgoing.rows:
        candidates = outgoing.frame.selectExpr(
            "*", "explode(array(id_a, id_b)) AS tree"
        )
        best_edges = materialize(
            top_n_per_group(candidates, ["tree"], ranking_order("edge"))
            .drop("tree")
            .distinct()
        )
        forest = forest.unionByName(best_edges.select("edge.*", "score"))
        cross_edges = (
            join_pair_attributes(outgoing.frame, connected_components(best_edges))
            .where("component_id_a != component_id_b")
            .selectExpr(
                "edge", "score", "component_id_a AS id_a", "component_id_b AS id_b"
            )
        )
        outgoing = store(cross_edges, scratch_table)
    return forest
