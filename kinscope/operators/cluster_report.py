"""Summary statistics for the clusters of a similarity graph, without materializing their pairs.

Small clusters are scored pairwise in a single task. In a large cluster, the sum of a member's cosines
equals its dot product with the sum of the cluster's unit vectors, so all means take linear time. Only
the minimum cosine needs pairwise scoring, which the triangle inequality limits to peripheral members.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.scores import ranking_order
from kinscope.functions.vectors import norm
from kinscope.kernels.matrices import ranks
from kinscope.kernels.scoring import Block, Tiles
from kinscope.operators.graph import SimilarityGraph
from kinscope.operators.lookup import lookup_join, with_group_aggregates
from kinscope.operators.packing import to_entries
from kinscope.operators.partitioning import repartition_for_explode
from kinscope.operators.ranking import top_n_per_group
from kinscope.operators.tiles import join_buckets
from kinscope.storage.scratch import materialize, store

# Clusters with at most this many distinct vectors are scored pairwise.
MAX_SMALL_NODES = 512

# Numerical error tolerance for an angle computed from a cosine near 1.
_ANGLE_ERROR = 1e-5


def describe_clusters(graph: SimilarityGraph, top_count: int = 3) -> DataFrame:
    """Return one summary row per connected component with at least two documents.

    - ``cluster_id`` and ``n_docs``: the cluster's smallest id and its size.
    - ``min_score`` and ``mean_score``: the minimum and mean cosine over all pairs, adjacent or not.
    - ``typical_id``: the member with the highest mean cosine to the others, rounded to nine decimals.
    - ``top_dims``: the ``top_count`` dimensions with the largest positive total weight, largest first.

    Ties go to the smaller id or dimension.
    """
    nodes = graph.components(graph.nodes).selectExpr(
        "component_id AS cluster_id", "id", "copies", "dims", "weights"
    )
    size_aggregates = {
        "n_docs": "sum(copies)",
        "is_small": f"count(*) <= {MAX_SMALL_NODES}",
    }
    nodes_with_size = with_group_aggregates(
        materialize(nodes), "cluster_id", "n_docs > 1", **size_aggregates
    )
    members = store(nodes_with_size, large="count_if(NOT is_small)")
    scores = _small_cluster_scores(graph, members.frame.where("is_small"))
    totals = _totals(
        repartition_for_explode(
            replace(members, frame=members.frame.where("is_small")), "cluster_id"
        )
    )
    top_dims = _top_dimensions(totals, top_count)
    if members.metrics["large"]:
        large_clusters = materialize(
            members.frame.where("NOT is_small").withColumn("norm", norm("weights"))
        )
        large_totals = materialize(
            _totals(large_clusters, "sum(copies * weight / norm) AS factor")
        )
        scores = scores.unionByName(
            _large_cluster_scores(large_clusters, large_totals.drop("total")).select(
                *scores.columns
            )
        )
        top_dims = top_dims.union(_top_dimensions(large_totals, top_count))
    return scores.join(top_dims, "cluster_id")


def _totals(members: DataFrame, *others: str) -> DataFrame:
    """Compute the ``total`` weight and the SQL aggregates in ``others`` per cluster and ``dim``."""
    aggregates = map(F.expr, ["sum(copies * weight) AS total", *others])
    return to_entries(members).groupBy("cluster_id", "dim").agg(*aggregates)


def _summarize_scores(dot_products: DataFrame, *others: str) -> DataFrame:
    """Compute ``mean_score``, ``typical_id`` and any extra SQL aggregates per cluster from member cosine sums."""
    return (
        dot_products.withColumn("score", F.expr("(product - 1) / (n_docs - 1)"))
        .groupBy("cluster_id", "n_docs")
        .agg(
            *map(F.expr, others),
            F.expr("sum(copies * score) / n_docs AS mean_score"),
            F.min_by("id", F.struct(*ranking_order("id"))).alias("typical_id"),
        )
    )


def _small_cluster_scores(graph: SimilarityGraph, members: DataFrame) -> DataFrame:
    def score_members(nodes: pa.Table, block: Block) -> dict:
        cluster_index = ranks(nodes["cluster_id"])
        same_cluster = cluster_index[:, None] == cluster_index
        return {
            name: nodes[name] for name in ("cluster_id", "id", "n_docs", "copies")
        } | {
            "product": np.where(same_cluster, block.scores, 0)
            @ nodes["copies"].to_numpy(),
            "lowest": np.where(same_cluster, block.scores, np.inf).min(axis=1),
        }

    id_fields = f"cluster_id {graph.id_type}, id {graph.id_type}"
    schema = f"{id_fields}, n_docs bigint, copies bigint, product double, lowest double"
    return _summarize_scores(
        graph.map_subgraphs(members, "cluster_id", score_members, schema),
        "min(lowest) AS min_score",
    )


def _large_cluster_scores(members: DataFrame, centroids: DataFrame) -> DataFrame:
    dot_products = materialize(_products(members, centroids))
    centroid_norm_expr = "sqrt(greatest(sum(copies * product), 0)) AS centre_norm"
    summary = materialize(
        _summarize_scores(
            dot_products, centroid_norm_expr, "min(struct(product, id)) AS outlier"
        )
    )
    return summary.join(_min_scores(members, dot_products, summary), "cluster_id")


def _products(members: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute the dot ``product`` of each member's unit vector and its cluster's vector (a ``factor`` per ``dim``)."""
    return (
        lookup_join(to_entries(members), factors, ["cluster_id", "dim"], "left")
        .groupBy("cluster_id", "n_docs", "id", "copies")
        .agg(F.expr("coalesce(sum(factor * weight / norm), 0) AS product"))
    )


def _top_dimensions(totals: DataFrame, count: int) -> DataFrame:
    ranked_dims = top_n_per_group(
        totals, ["cluster_id"], [F.desc("total"), "dim"], count, rank_as="place"
    )
    top_dims_expr = "sort_array(collect_list(struct(place, dim)) FILTER (WHERE total > 0)).dim AS top_dims"
    return ranked_dims.groupBy("cluster_id").agg(F.expr(top_dims_expr))


def _angle(product: str, length: str = "1") -> str:
    """Build SQL for the angle between a unit vector and a vector of norm ``length``; pi if the norm is 0."""
    return f"acos(least(greatest(try_divide({product}, {length}), -1), 1))"


def _min_scores(
    members: DataFrame, dot_products: DataFrame, summary: DataFrame
) -> DataFrame:
    """Compute the ``min_score`` of each cluster.

    The member farthest from the centroid is scored against all others first, giving a lower bound on
    the widest angle. The angle between two members is at most the sum of their angles to the centroid.
    So in any wider pair, one member's angle to the centroid exceeds half the bound, and the other's
    exceeds the bound minus the cluster radius. Only these candidates are compared, in tiles. Without
    negative weights, a cosine of 0 is already the minimum and no search is needed.
    """
    outliers = lookup_join(members, summary.select("outlier.id"), "id", "semi")
    factors = to_entries(outliers).selectExpr(
        "cluster_id", "dim", "weight / norm AS factor"
    )
    initial_scores = materialize(
        _products(members, factors)
        .groupBy("cluster_id")
        .agg(F.expr("min(product) AS score"))
    )
    score_floors = members.groupBy("cluster_id").agg(
        F.expr("if(min(array_min(weights)) < 0, -1, 0) AS floor")
    )
    bounds = (
        summary.join(initial_scores, "cluster_id")
        .join(score_floors, "cluster_id")
        .where("score > floor")
        .selectExpr(
            "cluster_id",
            "centre_norm",
            f"{_angle('score')} - {_ANGLE_ERROR} AS to_beat",
            f"{_angle('outlier.product', 'centre_norm')} AS radius",
        )
    )
    candidates = materialize(
        lookup_join(dot_products, bounds, "cluster_id")
        .withColumn("angle", F.expr(_angle("product", "centre_norm")))
        .where("angle + radius >= to_beat")
        .selectExpr("id", "2 * angle >= to_beat AS is_far", "array(0L) AS buckets")
        .join(members.select("cluster_id", "id", "dims", "weights"), "id")
    )
    scores = join_buckets(
        candidates.where("is_far"),
        candidates,
        _MinScoreReducer(),
        within=["cluster_id"],
        share_one_bucket=True,
    )
    return (
        initial_scores.unionByName(scores.drop("id"))
        .groupBy("cluster_id")
        .agg(F.expr("min(score) AS min_score"))
    )


@dataclass(frozen=True)
class _MinScoreReducer:
    """Reducer that computes the minimum ``score`` per ``id``."""

    values = "score double"
    carried = {"id": ("a", "id")}

    def reduce(self, tiles: Tiles):
        min_scores = np.full(len(tiles.rows), np.inf)
        for block in tiles.directed_blocks():
            min_scores[block.left] = np.minimum(
                min_scores[block.left], block.match_scores(others=np.inf).min(axis=1)
            )
        rows = np.flatnonzero(min_scores < np.inf)
        yield {"a": rows, "score": min_scores[rows]}
