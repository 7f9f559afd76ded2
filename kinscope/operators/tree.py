"""Two-level cluster tree: the lowest-id documents that have matches, each with its top matches as children."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.scores import ranking_order
from kinscope.functions.text import file_name
from kinscope.kernels.reducers import TopKPerRow
from kinscope.operators.lookup import lookup_join
from kinscope.operators.measures import COSINE, ColumnMeasure, Measure
from kinscope.operators.ranking import top_n_per_group
from kinscope.operators.sparse_join import similar_pairs, sparse_join
from kinscope.storage.scratch import materialize, store

# Size limits of the tree format: groups under the root, and children per group.
MAX_GROUPS = 51
MAX_CHILDREN = 51

INITIAL_ROW_LIMIT = 500
# Each batch has roughly this many times as many rows as the previous one.
ROW_LIMIT_GROWTH_FACTOR = 32


def build_cluster_tree(
    vectors: DataFrame, threshold: float, measure: Measure | ColumnMeasure = COSINE
) -> DataFrame:
    """Build a single tree from packed vectors, with one row per child. See ``build_cluster_trees``."""
    return build_cluster_trees(
        vectors.selectExpr("*", "0 AS run"), threshold, measure
    ).drop("run")


def build_cluster_trees(
    vectors: DataFrame,
    threshold: float | str,
    measure: Measure | ColumnMeasure = COSINE,
) -> DataFrame:
    """Build a tree for each ``run``, with one row per child.

    In each similar pair, the smaller id is the parent. A tree contains the smallest ids that have
    children, each with its top-scoring children. The columns are ``run``, ``group_pos``, ``child_pos``,
    ``group_id``, ``group_name``, ``child_id``, ``child_name`` and ``score``.

    The first batch compares the smallest ids with the whole run, which takes linear time and usually
    fills the tree. Runs whose tree is not yet full continue with progressively larger id ranges.
    """
    if isinstance(measure, ColumnMeasure):
        return _with_display_names(
            _apply_tree_limits(
                similar_pairs(vectors, threshold, measure=measure, within=["run"])
            )
        )

    def find_children(parents: DataFrame, candidates: DataFrame) -> DataFrame:
        reducer = TopKPerRow(MAX_CHILDREN, later_only=True)
        return sparse_join(
            parents, candidates, reducer, threshold, measure=measure, within=["run"]
        ).drop("n_matches")

    # The last id in a full batch may have more rows beyond the limit, so defer it to the second batch.
    next_id_expr = f"max(if(place = {INITIAL_ROW_LIMIT}, id, NULL)) OVER (PARTITION BY run) AS next_id"
    initial_batch = store(
        top_n_per_group(
            vectors, ["run"], ["id"], INITIAL_ROW_LIMIT, rank_as="place"
        ).selectExpr("*", next_id_expr),
        n_runs="count_if(place = 1)",
        n_cut_short=f"count_if(place = {INITIAL_ROW_LIMIT})",
    )
    initial_parents = initial_batch.frame.where(
        "next_id IS NULL OR id < next_id"
    ).select(*vectors.columns)
    n_full = f"count_if(group_pos = {MAX_GROUPS} AND child_pos = 1)"
    initial_trees = store(
        _apply_tree_limits(find_children(initial_parents, vectors)), n_full=n_full
    )
    trees = initial_trees.frame
    if (
        initial_batch.metrics["n_cut_short"]
        and initial_trees.metrics["n_full"] < initial_batch.metrics["n_runs"]
    ):
        truncated_runs = initial_batch.frame.where(
            f"place = {INITIAL_ROW_LIMIT}"
        ).select("run", "next_id")
        stride = 1
        while (
            pending_runs := store(
                truncated_runs.join(
                    trees.where(f"group_pos = {MAX_GROUPS}"), "run", "anti"
                )
            )
        ).rows:
            stride *= ROW_LIMIT_GROWTH_FACTOR
            remaining = (
                lookup_join(vectors, pending_runs, "run")
                .where("id >= next_id")
                .select(*vectors.columns)
            )
            boundaries = store(_find_range_boundaries(remaining, stride))
            parents = (
                lookup_join(remaining, boundaries, "run", "left")
                .where("next_id IS NULL OR id < next_id")
                .drop("next_id")
            )
            children = find_children(
                materialize(_drop_excess_duplicates(parents)), remaining
            )
            trees = materialize(
                _apply_tree_limits(
                    children.unionByName(trees.select(*children.columns))
                )
            )
            truncated_runs = boundaries.frame
    return _with_display_names(trees)


def build_tree_from_pairs(pairs: DataFrame) -> DataFrame:
    """Build a tree like ``build_cluster_tree`` from precomputed pairs, using ``id_a`` as the parent."""
    return _with_display_names(
        _apply_tree_limits(pairs.selectExpr("*", "0 AS run"))
    ).drop("run")


def _find_range_boundaries(vectors: DataFrame, stride: int) -> DataFrame:
    """For each ``run`` with enough rows, find a ``next_id`` preceded by about ``stride * INITIAL_ROW_LIMIT`` rows."""
    sample = vectors.select("run", "id").where(f"pmod(xxhash64(id), {stride}) = 0")
    ranked = top_n_per_group(
        sample, ["run"], ["id"], INITIAL_ROW_LIMIT, rank_as="place"
    )
    return ranked.where(f"place = {INITIAL_ROW_LIMIT}").selectExpr(
        "run", "id AS next_id"
    )


def _with_display_names(trees: DataFrame) -> DataFrame:
    return trees.select(
        "run",
        "group_pos",
        "child_pos",
        F.expr("id_a AS group_id"),
        file_name("id_a").alias("group_name"),
        F.expr("id_b AS child_id"),
        file_name("id_b").alias("child_name"),
        "score",
    )


def _drop_excess_duplicates(parents: DataFrame) -> DataFrame:
    """Drop duplicate vectors that cannot appear in the tree.

    If a duplicate has children, so do all duplicates with smaller ids, and those fill the tree first.
    Likewise, ``MAX_CHILDREN`` duplicates of the same row are enough to fill its group.
    """
    vector_key = ["run", "dims", "weights"]
    capped_per_id = top_n_per_group(parents, [*vector_key, "id"], ["id"], MAX_CHILDREN)
    return top_n_per_group(
        capped_per_id, vector_key, ["id"], MAX_GROUPS, with_ties=True
    )


def _apply_tree_limits(children: DataFrame) -> DataFrame:
    top_children = top_n_per_group(
        children,
        ["run", "id_a"],
        ranking_order("id_b"),
        MAX_CHILDREN,
        rank_as="child_pos",
    )
    return top_n_per_group(
        top_children, ["run"], ["id_a"], MAX_GROUPS, rank_as="group_pos", with_ties=True
    )
