"""Profile a collection: field usage, field similarity and outlier documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.scores import quantize_score
from kinscope.functions.text import total_length, utf16_length
from kinscope.functions.vectors import norm
from kinscope.operators.lookup import lookup_join
from kinscope.operators.packing import to_packed_vectors
from kinscope.operators.pair_scores import join_pair_attributes
from kinscope.operators.partitioning import spread, choose_task_count
from kinscope.operators.ranking import top_n_per_group
from kinscope.storage.scratch import materialize

# Vectors longer than this are sliced before computing the pairwise products of their entries.
SLICE_ENTRIES = 256

# 2^12 HyperLogLog registers give distinct counts a standard error of about 1.6%.
_SKETCH_BITS = 12
_PERCENTILE_ACCURACY = 1000


def field_catalog(documents: DataFrame, fields: DataFrame) -> DataFrame:
    """Return ``n_shards``, ``n_docs``, ``n_values`` and ``total_length`` per declared or observed ``field_name``."""
    observed_fields = documents.selectExpr(
        "explode(doc_fields) AS (field_name, field_values)"
    ).select(
        "field_name",
        F.expr("int(field_values IS NOT NULL) AS n_docs"),
        F.expr("array_size(array_compact(field_values)) AS n_values"),
        total_length("field_values").alias("total_length"),
    )
    declared_fields = fields.selectExpr("field_name", "1 AS n_shards")
    metric_columns = ("n_shards", "n_docs", "n_values", "total_length")
    return (
        observed_fields.unionByName(declared_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns)
        )
    )


def field_statistics(documents: DataFrame) -> DataFrame:
    """Return ``n_values`` and approximate ``n_distinct``, ``median_length`` and ``p95_length`` per ``field_name``.

    The estimates use mergeable sketches, so raw values are never shuffled by field.
    """
    values = (
        spread(documents, "id")
        .selectExpr("explode(doc_fields) AS (field_name, field_values)")
        .selectExpr("field_name", "explode(field_values) AS value")
        .where("value IS NOT NULL")
        .select(
            "field_name",
            F.expr("xxhash64(value) AS value_hash"),
            utf16_length("value").alias("length"),
        )
    )
    return (
        values.groupBy("field_name")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(value_hash, {_SKETCH_BITS})) AS n_distinct"
            ),
            F.expr(
                f"percentile_approx(length, array(0.5, 0.95), {_PERCENTILE_ACCURACY}) AS lengths"
            ),
        )
        .selectExpr(
            "field_name",
            "n_values",
            "least(n_distinct, n_values) AS n_distinct",
            "lengths[0] AS median_length",
            "lengths[1] AS p95_length",
        )
    )


def similar_dimensions(entries: DataFrame, threshold: float) -> DataFrame:
    """Find dimension pairs whose cosine similarity across all documents meets a positive threshold.

    Returns ``dim_a`` < ``dim_b``, ``score`` and ``n_docs``, the number of documents containing both.
    Per-dimension vectors would be as long as the collection, so they are never built. Instead, each
    document's pairwise products are partially aggregated before the shuffle.
    """
    entries_sql = (
        "zip_with(dims, weights, (dim, weight) -> struct(dim AS dim, weight AS weight))"
    )
    vectors = materialize(
        to_packed_vectors(entries).selectExpr(f"{entries_sql} AS entries")
    )
    norms = (
        vectors.selectExpr("inline(entries)")
        .groupBy(F.expr("dim AS id"))
        .agg(F.expr("sqrt(sum(weight * weight)) AS norm"))
    )
    unsliced = vectors.where(f"size(entries) <= {SLICE_ENTRIES}").selectExpr(
        "entries AS first", "entries AS second"
    )
    sliced = (
        vectors.where(f"size(entries) > {SLICE_ENTRIES}")
        .selectExpr("*", f"explode(sequence(1, size(entries), {SLICE_ENTRIES})) AS i")
        .selectExpr("*", f"explode(sequence(i, size(entries), {SLICE_ENTRIES})) AS j")
        .selectExpr(
            f"slice(entries, i, {SLICE_ENTRIES}) AS first",
            f"slice(entries, j, {SLICE_ENTRIES}) AS second",
        )
        .repartition(choose_task_count(entries.sparkSession))
    )
    dot_products = (
        unsliced.union(sliced)
        .selectExpr("explode(first) AS a", "second")
        .selectExpr("a", "explode(second) AS b")
        .where("a.dim < b.dim")
        .groupBy(F.expr("a.dim AS id_a"), F.expr("b.dim AS id_b"))
        .agg(F.expr("sum(a.weight * b.weight) AS dot"), F.expr("count(*) AS n_docs"))
    )
    return (
        join_pair_attributes(dot_products, norms, "inner")
        .selectExpr(
            "id_a AS dim_a",
            "id_b AS dim_b",
            "dot / (norm_a * norm_b) AS score",
            "n_docs",
        )
        .where(F.col("score") >= threshold)
    )


def centroid_outliers(entries: DataFrame, group_col: str, count: int) -> DataFrame:
    """Find the ``count`` documents per group that are least similar to the centroid of its unit vectors.

    Returns the group column, ``rank``, ``id``, ``score`` (cosine similarity to the centroid) and the
    group's ``n_docs``.
    """
    vectors = materialize(
        to_packed_vectors(entries).withColumn("norm", norm("weights"))
    )
    normalized_entries = vectors.selectExpr(
        "*", "posexplode(dims) AS (position, dim)"
    ).selectExpr(group_col, "id", "position", "dim", "weights[position] / norm AS unit")
    sums = materialize(
        normalized_entries.groupBy(group_col, "dim").agg(
            F.expr("sum(unit) AS total"), F.expr("count_if(position = 0) AS n_docs")
        )
    )
    centroids = sums.groupBy(group_col).agg(
        F.expr("sqrt(sum(total * total)) AS norm"), F.expr("sum(n_docs) AS n_docs")
    )
    with_totals = lookup_join(
        normalized_entries, sums.drop("n_docs"), [group_col, "dim"]
    )
    dot_products = with_totals.groupBy(group_col, "id").agg(
        F.expr("sum(unit * total) AS dot")
    )
    scored = lookup_join(dot_products, centroids, group_col).selectExpr(
        "*", "dot / norm AS score"
    )
    outliers = top_n_per_group(
        scored, [group_col], [quantize_score(), "id"], count, rank_as="rank"
    )
    return outliers.select(group_col, "rank", "id", "score", "n_docs")
