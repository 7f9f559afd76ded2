"""Batch execution of run requests against one collection, which is vectorized only once."""

import uuid
from itertools import groupby
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.functions.scores import SCORE_DECIMALS
from kinscope.operators.copies import DuplicateGroups
from kinscope.operators.counting import count_neighbours
from kinscope.operators.packing import materialize_vectors
from kinscope.operators.sparse_join import similar_pairs
from kinscope.operators.tree import build_cluster_trees
from kinscope.operators.vectorizers import field_lengths
from kinscope.plans.similarity import (
    DEFAULT_FORMAT,
    DEFAULT_MEASURE,
    DEFAULT_THRESHOLD,
    DEFAULT_VECTORIZER,
    FORMATS,
)
from kinscope.sinks.pairs import write_pair_lines
from kinscope.sinks.tree import write_tree
from kinscope.sources.collection import Collection
from kinscope.sources.selection import MATCH_ALL, match_queries
from kinscope.storage.files import ManagedFolder, SharedPath
from kinscope.storage.scratch import materialize, scratch_table


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults and add a ``problem`` column with the validation error, or null if valid."""
    defaults = {
        "query_text": MATCH_ALL,
        "vectorizer_name": DEFAULT_VECTORIZER,
        "measure_name": DEFAULT_MEASURE,
        "threshold": DEFAULT_THRESHOLD,
        "out_format": DEFAULT_FORMAT,
    }
    error_expr = f"""CASE
        WHEN out_path IS NULL THEN 'no output path'
        WHEN vectorizer_name != '{DEFAULT_VECTORIZER}' THEN 'unknown vectorizer'
        WHEN measure_name != '{DEFAULT_MEASURE}' THEN 'unknown measure'
        WHEN out_format NOT IN {FORMATS} THEN 'unknown format'
    END"""
    with_defaults = requests.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )
    return with_defaults.withColumn("problem", F.expr(error_expr))


def output_path(root: str, request_id: int, out_path: str) -> str:
    """Build a request's output path, sanitizing ``out_path`` to prevent traversal outside its folder."""
    segments = [
        quote(segment, safe=" ")
        for segment in out_path.split("/")
        if segment not in ("", ".", "..")
    ]
    return "/".join([root, f"request-{request_id}", *(segments or ["output"])])


def run_requests(
    collection: Collection, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Run every valid request and write its output under ``output_dir``, which must not exist yet.

    Returns ``request_id``, ``status`` ('done' or 'rejected'), ``problem``, ``n_docs`` and ``n_pairs``.
    All requests share the same joins, keyed by run, so adding requests does not add Spark jobs.
    Scores are compared with thresholds at nine decimal places. Document ids must be unique.
    """
    spark = requests.sparkSession
    if SharedPath(spark, output_dir).exists():
        raise FileExistsError(f"the output folder {output_dir} exists already")
    checked_requests = materialize(
        validate_requests(requests).withColumnRenamed("request_id", "run")
    )
    valid_requests = checked_requests.where("problem IS NULL")
    # Cosine similarity is in [-1, 1], so clamping the threshold is safe. NaN clamps to the upper bound.
    clamped_threshold = "cast(least(greatest(threshold, -2), 2) AS decimal(30, 25))"
    cutoff = (
        f"double(ceil({clamped_threshold}, {SCORE_DECIMALS}) - 0.5e-{SCORE_DECIMALS}BD)"
    )
    queries = valid_requests.selectExpr(
        "run", "query_text", "out_format", f"{cutoff} AS threshold"
    )
    matched_documents = materialize(match_queries(collection.rows(), ["id"], queries))
    vectors = materialize(
        materialize_vectors(field_lengths(collection)).join(matched_documents, "id")
    )

    def filter_by_format(out_format: str) -> tuple[DataFrame, DataFrame]:
        condition = f"out_format = '{out_format}'"
        return vectors.where(condition).drop("out_format"), valid_requests.where(
            condition
        ).select("run", "out_path")

    pair_counts = _write_lines(spark, *filter_by_format("csv"), output_dir).union(
        _write_trees(spark, *filter_by_format("cluster"), output_dir)
    )
    document_counts = matched_documents.groupBy("run").agg(F.expr("count(*) AS n_docs"))
    return (
        checked_requests.join(document_counts, "run", "left")
        .join(pair_counts, "run", "left")
        .selectExpr(
            "run AS request_id",
            "nvl2(problem, 'rejected', 'done') AS status",
            "problem",
            "nvl2(problem, NULL, coalesce(n_docs, 0)) AS n_docs",
            "nvl2(problem, NULL, coalesce(n_pairs, 0)) AS n_pairs",
        )
    )


def _write_lines(
    spark: SparkSession, vectors: DataFrame, runs: DataFrame, root: str
) -> DataFrame:
    """Stage all pairs in one write, move each run's partition to its output path, and return pair counts."""
    pairs = scratch_table(similar_pairs(vectors, "threshold", within=["run"]))
    staging = ManagedFolder(spark, f"{root}/_staging-{uuid.uuid4().hex}")
    write_pair_lines(pairs, f"{staging}/lines", apart_by=["run"])
    for run, out_path in runs.toLocalIterator():
        partition_dir = staging / f"lines/run={run}"
        target_dir = SharedPath(spark, output_path(root, run, out_path))
        if partition_dir.exists():
            partition_dir.move_to(target_dir)
        (target_dir / "_SUCCESS").write_text("")
    staging.discard()
    return pairs.groupBy("run").agg(F.expr("count(*) AS n_pairs"))


def _write_trees(
    spark: SparkSession, vectors: DataFrame, runs: DataFrame, root: str
) -> DataFrame:
    """Write each run's cluster tree and return pair counts, without materializing the pairs."""
    children = runs.join(build_cluster_trees(vectors, "threshold"), "run", "left")
    rows_by_run = (
        children.repartition("run").sortWithinPartitions("run").toLocalIterator()
    )
    for (run, out_path), rows in groupby(
        rows_by_run, lambda row: (row.run, row.out_path)
    ):
        write_tree(
            spark,
            (row for row in rows if row.group_pos),
            output_path(root, run, out_path),
        )
    neighbour_counts = count_neighbours(
        DuplicateGroups(vectors), "threshold", within=["run"]
    )
    return neighbour_counts.groupBy("run").agg(
        F.expr("sum(copies * n_partners) DIV 2 AS n_pairs")
    )
