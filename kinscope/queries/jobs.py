"""End-to-end similarity jobs, from reading the source to writing the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.functions.scores import SCORE_DECIMALS
from kinscope.operators.lookup import lookup_join
from kinscope.operators.packing import materialize_vectors
from kinscope.operators.sparse_join import similar_pairs
from kinscope.operators.vectorizers import field_lengths
from kinscope.plans.ingest import find_pairs_within_scans
from kinscope.plans.requests import run_requests
from kinscope.plans.resumable import ResumableRun
from kinscope.plans.similarity import SimilarityJob
from kinscope.queries.inputs import KEYWORD, THRESHOLD, build_paged_index, run_index_job
from kinscope.sinks.pairs import read_quoted_csv, write_quoted_csv
from kinscope.sinks.tree import read_tree
from kinscope.sources.collection import read_index
from kinscope.sources.tables import read_table, table_path
from kinscope.storage.scratch import create_scratch_folder


def similarity_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write document pairs with similar field lengths as CSV, and return the pairs with their lines."""
    return run_index_job(spark, data_dir)


def similarity_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON cluster tree as an overview of the entire index, and return its child rows."""
    return run_index_job(spark, data_dir, format="cluster")


def keyword_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the similar pairs among documents matching the keyword."""
    return run_index_job(spark, data_dir, query=KEYWORD)


def keyword_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON cluster tree for documents matching the keyword, and return its child rows."""
    return run_index_job(spark, data_dir, query=KEYWORD, format="cluster")


def hash_ordered_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV and cluster tree with the lower id hash first, for consumers that expect that order.

    Returns every pair with its CSV line and its tree positions, which are null if it is not in the tree.
    """
    tree_out = f"{create_scratch_folder(spark, 'job')}/clusters.json"
    pairs = run_index_job(spark, data_dir, hash_order=True, tree_out=tree_out)
    tree_positions = read_tree(spark, tree_out).selectExpr(
        "group_id AS id_a", "child_id AS id_b", "group_pos", "child_pos"
    )
    return lookup_join(pairs, tree_positions, ["id_a", "id_b"], "left")


def typed_records_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON cluster tree for a table whose fields are typed columns, and return its child rows."""
    out_path = f"{create_scratch_folder(spark, 'job')}/clusters.json"
    job = SimilarityJob(
        table_path(data_dir, "file_records"),
        out_path,
        round_scores=True,
        format="cluster",
    )
    return job.run(spark).withColumn("score", F.round("score", SCORE_DECIMALS))


def paged_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity job on a paginated source that mimics a search service, and return its pairs."""
    out_path = f"{create_scratch_folder(spark, 'job')}/output"
    fields_path = table_path(data_dir, "index_fields")
    return SimilarityJob(
        build_paged_index(spark, data_dir, "doc_fields"), out_path, fields_path
    ).run(spark, keep_pairs=True)


def requested_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all valid run requests, and report each request's status, document count and pair count."""
    requests = read_table(spark, data_dir, "run_requests")
    output_dir = f"{create_scratch_folder(spark, 'requests')}/runs"
    return run_requests(read_index(spark, data_dir), requests, output_dir).drop(
        "problem"
    )


def resumable_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the pair table, stopping after the first work unit and then resuming."""
    index = read_index(spark, data_dir)
    run = ResumableRun(create_scratch_folder(spark, "resumable"), units=3)
    run.advance(index, max_units=1)
    run.advance(index)
    return run.read(spark)


def response_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the similar pairs within each scan of the raw response log."""
    responses, fields = (
        read_table(spark, data_dir, name) for name in ("result_pages", "index_fields")
    )
    return find_pairs_within_scans(
        responses, fields, create_scratch_folder(spark, "scans")
    )


def same_host_pairs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the similar pairs within each host as quoted CSV, and read them back."""
    documents_with_host = (
        read_index(spark, data_dir).where("host IS NOT NULL").keeping("host")
    )
    pairs = similar_pairs(
        materialize_vectors(field_lengths(documents_with_host)),
        THRESHOLD,
        within=["host"],
    )
    output_dir = f"{create_scratch_folder(spark, 'export')}/pairs"
    write_quoted_csv(pairs, output_dir)
    return read_quoted_csv(spark, output_dir, pairs.schema)
