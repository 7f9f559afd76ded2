"""Queries that scan, filter and ingest source documents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.functions.text import has_word
from kinscope.plans.ingest import ResponseStore
from kinscope.queries.inputs import KEYWORD, build_paged_index
from kinscope.sources.collection import read_index
from kinscope.sources.exports import read_export, write_export
from kinscope.sources.paged import scan_pages
from kinscope.sources.responses import compute_resume_points
from kinscope.sources.selection import MATCH_ALL, match_queries, scan_documents
from kinscope.sources.tables import SCHEMAS, read_table
from kinscope.storage.scratch import create_scratch_folder

_log = logging.getLogger(__name__)


def paged_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full index with pagination and return each document's offset, page, field count and value count."""
    return scan_pages(
        spark, build_paged_index(spark, data_dir, "doc_fields")
    ).selectExpr(
        "id",
        "row_offset",
        "page_start",
        "num_found",
        "coalesce(array_size(map_keys(doc_fields)), 0) AS n_fields",
        "coalesce(array_size(array_compact(flatten(array_compact(map_values(doc_fields))))), 0L) AS n_values",
    )


def scan_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read 2500 documents from offset 100 of the paged index without over-fetching."""
    pages = scan_pages(
        spark, build_paged_index(spark, data_dir, "host"), start=100, limit=2500
    )
    return pages.select("row_offset", "id", "host", "num_found")


def scan_field_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the index, projecting four stored fields as columns."""
    return scan_documents(
        read_table(spark, data_dir, "index_docs"),
        fields=["title", "tags", "lang", "page_count"],
    )


def select_documents_by_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select English HTML and PDF documents indexed since February 2025 that do not contain the keyword."""
    return (
        read_table(spark, data_dir, "index_docs")
        .where("indexed_at >= TIMESTAMP '2025-02-01 00:00:00Z'")
        .where("lower(content_type) IN ('text/html', 'application/pdf')")
        .where("array_contains(doc_fields['lang'], 'en')")
        .where(~has_word("body", KEYWORD))
        .select("id", "host", "content_type", "indexed_at")
    )


def query_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching documents and possible pairs for each requested query to estimate its run size."""
    queries = (
        read_table(spark, data_dir, "run_requests")
        .select("query_text")
        .fillna(MATCH_ALL)
        .distinct()
    )
    hits = match_queries(read_index(spark, data_dir).rows(), ["id"], queries)
    return (
        hits.unionByName(queries, allowMissingColumns=True)
        .groupBy("query_text")
        .agg(F.expr("count(id) AS num_found"))
        .selectExpr("*", "num_found * (num_found - 1) DIV 2 AS n_possible_pairs")
    )


def exported_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed records as JSON Lines and read them back, logging rejected line counts by reason."""
    folder = f"{create_scratch_folder(spark, 'export')}/records"
    write_export(read_table(spark, data_dir, "file_records"), folder)
    export = read_export(spark, folder, SCHEMAS["file_records"])
    for reason, line_count in export.problems.groupBy("reason").count().collect():
        _log.warning("%d lines in %s were set aside: %s", line_count, folder, reason)
    return export.documents


def response_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest record for each document in the response log and return one row per field."""
    store = ResponseStore(spark, create_scratch_folder(spark, "responses"))
    store.ingest(read_table(spark, data_dir, "result_pages"))
    explode_expr = "explode(doc_fields) AS (field_name, field_values)"
    return store.documents.read().selectExpr("id", explode_expr, "response_id")


def scan_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion status and resume offset of each logged scan."""
    return compute_resume_points(read_table(spark, data_dir, "result_pages"))
