"""Schemas and a reader for the tables that describe a search index."""

from pyspark.sql import DataFrame, SparkSession

FIELD_MAP = "map<string, array<string>>"

SCHEMAS = {
    "index_docs": (
        "id string, host string, content_type string, doc_version bigint, "
        f"indexed_at timestamp, body string, doc_fields {FIELD_MAP}"
    ),
    "index_fields": "field_name string, shard string, field_type string, multi_valued boolean",
    "index_updates": (
        "doc_version bigint, id string, change_type string, event_time timestamp, "
        "arrived_at timestamp, host string, content_type string, body string, "
        f"doc_fields {FIELD_MAP}"
    ),
    "result_pages": (
        "response_id bigint, scan_id bigint, query_text string, start_row bigint, "
        "page_rows int, fetched_at timestamp, http_status int, payload string"
    ),
    "file_records": (
        "id string, title string, authors array<string>, keywords array<string>, "
        "summary string, size_bytes bigint, page_count int, duration_s double, "
        "is_encrypted boolean, modified_at timestamp"
    ),
    "doc_embeddings": "id string, embedding array<float>",
    "sparse_vectors": "id string, directions array<bigint>, magnitudes array<double>",
    "pair_judgments": "judgment_id bigint, id_a string, id_b string, is_similar boolean",
    "run_requests": (
        "request_id bigint, query_text string, vectorizer_name string, measure_name string, "
        "threshold double, out_format string, out_path string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
