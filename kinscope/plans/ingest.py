"""Ingestion jobs that validate external data, store valid records and quarantine the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinscope.operators.packing import materialize_vectors
from kinscope.operators.partitioning import spread
from kinscope.operators.sparse_join import similar_pairs
from kinscope.operators.vectorizers import field_lengths
from kinscope.plans.similarity import DEFAULT_THRESHOLD
from kinscope.sinks.pairs import write_pair_lines
from kinscope.sources.collection import Collection
from kinscope.sources.pair_lines import parse_pair_lines
from kinscope.sources.responses import (
    explode_documents,
    get_latest_documents,
    get_rejected_records,
    parse_and_materialize_pages,
)
from kinscope.sources.tables import FIELD_MAP
from kinscope.sources.vectors import VALID_STATUS, validate_vectors
from kinscope.storage.scratch import scratch_table
from kinscope.storage.tables import KeyedTable

_DOCUMENTS_SCHEMA = f"scan_id bigint, id string, doc_fields {FIELD_MAP}, response_id bigint, position int"
_QUARANTINE_SCHEMA = (
    "scan_id bigint, response_id bigint, position int, reason string, content string"
)


class ResponseStore:
    """Tables for ingested responses: the latest ``documents`` per key and a ``quarantine`` of rejected records."""

    def __init__(
        self, spark: SparkSession, base_dir: str, keys: Sequence[str] = ("id",)
    ):
        record_key = ["response_id", "position"]
        self.documents = KeyedTable(
            spark, f"{base_dir}/documents", _DOCUMENTS_SCHEMA, keys, version=record_key
        )
        self.quarantine = KeyedTable(
            spark, f"{base_dir}/quarantine", _QUARANTINE_SCHEMA, keys=record_key
        )

    def ingest(self, responses: DataFrame) -> None:
        """Parse logged responses and upsert their records. Re-ingesting a response is a no-op."""
        pages = parse_and_materialize_pages(responses)
        self.quarantine.merge(get_rejected_records(pages))
        self.documents.merge(explode_documents(pages).where("id IS NOT NULL"))


def find_pairs_within_scans(
    responses: DataFrame,
    fields: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the similar document pairs within each logged scan: ``scan_id``, ``id_a``, ``id_b``, ``score``.

    Writes the pairs as text to ``pairs/scan_id=N`` and rejected records to ``quarantine``, both under
    the new directory ``output_dir``.
    """
    pages = parse_and_materialize_pages(responses)
    get_rejected_records(pages).distinct().write.parquet(f"{output_dir}/quarantine")
    documents = Collection(get_latest_documents(pages), fields, ("scan_id", "id"))
    pairs = scratch_table(
        similar_pairs(
            materialize_vectors(field_lengths(documents)), threshold, within=["scan_id"]
        )
    )
    write_pair_lines(pairs, f"{output_dir}/pairs", apart_by=["scan_id"])
    return pairs


def import_vectors(vectors: DataFrame, output_dir: str) -> DataFrame:
    """Validate external vectors and return all rows with their ``status``.

    Writes valid rows to ``sound`` and invalid rows to ``quarantine``, both under the new directory ``output_dir``.
    """
    validated = validate_vectors(spread(vectors))
    valid_path = f"{output_dir}/sound"
    quarantine_path = f"{output_dir}/quarantine"
    validated.where(f"status = '{VALID_STATUS}'").write.parquet(valid_path)
    validated.where(f"status != '{VALID_STATUS}'").write.parquet(quarantine_path)
    return vectors.sparkSession.read.schema(validated.schema).parquet(
        valid_path, quarantine_path
    )


def import_pair_lines(
    input_path: str, documents: DataFrame, output_dir: str
) -> DataFrame:
    """Load the job's text files into new ``pairs`` and ``quarantine`` tables and return the rows of both.

    ``documents`` contains the ids that the lines may reference. See ``parse_pair_lines`` for the columns.
    """
    spark = documents.sparkSession
    parsed = scratch_table(
        parse_pair_lines(spark.read.text(input_path).toDF("line"), documents)
    )
    pairs_path = f"{output_dir}/pairs"
    quarantine_path = f"{output_dir}/quarantine"
    parsed.where("status = 'ok'").write.parquet(pairs_path)
    parsed.where("status != 'ok'").select("line", "n_copies", "status").write.parquet(
        quarantine_path
    )
    return spark.read.schema(parsed.schema).parquet(pairs_path, quarantine_path)
