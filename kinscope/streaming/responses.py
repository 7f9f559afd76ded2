"""Streaming ingestion of logged page responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.plans.ingest import ResponseStore
from kinscope.sources.responses import (
    explode_documents,
    get_rejected_records,
    parse_and_materialize_pages,
)
from kinscope.storage.tables import KeyedTable
from kinscope.streaming.feed import FeedJob


class ResponseIngest(FeedJob):
    """Deduplicates documents per scan, quarantines invalid responses and records all responses in an audit table.

    All three tables are keyed, so duplicate responses have no effect, however late they arrive.
    """

    _LEDGER = (
        "response_id bigint, scan_id bigint, fetched_at timestamp, "
        "is_good boolean, n_delivered int, n_without_id int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = ResponseStore(spark, folder, keys=["scan_id", "id"])
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", self._LEDGER, ["response_id"]
        )
        self.tables = [self.store.documents, self.store.quarantine, self.ledger]

    def process(self, batch: DataFrame, name: str) -> None:
        pages = parse_and_materialize_pages(batch)
        self.store.documents.upsert(
            name, explode_documents(pages).where("id IS NOT NULL")
        )
        self.store.quarantine.upsert(name, get_rejected_records(pages))
        audit_records = pages.selectExpr(
            "response_id",
            "scan_id",
            "fetched_at",
            "problem IS NULL AS is_good",
            "coalesce(array_size(docs), 0) AS n_delivered",
            "coalesce(array_size(filter(docs, document -> document.id IS NULL)), 0) AS n_without_id",
        )
        self.ledger.upsert(name, audit_records)

    def result(self) -> DataFrame:
        """Return response counts, delivered and distinct document counts, and the last fetch time per scan."""
        doc_counts = (
            self.store.documents.read()
            .groupBy("scan_id")
            .agg(F.expr("count(*) AS n_docs"))
        )
        response_stats = (
            self.ledger.read()
            .groupBy("scan_id")
            .agg(
                F.expr("count_if(is_good) AS n_good"),
                F.expr("count_if(NOT is_good) AS n_bad"),
                F.expr("sum(n_delivered) AS n_delivered"),
                F.expr("sum(n_without_id) AS n_without_id"),
                F.expr("max(fetched_at) AS last_fetched_at"),
            )
        )
        scans = response_stats.join(doc_counts, "scan_id", "left").fillna(0, ["n_docs"])
        return scans.select(
            "scan_id",
            "n_good",
            "n_bad",
            "n_delivered",
            "n_without_id",
            "n_docs",
            "last_fetched_at",
        )
