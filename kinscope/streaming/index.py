"""Streaming jobs that incrementally maintain tables derived from an index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.text import total_length
from kinscope.functions.vectors import norm
from kinscope.operators.partitioning import spread
from kinscope.operators.ranking import top_n_per_group
from kinscope.sources.changes import select_additions, select_valid_changes
from kinscope.sources.collection import Collection
from kinscope.storage.scratch import materialize
from kinscope.storage.tables import KeyedTable
from kinscope.streaming.feed import SNAPSHOT, FeedJob

_SECONDS_PER_DAY = 86_400


class VectorUpserts(FeedJob):
    """Maintains each document's field-length vector, starting from a snapshot of the index.

    Keeps the highest ``doc_version``, with the snapshot taking precedence on ties. Deletes are
    retained as tombstones, so changes can arrive out of order.
    """

    _SCHEMA = "id string, doc_version bigint, is_deleted boolean, field_names array<string>, lengths array<bigint>"

    def __init__(self, index: Collection, folder: str):
        super().__init__(index.documents.sparkSession, folder)
        self._listed = index.fields.selectExpr(
            "field_name", "true AS is_listed"
        ).distinct()
        self.vectors = KeyedTable(
            self.spark, f"{folder}/vectors", self._SCHEMA, ["id"], ["doc_version"]
        )
        snapshot = spread(index.documents, "id").selectExpr("*", "false AS is_deleted")
        self.vectors.append(SNAPSHOT, self._vectorize(snapshot))
        self.tables = [self.vectors]

    def prepare(self, feed: DataFrame) -> DataFrame:
        return select_valid_changes(feed).select(
            "id", "doc_version", "is_deleted", "doc_fields"
        )

    def process(self, batch: DataFrame, name: str) -> None:
        self.vectors.upsert(
            name,
            self._vectorize(top_n_per_group(batch, ["id"], [F.desc("doc_version")])),
        )

    def result(self) -> DataFrame:
        active_vectors = self.vectors.read().where("NOT is_deleted").drop("is_deleted")
        return active_vectors.withColumn("norm", norm("lengths"))

    def _vectorize(self, documents: DataFrame) -> DataFrame:
        keys = ("id", "doc_version", "is_deleted")
        entry_expr = "if(is_listed AND length > 0, struct(field_name, length), NULL)"
        return (
            documents.selectExpr(
                *keys, "explode_outer(doc_fields) AS (field_name, field_values)"
            )
            .withColumn("length", total_length("field_values"))
            .join(self._listed, "field_name", "left")
            .groupBy(*keys)
            .agg(F.expr(f"sort_array(collect_list({entry_expr})) AS entries"))
            .selectExpr(
                *keys, "entries.field_name AS field_names", "entries.length AS lengths"
            )
        )


class UnlistedFieldCounts(FeedJob):
    """Counts, per UTC day, the unlisted fields that vectorization skips in added documents.

    Late changes always count toward their event date, so there is no watermark. The state store
    holds only occurrences of unlisted fields, which are a small fraction of the feed.
    """

    output_mode = "update"
    _SCHEMA = "event_day date, field_name string, n_adds bigint, skipped_length bigint"

    def __init__(self, fields: DataFrame, folder: str):
        super().__init__(fields.sparkSession, folder)
        self._fields = fields.select("field_name")
        self.counts = KeyedTable(
            self.spark,
            f"{folder}/counts",
            self._SCHEMA,
            ["event_day", "field_name"],
            ["n_adds"],
        )
        self.tables = [self.counts]

    def prepare(self, feed: DataFrame) -> DataFrame:
        day_expr = f"date_from_unix_date(int(floor(unix_seconds(event_time) / {_SECONDS_PER_DAY})))"
        return (
            select_additions(feed)
            .where("event_time IS NOT NULL")
            .selectExpr(
                "doc_version",
                f"{day_expr} AS event_day",
                "explode(doc_fields) AS (field_name, field_values)",
            )
            .join(self._fields, "field_name", "anti")
            .select(
                "doc_version",
                "event_day",
                "field_name",
                total_length("field_values").alias("length"),
            )
            .dropDuplicates(["doc_version", "field_name"])
            .groupBy("event_day", "field_name")
            .agg(F.expr("count(*) AS n_adds"), F.expr("sum(length) AS skipped_length"))
        )

    def process(self, batch: DataFrame, name: str) -> None:
        # State is updated only when the batch is evaluated, so materialize it even if it is already committed.
        self.counts.upsert(name, materialize(batch))

    def result(self) -> DataFrame:
        return self.counts.read()
