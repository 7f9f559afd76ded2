"""Incremental maintenance of an index replica, its vectors and its similar pairs from the change feed.

The highest ``doc_version`` per id is kept; on a tie, the stored document takes precedence. Deletes
are retained as tombstones so that an older, late-arriving add cannot restore a deleted document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.operators.dictionary import (
    build_dictionary,
    assign_new_dimensions,
    indexed_vectors,
)
from kinscope.operators.lookup import lookup_join, derive_lookup_table
from kinscope.operators.packing import to_packed_vectors
from kinscope.operators.sparse_join import similar_pairs
from kinscope.operators.vectorizers import field_lengths
from kinscope.plans.similarity import DEFAULT_THRESHOLD
from kinscope.sources.changes import (
    select_additions,
    select_invalid_changes,
    select_valid_changes,
)
from kinscope.sources.collection import Collection
from kinscope.sources.tables import SCHEMAS
from kinscope.storage.scratch import materialize, store
from kinscope.storage.tables import KeyedTable


class FieldDictionary:
    """A persisted field-to-dimension mapping. Indices never change, so stored vectors stay valid."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            folder,
            "field_name string, dim bigint, is_new boolean",
            ["field_name"],
        )

    def create(self, fields: DataFrame) -> None:
        """Assign a dimension index to each listed field. No-op if the dictionary already exists."""
        self.table.append(
            "listed", build_dictionary(fields).selectExpr("*", "false AS is_new")
        )

    def merge(self, changes: DataFrame) -> None:
        """Assign the next available dimension indices to new fields in added documents."""
        new_dimensions = assign_new_dimensions(
            self.table.read(), select_additions(changes)
        )
        self.table.merge(new_dimensions.selectExpr("*", "true AS is_new"))


def write_vector_table(collection: Collection, output_dir: str) -> DataFrame:
    """Write indexed field-length ``vectors`` and their ``dictionary``, and return the vectors."""
    spark = collection.documents.sparkSession
    dictionary = FieldDictionary(spark, f"{output_dir}/dictionary")
    dictionary.create(collection.fields)
    vectors = indexed_vectors(collection.documents, dictionary.table.read())
    vectors.write.parquet(f"{output_dir}/vectors")
    return spark.read.schema(vectors.schema).parquet(f"{output_dir}/vectors")


class IndexReplica:
    """A replica of an index's ``documents``, with a ``quarantine`` table for changes that identify no document."""

    def __init__(self, spark: SparkSession, folder: str):
        document_schema = f"{SCHEMAS['index_docs']}, is_deleted boolean"
        quarantine_schema = f"{SCHEMAS['index_updates']}, reason string"
        self.documents = KeyedTable(
            spark, f"{folder}/documents", document_schema, ["id"], ["doc_version"]
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", quarantine_schema, ["doc_version"]
        )

    def create(self, documents: DataFrame) -> None:
        """Initialize the replica from a snapshot with unique ids. No-op if it already exists."""
        self.documents.append(
            "snapshot", documents.selectExpr("*", "false AS is_deleted")
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge a change feed batch, ignoring stale and previously applied changes."""
        self.quarantine.merge(select_invalid_changes(changes))
        documents = select_valid_changes(changes).withColumnRenamed(
            "event_time", "indexed_at"
        )
        self.documents.merge(documents.drop("change_type", "arrived_at"))

    def read(self) -> DataFrame:
        return self.documents.read().where("NOT is_deleted").drop("is_deleted")


class PairTable:
    """The similar pairs of an index, refreshed incrementally by rescoring only changed documents.

    Always reopen a folder with the same ``fields`` and ``threshold``.
    """

    _VECTORS = (
        "id string, doc_version bigint, dims array<string>, weights array<double>"
    )
    _PAIRS = "id_a string, id_b string, score double, revision int"

    def __init__(
        self, folder: str, fields: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ):
        spark = fields.sparkSession
        self._fields = fields
        self._threshold = threshold
        # Deleted documents and zero vectors have null ``dims``; deleted pairs have a null ``score``.
        self.vectors = KeyedTable(
            spark, f"{folder}/vectors", self._VECTORS, ["id"], ["doc_version"]
        )
        self.pairs = KeyedTable(
            spark, f"{folder}/pairs", self._PAIRS, ["id_a", "id_b"], ["revision"]
        )

    def create(self, documents: DataFrame) -> None:
        """Compute all similar pairs in a snapshot. No-op if the table already exists."""
        if self.pairs.has("snapshot"):
            return
        self.vectors.append("snapshot", self._vectorize(documents))
        pairs = similar_pairs(self._joinable(self.vectors.read()), self._threshold)
        self.pairs.append("snapshot", pairs.selectExpr("*", "0 AS revision"))

    def refresh(self, changes: DataFrame) -> None:
        """Insert, update and delete pairs for the documents affected by a change feed batch.

        Pairs are committed before vectors so that retries are idempotent: after a crash between the
        commits, the batch is still new to the vector table, and replaying it yields the same pairs.
        """
        new_changes = store(
            self.vectors.newer(
                select_valid_changes(changes).select(
                    "id", "doc_version", "is_deleted", "doc_fields"
                )
            )
        )
        if not new_changes.rows:
            return
        changed_documents = new_changes.frame.withColumn(
            "doc_fields", F.expr("if(is_deleted, NULL, doc_fields)")
        )
        vector_updates = materialize(self._vectorize(changed_documents))

        def flag_changed(df: DataFrame, id_column: str, flag_column: str) -> DataFrame:
            changed_ids = new_changes.frame.selectExpr(
                f"id AS {id_column}", f"true AS {flag_column}"
            )
            return lookup_join(
                df, derive_lookup_table(new_changes, changed_ids), id_column, "left"
            ).fillna(False, [flag_column])

        changed_vectors = self._joinable(vector_updates).selectExpr(
            "*", "true AS is_changed"
        )
        unchanged_vectors = flag_changed(
            self._joinable(self.vectors.read()), "id", "is_changed"
        ).where("NOT is_changed")
        new_pairs = (
            similar_pairs(
                changed_vectors,
                self._threshold,
                others=changed_vectors.unionByName(unchanged_vectors),
                carry=["is_changed"],
            )
            .where("NOT is_changed_b OR id_a < id_b")
            .selectExpr(
                "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "score"
            )
        )
        stale_pairs = flag_changed(
            flag_changed(self.read(), "id_a", "changed_a"), "id_b", "changed_b"
        )
        stale_pairs = stale_pairs.where("changed_a OR changed_b").select("id_a", "id_b")
        revision = len(self.pairs.history())
        pair_updates = new_pairs.join(stale_pairs, ["id_a", "id_b"], "full").selectExpr(
            "*", f"{revision} AS revision"
        )
        self.pairs.upsert(f"revision-{revision}", pair_updates)
        self.vectors.upsert(f"revision-{revision}", vector_updates)

    def read(self) -> DataFrame:
        """Return the current pairs as ``id_a``, ``id_b`` and ``score``."""
        return self.pairs.read().where("score IS NOT NULL").drop("revision")

    def _vectorize(self, documents: DataFrame) -> DataFrame:
        vectors = to_packed_vectors(field_lengths(Collection(documents, self._fields)))
        return documents.select("id", "doc_version").join(vectors, "id", "left")

    @staticmethod
    def _joinable(vectors: DataFrame) -> DataFrame:
        return vectors.where("dims IS NOT NULL").select("id", "dims", "weights")
