"""Collections: documents bundled with the metadata a vectorizer needs."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.operators.partitioning import spread
from kinscope.sources.selection import select_documents
from kinscope.sources.tables import read_table

ROW_KEY = "row_key"


@dataclass(frozen=True)
class Collection:
    """Documents with an ``id``, and either a ``doc_fields`` map or one typed column per field.

    ``fields`` is an allowlist with a ``field_name`` column; if it is None, all fields are used.
    ``keys`` are the columns passed through to the vectors. Together they uniquely identify a row.
    """

    documents: DataFrame
    fields: DataFrame | None = None
    keys: tuple[str, ...] = ("id",)

    def select(self, query: str) -> "Collection":
        return replace(self, documents=select_documents(self.documents, query))

    def where(self, condition: Column | str) -> "Collection":
        return replace(self, documents=self.documents.where(condition))

    def keeping(self, *columns: str, **derived: Column) -> "Collection":
        """Return a copy with the given existing and derived columns appended to ``keys``."""
        documents = self.documents.withColumns(derived) if derived else self.documents
        return Collection(documents, self.fields, (*self.keys, *columns, *derived))

    def rows(self) -> DataFrame:
        """Return the documents, distributed across the cluster for per-row processing."""
        return spread(self.documents, *self.keys)

    def known(self, entries: DataFrame) -> DataFrame:
        """Filter entries by the ``field_name`` allowlist. Spark broadcasts the allowlist if it is small."""
        if self.fields is None:
            return entries
        return entries.join(self.fields.select("field_name"), "field_name", "left_semi")

    def stored_fields(self) -> DataFrame:
        """Explode ``doc_fields`` into ``field_name`` and ``field_values``, one row per document and allowed field."""
        explode_expr = "explode(doc_fields) AS (field_name, field_values)"
        entries = (
            self.rows()
            .selectExpr(*self.keys, explode_expr)
            .where("field_values IS NOT NULL")
        )
        return self.known(entries)


def with_row_keys(parquet_df: DataFrame) -> DataFrame:
    """Add a surrogate key from the Parquet file path and row index, so duplicate rows get distinct keys."""
    row_key = F.expr("xxhash64(_metadata.file_path) ^ _metadata.row_index")
    return parquet_df.withColumn(ROW_KEY, row_key)


def read_index(spark: SparkSession, data_dir: str) -> Collection:
    """Load a collection from the ``index_docs`` and ``index_fields`` tables."""
    documents, fields = (
        read_table(spark, data_dir, name) for name in ("index_docs", "index_fields")
    )
    return Collection(documents, fields)
