"""The main job: select documents, vectorize them, find the similar pairs and write them."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.functions.scores import min_score_for_threshold
from kinscope.functions.text import string_hash
from kinscope.operators.measures import MEASURES
from kinscope.operators.packing import materialize_vectors
from kinscope.operators.sparse_join import orient_pairs_by_hash, similar_pairs
from kinscope.operators.tree import build_cluster_tree, build_tree_from_pairs
from kinscope.operators.vectorizers import VECTORIZERS
from kinscope.sinks.pairs import format_pair_line, write_pair_lines
from kinscope.sinks.tree import read_tree, write_tree
from kinscope.sources.collection import ROW_KEY, Collection, with_row_keys
from kinscope.sources.exports import read_export
from kinscope.sources.paged import PageSource, scan_pages
from kinscope.sources.selection import MATCH_ALL, select_documents
from kinscope.storage.files import SharedPath
from kinscope.storage.scratch import scratch_table

# Default job options.
DEFAULT_VECTORIZER = "simple"
DEFAULT_MEASURE = "cosine"
DEFAULT_THRESHOLD = 0.9
DEFAULT_FORMAT = "csv"

FORMATS = ("csv", "cluster")


@dataclass(frozen=True)
class SimilarityJob:
    """A similarity job and its options. Missing or unknown values are rejected at construction.

    source: a path to Parquet files, or to JSON Lines if ``schema`` is given; a DataFrame; or a
        ``PageSource`` such as a ``SearchService``, to which the query is pushed down.
    out: a new directory of ``id,id,score`` lines for format 'csv', or a JSON file for 'cluster'.
    fields: a path to a Parquet table of known fields. Defaults to the fields reported by the
        ``PageSource`` if available, otherwise all fields.
    query, where: documents must match the query and, if given, the SQL predicate.
    vectorizer, measure: names registered in ``VECTORIZERS`` and ``MEASURES``.
    round_scores: compare scores with the threshold at nine decimal places.
    hash_order: put the id with the lower 32-bit string hash first, rather than the smaller id, and
        drop pairs with equal hashes, for compatibility with output that uses this ordering.
    tree_out: for format 'csv', also write the cluster tree to this JSON file, reusing the join result.
    """

    source: str | DataFrame | PageSource
    out: str
    fields: str | None = None
    schema: str | None = None
    id_column: str = "id"
    query: str = MATCH_ALL
    where: str | None = None
    vectorizer: str = DEFAULT_VECTORIZER
    measure: str = DEFAULT_MEASURE
    threshold: float = DEFAULT_THRESHOLD
    round_scores: bool = False
    format: str = DEFAULT_FORMAT
    hash_order: bool = False
    tree_out: str | None = None

    def __post_init__(self) -> None:
        if not self.source:
            raise ValueError("a source is required")
        if not self.out:
            raise ValueError("an output path is required")
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown format {self.format!r}; choose from {list(FORMATS)}"
            )
        if self.tree_out and self.format != "csv":
            raise ValueError("a tree beside the output goes with format 'csv' only")
        VECTORIZERS.require(self.vectorizer)
        MEASURES.require(self.measure)

    def run(self, spark: SparkSession, keep_pairs: bool = False) -> DataFrame:
        """Write and return the output: pairs with their ``line``, or the cluster tree's child rows.

        The CSV output cannot be read back losslessly, so an action on the returned pairs recomputes
        the join unless they are materialized with ``keep_pairs``.
        """
        if self.format == "csv" and SharedPath(spark, self.out).exists():
            raise FileExistsError(f"the output folder {self.out} exists already")
        measure = MEASURES.require(self.measure)
        threshold = (
            min_score_for_threshold(self.threshold)
            if self.round_scores
            else self.threshold
        )
        vectors = materialize_vectors(
            VECTORIZERS.require(self.vectorizer)(self.selection(spark)), measure
        )
        if self.format == "cluster":
            if self.hash_order:
                children = build_tree_from_pairs(self._pairs(vectors, threshold))
            else:
                children = build_cluster_tree(vectors, threshold, measure)
            write_tree(spark, children.collect(), self.out)
            return read_tree(spark, self.out)
        pairs = self._pairs(vectors, threshold)
        if keep_pairs or self.tree_out:
            pairs = scratch_table(pairs)
        write_pair_lines(pairs, self.out)
        if self.tree_out:
            write_tree(spark, build_tree_from_pairs(pairs).collect(), self.tree_out)
        return pairs.select("*", format_pair_line())

    def selection(self, spark: SparkSession) -> Collection:
        """Return the documents to compare. Ids are cast to string; duplicates are allowed, nulls are not."""
        documents = with_row_keys(self._read(spark))
        if self.where:
            documents = documents.where(self.where)
        column_mapping = {self.id_column: "id", "id": self.id_column}
        documents = documents.toDF(
            *(column_mapping.get(name, name) for name in documents.columns)
        )
        documents = documents.withColumn(
            "id", F.expr("coalesce(string(id), raise_error('a document has no id'))")
        )
        fields = self._listing(spark)
        if fields is not None and "doc_fields" not in documents.columns:
            fields = fields.replace(column_mapping)
        return Collection(documents, fields, ("id", ROW_KEY))

    def _listing(self, spark: SparkSession) -> DataFrame | None:
        if self.fields:
            return spark.read.schema("field_name string").parquet(self.fields)
        names = (
            self.source.known_fields()
            if hasattr(type(self.source), "known_fields")
            else None
        )
        return (
            None
            if names is None
            else spark.createDataFrame(
                pa.table({"field_name": pa.array(names, pa.string())})
            )
        )

    def _pairs(self, vectors: DataFrame, threshold: float) -> DataFrame:
        measure = MEASURES.require(self.measure)
        if not self.hash_order:
            return similar_pairs(vectors, threshold, measure=measure)
        vectors_with_hash = vectors.withColumn("hash", string_hash("id"))
        pairs = similar_pairs(
            vectors_with_hash, threshold, measure=measure, carry=["hash"]
        )
        return orient_pairs_by_hash(pairs).drop("hash_a", "hash_b")

    def _read(self, spark: SparkSession) -> DataFrame:
        """Read the documents matching the query. Non-Parquet sources are staged as Parquet first."""
        if isinstance(self.source, DataFrame):
            return scratch_table(select_documents(self.source, self.query))
        if not isinstance(self.source, str):
            return scratch_table(
                scan_pages(spark, self.source, self.query).to(self.source.schema)
            )
        if not self.schema:
            return select_documents(spark.read.parquet(self.source), self.query)
        export = read_export(spark, self.source, self.schema, self.id_column)
        if bad_record := export.problems.first():
            raise ValueError(
                f"{bad_record.file} has an unusable line ({bad_record.reason}): {bad_record.line}"
            )
        return scratch_table(select_documents(export.documents, self.query))
