"""Queries for field profiling, feature dictionaries and document vectorization."""

from pyspark.sql import DataFrame, SparkSession

from kinscope.functions import vectors
from kinscope.functions.text import file_name
from kinscope.operators import profiling
from kinscope.operators.copies import DuplicateGroups
from kinscope.operators.dictionary import (
    build_dictionary,
    indexed_entries,
    indexed_vectors,
)
from kinscope.operators.packing import to_packed_vectors
from kinscope.operators.vectorizers import (
    column_lengths,
    field_lengths,
    term_statistics,
)
from kinscope.plans.ingest import import_vectors
from kinscope.plans.maintenance import write_vector_table
from kinscope.queries.inputs import ROUNDED_THRESHOLD
from kinscope.sources.collection import read_index
from kinscope.sources.tables import read_table
from kinscope.storage.scratch import create_scratch_folder


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics for each listed or used field. Vectors exclude fields not listed by any shard."""
    index = read_index(spark, data_dir)
    return profiling.field_catalog(index.documents, index.fields)


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listed field to its dimension index."""
    return build_dictionary(read_table(spark, data_dir, "index_fields"))


def file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file name from each document id for display."""
    return read_table(spark, data_dir, "index_docs").select(
        "id", file_name("id").alias("file_name")
    )


def length_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each document's field-length vector, with their dimension indices."""
    index = read_index(spark, data_dir)
    return indexed_entries(index.documents, build_dictionary(index.fields))


def packed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the field dictionary and one sparse vector per document, then read the vectors back."""
    return write_vector_table(
        read_index(spark, data_dir), create_scratch_folder(spark, "vectors")
    )


def vector_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each document's vector as text for manual inspection."""
    index = read_index(spark, data_dir)
    text = vectors.format_vector("id", "directions", "magnitudes").alias("vector_text")
    return indexed_vectors(index.documents, build_dictionary(index.fields)).select(
        "id", text
    )


def typed_length_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-column string lengths and their L2 norm for each typed record."""
    records = read_table(spark, data_dir, "file_records")
    lengths = {
        f"len_{name}": length for name, length in column_lengths(records).items()
    }
    norm = vectors.norm(f"array({', '.join(lengths)})").alias("norm")
    return records.withColumns(lengths).select("id", *lengths, norm)


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens with their counts and their raw and L2-normalized TF-IDF weights."""
    unit_weight = "try_divide(weight, sqrt(sum(weight * weight) OVER (PARTITION BY id))) AS unit_weight"
    return term_statistics(read_index(spark, data_dir)).selectExpr("*", unit_weight)


def sparse_vector_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import valid external vectors, quarantine invalid ones, and return each vector's validation status."""
    raw_vectors = read_table(spark, data_dir, "sparse_vectors")
    return import_vectors(raw_vectors, create_scratch_folder(spark, "import")).select(
        "id", "status", "norm"
    )


def similar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially redundant field pairs by the cosine similarity of their lengths across documents."""
    pairs = profiling.similar_dimensions(
        field_lengths(read_index(spark, data_dir)), ROUNDED_THRESHOLD
    )
    return pairs.toDF("field_a", "field_b", "score", "n_docs")


def equal_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical field-length vectors, using the smallest id as the group id."""
    duplicate_groups = DuplicateGroups(
        to_packed_vectors(field_lengths(read_index(spark, data_dir)))
    )
    return duplicate_groups.members.where("copies > 1").selectExpr(
        "id", "group_id", "copies AS group_size"
    )


def centroid_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three documents per host that are least similar to the host's centroid."""
    docs_with_host = (
        read_index(spark, data_dir).where("host IS NOT NULL").keeping("host")
    )
    return profiling.centroid_outliers(field_lengths(docs_with_host), "host", count=3)
