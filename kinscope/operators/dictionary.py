"""Dictionary encoding of field names as dimension indices, and vectors that use those indices.

Joins operate on the field names directly. The indices are for vectors that are persisted or exported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.text import total_length
from kinscope.functions.vectors import norm
from kinscope.operators.lookup import lookup_join
from kinscope.operators.partitioning import with_row_numbers, spread


def build_dictionary(fields: DataFrame) -> DataFrame:
    """Assign each distinct ``field_name`` a zero-based ``dim`` index in code point order."""
    return with_row_numbers(
        fields.select("field_name").distinct(), ["field_name"], "dim"
    )


def assign_new_dimensions(dictionary: DataFrame, documents: DataFrame) -> DataFrame:
    """Assign indices to fields missing from the dictionary, ordered by their earliest ``doc_version``."""
    next_dim = dictionary.selectExpr("coalesce(max(dim) + 1, 0)").first()[0]
    new_fields = (
        documents.selectExpr(
            "doc_version", "explode(map_keys(doc_fields)) AS field_name"
        )
        .groupBy("field_name")
        .agg(F.expr("min(doc_version) AS first_seen"))
        .join(dictionary, "field_name", "anti")
    )
    return with_row_numbers(
        new_fields, ["first_seen", "field_name"], "dim", next_dim
    ).drop("first_seen")


def _all_fields(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Explode fields, keeping at least one row per document; ``dim`` is null unless the row is a vector entry."""
    fields = documents.selectExpr(
        "id", "explode_outer(doc_fields) AS (field_name, field_values)"
    )
    return lookup_join(fields, dictionary, "field_name", "left").select(
        "id",
        F.expr("if(field_values IS NOT NULL, dim, NULL) AS dim"),
        "field_name",
        total_length("field_values").cast("double").alias("magnitude"),
    )


def indexed_entries(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return field-length vector entries as ``id``, ``dim``, ``field_name`` and ``magnitude``, including zeros."""
    return _all_fields(documents, dictionary).where("dim IS NOT NULL")


def indexed_vectors(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build one field-length vector per document: ``id``, ascending ``directions``, ``magnitudes`` and ``norm``."""
    entries_expr = (
        "sort_array(collect_list(if(dim IS NOT NULL, struct(dim, magnitude), NULL)))"
    )
    return (
        _all_fields(spread(documents, "id"), dictionary)
        .groupBy("id")
        .agg(F.expr(f"{entries_expr} AS entries"))
        .selectExpr(
            "id", "entries.dim AS directions", "entries.magnitude AS magnitudes"
        )
        .withColumn("norm", norm("magnitudes"))
    )
