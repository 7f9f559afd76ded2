"""Convert between the two sparse vector formats, preserving key columns.

The *entries* format has one row per ``dim`` and ``weight``. The *packed* format has one row per
vector, with ascending ``dims`` and their non-zero ``weights``; zero vectors are omitted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.operators.measures import COSINE, Measure
from kinscope.storage.scratch import materialize


def _keys(vectors: DataFrame) -> list[str]:
    return [
        column
        for column in vectors.columns
        if column not in ("dim", "weight", "dims", "weights")
    ]


def to_packed_vectors(vectors: DataFrame) -> DataFrame:
    """Convert vectors in either format to the packed format."""
    if "dims" in vectors.columns:
        return vectors
    keys = _keys(vectors)
    # Spark uses sort-based aggregation here, and a leading hash short-circuits most key comparisons. Both
    # lists are collected from the same rows in the same order, and are cheaper than one list of structs.
    return (
        vectors.where("dim IS NOT NULL AND weight != 0")
        .groupBy(F.xxhash64(*keys), *keys)
        .agg(
            F.expr("collect_list(dim) AS dims"),
            F.expr("collect_list(double(weight)) AS weights"),
        )
        .selectExpr(*keys, "sort_array(arrays_zip(dims, weights)) AS entries")
        .select(*keys, "entries.dims", "entries.weights")
    )


def to_entries(vectors: DataFrame) -> DataFrame:
    """Convert vectors in either format to the entries format."""
    if "dim" in vectors.columns:
        return vectors
    return vectors.selectExpr(
        *_keys(vectors), "inline(arrays_zip(dims, weights)) AS (dim, weight)"
    )


def materialize_vectors(vectors: DataFrame, measure: Measure = COSINE) -> DataFrame:
    """Pack and materialize vectors in either format so that downstream joins do not rescan the documents."""
    packed = to_packed_vectors(vectors)
    if measure.reweigh:
        packed = packed.withColumn(
            "weights", F.transform("weights", measure.reweigh).cast("array<double>")
        )
    return materialize(packed)
