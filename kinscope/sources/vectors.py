"""Precomputed sparse vectors from an external vectorizer: ``id``, ``directions`` and ``magnitudes``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.vectors import norm
from kinscope.sources.collection import Collection

VALID_STATUS = "ok"

# Validation errors in priority order. Only the first match is reported for each vector.
_ERROR_CONDITIONS = {
    "missing": (
        "directions IS NULL OR magnitudes IS NULL "
        "OR exists(directions, d -> d IS NULL) OR exists(magnitudes, m -> m IS NULL)"
    ),
    "length_mismatch": "size(directions) != size(magnitudes)",
    "unsorted": "directions != sort_array(array_distinct(directions))",
    "not_finite": "exists(magnitudes, m -> NOT abs(m) < double('inf'))",
    "zero": "forall(magnitudes, m -> m = 0)",
}


def validate_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``status`` (an error code or 'ok') and, for valid vectors, ``norm``."""
    cases = " ".join(
        f"WHEN {condition} THEN '{error_code}'"
        for error_code, condition in _ERROR_CONDITIONS.items()
    )
    validated = vectors.withColumn(
        "status", F.expr(f"CASE {cases} ELSE '{VALID_STATUS}' END")
    )
    return validated.withColumn(
        "norm", F.when(F.col("status") == VALID_STATUS, norm("magnitudes"))
    )


def given_vectors(collection: Collection) -> DataFrame:
    """Convert precomputed vectors to vectorizer output, dropping invalid ones."""
    valid_vectors = validate_vectors(collection.rows()).where(
        f"status = '{VALID_STATUS}'"
    )
    return valid_vectors.selectExpr(
        *collection.keys,
        "filter(directions, (direction, position) -> magnitudes[position] != 0) AS dims",
        "filter(magnitudes, magnitude -> magnitude != 0) AS weights",
    )
