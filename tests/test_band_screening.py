"""Tests that band screening avoids replicating vectors for chance bucket collisions without dropping pairs."""

import numpy as np
import pyarrow as pa
import pytest
from kinscope.operators import lookup


def _generate_vectors(count: int) -> np.ndarray:
    """Generate long vectors with about half their weight in one shared dimension; the first 20 form ten close pairs."""
    rng = np.random.default_rng(0)
    matrix = rng.uniform(0.5, 1.5, (count, 2000)) * (rng.random((count, 2000)) < 0.015)
    matrix[:, 0] = 6
    matrix[10:20] = matrix[:10] * rng.uniform(0.7, 1.3, (10, 2000))
    return matrix


def _vectors(spark, matrix: np.ndarray):
    dims = [np.flatnonzero(row) for row in matrix]
    weights = [row[row != 0] for row in matrix]
    return spark.createDataFrame(
        pa.table({"id": range(len(matrix)), "dims": dims, "weights": weights})
    )


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_MAX_ROWS", 100)
    filtered_df = lookup.prefilter_by_bitmap(spark.range(5000), spark.range(300), "id")
    ids = [key for (key,) in filtered_df.collect()]
    assert set(range(300)) <= set(ids) and len(set(ids)) == len(ids) < 600
    assert (
        "Exchange hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
