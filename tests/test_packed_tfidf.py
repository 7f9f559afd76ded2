"""Tests that TF-IDF weights are applied to packed vectors without exploding and regrouping them."""

import pyarrow as pa
import pytest

from kinscope.operators import lookup
from kinscope.operators.packing import to_packed_vectors
from kinscope.operators.vectorizers import term_statistics, tfidf
from kinscope.sources.collection import Collection

BODIES = [f"all own{n} pair{n // 2} pair{n // 2} third{n % 3}" for n in range(30)] + [
    "all all",
    "",
    None,
]


def _make_collection(spark, ids):
    return Collection(spark.createDataFrame(pa.table({"id": ids, "body": BODIES})))


def _collect_sorted_by_id(vectors_df):
    return sorted(
        (str(row.id), row.dims, [round(weight, 12) for weight in row.weights])
        for row in vectors_df.collect()
    )


def test_tfidf_avoids_explode_and_shuffle_when_vocabulary_fits_broadcast(spark):
    plan = (
        to_packed_vectors(tfidf(_make_collection(spark, range(len(BODIES)))))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and "Generate" not in plan


@pytest.mark.parametrize("broadcast_rows", [0, 4, 1000])
@pytest.mark.parametrize("first_ids", [[0, 1, 2, 3], [0, 0, None, None]])
def test_tfidf_matches_nonzero_weights_from_term_statistics(
    spark, monkeypatch, first_ids, broadcast_rows
):
    collection = _make_collection(spark, [*first_ids, *range(4, len(BODIES))])
    expected = _collect_sorted_by_id(
        to_packed_vectors(
            term_statistics(collection).selectExpr("id", "token AS dim", "weight")
        )
    )
    monkeypatch.setattr(lookup, "BROADCAST_MAX_ROWS", broadcast_rows)
    assert _collect_sorted_by_id(tfidf(collection)) == expected
