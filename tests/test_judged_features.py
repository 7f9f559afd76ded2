"""Tests for feature extraction when labeled pairs reference too many documents to broadcast."""

import pytest

from kinscope.learning.judged import match_probabilities
from kinscope.operators import lookup
from kinscope.sources.collection import Collection


def test_labeled_document_lookup_does_not_shuffle_exploded_entries(spark, monkeypatch):
    fields_expr = "map(concat('f', id % 3), array('x')) AS doc_fields"
    index = Collection(
        spark.range(60).selectExpr(
            "id", "concat('a', id % 3, ' b', id % 4) AS body", fields_expr
        )
    )
    label_expr = "if(id < 40, id % 3 = 0, NULL) AS is_similar"
    pairs_df = spark.range(1, 50).selectExpr(
        "id AS judgment_id", "0L AS id_a", "id AS id_b", label_expr
    )

    def collect_probabilities() -> dict[int, float]:
        return dict(
            match_probabilities(index, pairs_df)
            .select("judgment_id", "probability")
            .collect()
        )

    expected = collect_probabilities()
    original_join = lookup._salted_join
    shuffled_columns = []
    monkeypatch.setattr(lookup, "BROADCAST_MAX_ROWS", 20)
    monkeypatch.setattr(
        lookup,
        "_salted_join",
        lambda df, *args: shuffled_columns.extend(df.columns)
        or original_join(df, *args),
    )
    assert collect_probabilities() == pytest.approx(expected) and len(expected) == 10
    assert shuffled_columns and "dim" not in shuffled_columns
