"""Tests for joining an incoming batch directly against the stored index by bucket."""

import pytest

from kinscope.operators import filing
from kinscope.sources.collection import Collection
from kinscope.sources.tables import FIELD_MAP
from kinscope.streaming import matching

# Similar documents share several buckets, and the wider ones have more than three.
WIDTHS = [10, 11, 12, 15, 16, 17, 18, 30]
DOCUMENTS = [
    (str(width), width, {f"field{n}": ["x"] for n in range(width)}) for width in WIDTHS
]


@pytest.mark.parametrize("most_buckets", [3, 100])
def test_batch_finds_each_match_once_without_materializing_index(
    spark, tmp_path, monkeypatch, most_buckets
):
    monkeypatch.setattr(filing, "MAX_BUCKETS_TO_UNFILE", most_buckets)
    docs_df = spark.createDataFrame(
        DOCUMENTS, f"id string, doc_version bigint, doc_fields {FIELD_MAP}"
    )
    job = matching.StreamingIndexMatcher(Collection(docs_df), str(tmp_path))
    original_materialize = matching.materialize
    materialized_columns = []
    monkeypatch.setattr(
        matching,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )
    job.process(docs_df, "batch-0")
    expected = [
        (a, str(b))
        for a in WIDTHS
        for b in WIDTHS
        if a != b and min(a, b) / (a * b) ** 0.5 >= 0.9
    ]
    assert sorted(job.result().select("doc_version", "match_id").collect()) == expected
    assert all("doc_version" in columns for columns in materialized_columns)
