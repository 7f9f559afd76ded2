"""Tests for joining groups of duplicate vectors back to their members."""

from kinscope.operators import lookup
from kinscope.operators.copies import DuplicateGroups


def test_group_lookup_shuffles_only_duplicate_vectors(spark, monkeypatch):
    original_join = lookup._salted_join
    row_counts = []
    monkeypatch.setattr(lookup, "BROADCAST_MAX_BYTES", 1000)
    monkeypatch.setattr(
        lookup,
        "_salted_join",
        lambda df, *args: row_counts.append(df.count()) or original_join(df, *args),
    )
    vectors_df = spark.range(200).selectExpr(
        "id", "array_repeat(double(if(id < 20, id DIV 2, id)), 50) AS weights"
    )
    members_df = DuplicateGroups(vectors_df).members.select("id", "group_id", "copies")
    assert sorted(members_df.collect()) == [
        (n, n - n % 2, 2) if n < 20 else (n, n, 1) for n in range(200)
    ]
    assert row_counts == [20]
