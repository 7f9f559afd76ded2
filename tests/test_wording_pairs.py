"""Tests for TF-IDF similarity pairs when the vocabulary is too large to broadcast."""

import pyarrow as pa
import pytest

from kinscope.operators import lookup
from kinscope.operators.packing import materialize_vectors
from kinscope.operators.sparse_join import similar_pairs
from kinscope.operators.vectorizers import tfidf
from kinscope.sources.collection import Collection

NEAR_DUPLICATE_PAIRS = [(n, n + 1) for n in range(0, 100, 2)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectorize pairs of texts that differ by one rare token, and check that only rare tokens use a shuffle join."""
    original_join = lookup._salted_join
    row_counts = []
    bodies = [
        f"twin{n // 2} own{n} " + f"twin{n // 2} " * 4 + "a b c d e f"
        for n in range(100)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookup, "BROADCAST_MAX_ROWS", 20)
        patch.setattr(
            lookup,
            "_salted_join",
            lambda df, *args: row_counts.append(df.count()) or original_join(df, *args),
        )
        vectors_df = materialize_vectors(
            tfidf(
                Collection(
                    spark.createDataFrame(pa.table({"id": range(100), "body": bodies}))
                )
            )
        )
    assert row_counts == [200]
    return vectors_df


def test_exact_join_finds_near_duplicates_by_rare_tokens(vectors):
    assert (
        sorted(similar_pairs(vectors, 0.9).select("id_a", "id_b").collect())
        == NEAR_DUPLICATE_PAIRS
    )
