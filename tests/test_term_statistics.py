"""Tests for document frequencies when the vocabulary is too large to broadcast."""

import math
from collections import Counter

import pyarrow as pa

from kinscope.operators import lookup
from kinscope.operators.vectorizers import term_statistics
from kinscope.sources.collection import Collection
from tests.comparison import assert_same_rows


def test_only_rare_tokens_use_shuffle_join(spark, monkeypatch):
    original_join = lookup._salted_join
    row_counts = []
    monkeypatch.setattr(lookup, "BROADCAST_MAX_ROWS", 40)
    monkeypatch.setattr(
        lookup,
        "_salted_join",
        lambda df, *args: row_counts.append(df.count()) or original_join(df, *args),
    )
    doc_tokens = [
        [
            f"own{n}",
            f"pair{n // 2}",
            f"pair{n // 2}",
            *(f"w{w}" for w in range(n % 5, 30)),
        ]
        for n in range(100)
    ]
    docs_df = spark.createDataFrame(
        pa.table({"id": range(101), "body": [*map(" ".join, doc_tokens), None]})
    )
    doc_freq = Counter(token for tokens in doc_tokens for token in set(tokens))
    expected = [
        (doc_id, token, tf, doc_freq[token], tf * math.log(100 / doc_freq[token]))
        for doc_id, tokens in enumerate(doc_tokens)
        for token, tf in Counter(tokens).items()
    ]
    assert_same_rows(term_statistics(Collection(docs_df)).collect(), expected)
    assert row_counts == [200]
