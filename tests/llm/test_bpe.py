"""Test BPE encoding against tiktoken and verify encode/decode round trips."""

import base64
import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from kinscope.llm import queries
from kinscope.llm.bpe import Vocabulary, decode_tokens, encode_texts
from kinscope.llm.pieces import SPLIT_PATTERN
from kinscope.llm.tables import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, table

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library_encode(rank_file):
    lines = Path(rank_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text("aenthé's \n\t\x1c\xa01.漢😀", max_size=300), max_size=6))
def test_encoding_matches_tiktoken_on_arbitrary_text(vocabulary, library_encode, texts):
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_encode, texts)
    )


@pytest.mark.parametrize("repeats", [3, 253, 255, 1001])
def test_merges_leftmost_pair_on_rank_tie(repeats):
    pair_vocabulary = Vocabulary(SINGLE_BYTES | {b"aa": 256})
    assert pair_vocabulary.encode(pa.array(["a" * repeats])).to_pylist() == [
        [256] * (repeats // 2) + [ord("a")]
    ]


def test_encoding_matches_tiktoken_on_sample(spark, sample_tables, library_encode):
    expected = []
    for doc_id, text in (
        read_corpus_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = library_encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, sample_tables).collect(), expected)


def test_round_trips_edge_cases_and_long_pretokens(
    spark, vocabulary, library_encode, no_documents
):
    long_word = prose(random.Random(5), 5000).replace(" ", "")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(
            [long_word, " " * 20_000 + "x", "<|endoftext|>", "it's é " * 30_000]
        ),
    ]
    docs = documents(spark, rows, "token_ids", "decoded")
    decoded_df = decode_tokens(encode_texts(docs, vocabulary, verify=True), vocabulary)
    assert_same_rows(
        decoded_df.selectExpr("doc_id", "token_ids", "string(decoded)").collect(),
        [(doc_id, library_encode(text or ""), text or "") for doc_id, text in rows],
    )
    assert (
        decode_tokens(encode_texts(no_documents, vocabulary), vocabulary).collect()
        == []
    )


def test_invalid_bytes_and_unknown_ids_become_replacement_characters(spark, vocabulary):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    invalid_df = encode_texts(
        spark.sql("SELECT string(X'61FF') AS text"), vocabulary
    ).select("token_ids")
    unknown_ids_df = table(
        spark, [(None,), ([-1, None, 10**6],)], "token_ids array<int>"
    )
    decoded = (
        decode_tokens(invalid_df.union(unknown_ids_df), vocabulary)
        .selectExpr("string(decoded)")
        .collect()
    )
    assert_same_rows(decoded, [("a\ufffd",), ("",), ("\ufffd" * 3,)])


def test_verification_fails_if_pattern_skips_text(spark):
    with pytest.raises(PythonException, match="do not decode"):
        encode_texts(
            documents(spark, [(1, "a b")]),
            Vocabulary(SINGLE_BYTES, r"\w+"),
            verify=True,
        ).collect()
