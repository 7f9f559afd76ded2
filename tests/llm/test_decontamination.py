"""Test suffix arrays and benchmark contamination matching against brute-force implementations."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinscope.llm import decontamination, queries
from kinscope.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from kinscope.llm.suffix_array import suffix_array
from kinscope.llm.tables import SCHEMAS, read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, table, tokenize_words


def maximal_matches(text: str | None, items: list[tuple], window: int) -> list[tuple]:
    words, matches = tokenize_words(text), []
    for item_id, item in {
        (item_id, tuple(tokenize_words(item))) for item_id, item in items
    }:
        for start, item_start in product(range(len(words)), range(len(item))):
            if not (start and item_start and words[start - 1] == item[item_start - 1]):
                pairs = list(zip(words[start : start + len(item)], item[item_start:]))
                length = next(
                    (
                        i
                        for i, (doc_word, item_word) in enumerate(pairs)
                        if doc_word != item_word
                    ),
                    len(pairs),
                )
                matches += [(start, length, item_start, item_id)] * (
                    length >= min(window, len(item))
                )
    return sorted(matches)


def generate_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(["a", "B,", "é"], k=num_words))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2**30]), min_size=1, max_size=80))
def test_suffix_array_is_sorted_lexicographically(words):
    assert suffix_array(np.array(words)).tolist() == sorted(
        range(len(words)), key=lambda start: words[start:]
    )


def test_contamination_matches_ngram_lookup_on_sample(spark, sample_tables):
    ngram_index, expected = defaultdict(set), []
    for item_id, text in read_corpus_table(spark, sample_tables, "benchmark").collect():
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    for doc_id, text in (
        read_corpus_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for start, length in product(range(len(words)), set(map(len, ngram_index))):
            if (ngram := tuple(words[start : start + length])) in ngram_index:
                hit_positions.update(range(start, start + len(ngram)))
                item_ids |= ngram_index[ngram]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_tables).collect(), expected
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 200])
def test_handles_repetitive_text_and_edge_cases_across_block_sizes(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(6)
    items = [(i, generate_random_text(rng, 20)) for i in range(4)]
    items += [
        items[0],
        (10, "a " * 9),
        (11, "Repeated row"),
        (12, None),
        (13, "..."),
        (14, "id a repeated"),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (100, "a " * 30),
        *((i, generate_random_text(rng, i)) for i in range(40)),
    ]
    docs = documents(spark, rows, "matches", "n_hit")
    benchmark = table(spark, items, SCHEMAS["benchmark"])
    expected = [
        (doc_id, len(tokenize_words(text)), maximal_matches(text, items, 6))
        for doc_id, text in rows
    ]
    hit_counts = [
        len({start + i for start, length, *_ in matches for i in range(length)})
        for *_, matches in expected
    ]
    actual = find_contamination(docs, benchmark, window=6).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, sorted(map(tuple, row.matches)), row.n_hit)
            for row in actual
        ],
        [(*row, n_hit) for row, n_hit in zip(expected, hit_counts)],
    )
    clean_rows = [
        (*row, "extra", "extra") for row, n_hit in zip(rows, hit_counts) if not n_hit
    ]
    assert_same_rows(drop_contaminated(docs, benchmark, window=6).collect(), clean_rows)


def test_finds_longest_match_per_benchmark_item(spark):
    rng = random.Random(7)
    items, rows = (
        [(i, generate_random_text(rng, 15)) for i in range(count)] for count in (5, 30)
    )
    expected = []
    for item in items:
        matches = [
            (-length, doc_id, start, item_start)
            for doc_id, text in rows
            for start, length, item_start, _ in maximal_matches(text, [item], 1)
        ]
        expected.append((item[0], -min(matches)[0], *min(matches)[1:]))
    benchmark = table(spark, [*items, (9, "unseen")], SCHEMAS["benchmark"])
    assert_same_rows(
        longest_matches(documents(spark, rows), benchmark).collect(), expected
    )


def test_handles_match_at_end_of_long_text_and_empty_tables(spark, no_documents):
    docs = documents(spark, [(1, "la " * 300_000 + "the very end")])
    benchmark = table(spark, [(None, "La la, the very end!")], SCHEMAS["benchmark"])
    assert find_contamination(docs, benchmark).first().matches == [
        (299_998, 5, 0, None)
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1
    assert find_contamination(no_documents, benchmark).collect() == []
