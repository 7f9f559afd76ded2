"""Test near-duplicate grouping against exact all-pairs Jaccard similarity of shingle sets."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from kinscope.llm import minhash, near_duplicates, queries
from kinscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from kinscope.llm.tables import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, tokenize_words


def brute_force_deduplicate(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def build_shingles(text: str | None) -> frozenset:
        words = tokenize_words(text, r"[^\x20\x09-\x0D]+")
        return frozenset(
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        )

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (a, set_a), (b, set_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)):
            overlap = len(set_a & set_b)
            if (
                100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap)
                and component[a] != component[b]
            ):
                low, high = sorted((component[a], component[b]))
                component = {
                    doc_id: low if label == high else label
                    for doc_id, label in component.items()
                }
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = prose(rng, 1)
    return " ".join(words)


def test_signatures_are_minima_under_circular_shifts_and_estimate_jaccard():
    hasher = minhash.CirculantMinHash(0.8)
    domain_size = 1 << minhash.DOMAIN_BITS
    hashes = np.random.default_rng(1).integers(0, 2**64, (40, 3000), np.uint64)
    sigs_a = hasher.signatures(list(hashes[:, :2700]))
    sigs_b = hasher.signatures(list(hashes[:, 300:]))
    permuted = hasher.scatter[hashes[0, :2700] >> np.uint64(64 - minhash.DOMAIN_BITS)]
    assert sigs_a[0].tolist() == [
        hasher.circle[(permuted + shift) % domain_size].min()
        for shift in range(hasher.length)
    ]
    assert (sigs_a == sigs_b).mean() == pytest.approx(0.8, abs=0.02)
    assert (1 - 0.8**minhash.ROWS_PER_BAND) ** hasher.bands <= minhash.MISS_PROBABILITY


def test_sets_saturating_hash_domain_share_bands_only_if_they_overlap():
    hashes = np.random.default_rng(3).integers(0, 2**64, 6_000_000, np.uint64)
    sets = [
        np.sort(subset)
        for subset in (
            hashes[:3_000_000],
            hashes[300_000:3_300_000],
            hashes[3_000_000:],
            hashes[:0],
        )
    ]
    base_keys, near_duplicate_keys, unrelated_keys, _ = minhash.CirculantMinHash(
        0.8
    ).band_keys(sets)
    assert (base_keys == near_duplicate_keys).mean() == pytest.approx(
        (9 / 11) ** minhash.ROWS_PER_BAND, abs=0.25
    )
    assert not (base_keys == unrelated_keys).any()


def test_groups_match_brute_force_on_sample(spark, sample_tables):
    rows = (
        read_corpus_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample_tables).collect(),
        brute_force_deduplicate(rows, 4),
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    rng = random.Random(2)
    words = prose(rng, 400).split()
    long_text = prose(rng, 60_000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (100 - step, " ".join(words[8 * step : 8 * step + 104]))
            for step in range(30)
        ),
        (1, "a b c d e f g h i"),
        (2, "A b\tc d\n e f g h"),
        (3, "a b c d e f g"),
        (4, "two words"),
        (5, "TWO  words "),
        (6, "two words two"),
        (7, "É"),
        (8, "é"),
        (9, "a row without an id"),
        (10, long_text),
        (11, apply_random_edits(rng, long_text, 300)),
        (12, long_text[: len(long_text) // 2]),
    ]
    docs = documents(spark, rows, "id", "kept", "component_id", "row_count", "a.b")
    expected = brute_force_deduplicate(rows, 5)
    assert {
        (2, 4, 1, False),
        (3, 3, 3, True),
        (5, 1, 4, False),
        (100, 100, 71, False),
    } <= set(expected)
    assert_same_rows(near_duplicate_groups(docs).collect(), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept").collect(),
        {(row[0], "extra") for row in expected if row[3]},
    )


def test_finds_all_matches_with_large_clusters_and_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 512)
    monkeypatch.setattr(near_duplicates, "MAX_RANKED_SHINGLES", 150)
    rng = random.Random(3)
    base_text = prose(rng, 120)
    passage = prose(rng, 90)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(150)]
    texts += [f"{passage} {prose(rng, rng.randint(8, 30))}" for _ in range(100)] + [
        prose(rng, 30)
    ] * 100
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)).collect(),
        brute_force_deduplicate(rows, 5),
    )


def test_splits_skewed_bucket_into_bounded_tiles(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "0L AS hub", "1L AS bands", "100L AS blocks"
    )
    tiles = defaultdict(list)
    for doc_id, tile in near_duplicates._ring_tiles(skewed_df).collect():
        tiles[tile].append(doc_id)
    assert (
        sum(map(len, tiles.values())) == 2 * 3000
        and max(map(len, tiles.values())) < 100
    )


def test_prunes_candidate_pairs_just_below_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 512)
    rng, row_counts = random.Random(4), []
    template = prose(rng, 90)
    with_texts = near_duplicates._with_texts
    monkeypatch.setattr(
        near_duplicates,
        "_with_texts",
        lambda tiles, texts: row_counts.append(tiles.count())
        or with_texts(tiles, texts),
    )
    docs = documents(
        spark, [(doc_id, f"{template} {prose(rng, 14)}") for doc_id in range(400)]
    )
    assert near_duplicate_groups(docs).where("kept").count() == 400
    assert len(row_counts) == 2 and row_counts[0] < 10 * 400 and row_counts[1] < 40


def test_deduplication_handles_empty_table(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
