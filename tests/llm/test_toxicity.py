"""Test fuzzy lexicon matching, context detection and held-out accuracy. All insults are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinscope.llm import queries
from kinscope.llm.lexicon import Term, Trie
from kinscope.llm.tables import read_corpus_table
from kinscope.llm.toxicity import ToxicityModel, score_toxicity
from kinscope.llm.toxicity_training import fit_toxicity
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Term,
            st.text("aé", min_size=1, max_size=10),
            st.booleans(),
            st.just(1),
            st.integers(0, 1),
        )
    ),
    st.lists(
        st.text("aéz", min_size=1, max_size=12)
        | st.text("aé", min_size=30, max_size=40)
    ),
)
def test_trie_matches_exactly_the_words_within_max_edit_distance(terms, words):
    words += [term.text[1:] + "z" for term in terms]
    expected = set()
    for term_idx, term in enumerate(terms):
        for word_idx, word in enumerate(words):
            edits = (
                0
                if term.stem and word.startswith(term.text)
                else edit_distance(term.text, word)
            )
            if edits <= term.max_edits:
                expected.add((term_idx, edits, word_idx))
    matches = Trie(terms).matches(pa.array(words, pa.string()))
    assert {
        (term_idx, edits, word_idx)
        for term_idx, edits, indices in matches
        for word_idx in indices
    } == expected


@pytest.mark.parametrize(
    ("text", "context", "abusive"),
    [
        ("You utter N1NCOMP00P? No: you nincompoop!", "addressed", True),
        ("What a nincmpooop.", "plain", True),
        ('The "expert" is a nincompoop and a "genius"', "plain", True),
        ("That's a nincompoop, isn't it", "plain", True),
        ("> quoted line\nnincompoop", "plain", True),
        ("A neighbour called me a nincompoop", "reported", False),
        ("The title “You Nincompoop!” sold well", "quoted", False),
        ("> you nincompoop\nPlease be civil.", "quoted", False),
        ("The word 'nincompoop' is dated", "cited", False),
    ],
)
def test_context_window_distinguishes_quotation_from_abuse(text, context, abusive):
    model = ToxicityModel([Term("nincompoop")])
    _, hits, _ = model.hits(pa.array(['they said "', text, 'x" ']), Trie(model.terms))
    assert [hit.context for hit in hits] == [context]
    assert (model.score(hits) >= 0.5) == abusive


def test_meets_recall_and_false_positive_targets_on_held_out_documents(
    spark, larger_sample_tables
):
    scores = queries.toxicity_scores(spark, larger_sample_tables)
    rows = scores.join(
        read_corpus_table(spark, larger_sample_tables, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    toxic, non_toxic = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert sum(toxic) >= 0.9 * len(toxic) and sum(non_toxic) <= 0.02 * len(non_toxic)


def test_training_is_robust_to_near_duplicates_and_edge_cases(spark):
    rng = random.Random(12)
    words = prose(rng, 300).split()

    def make_text(num_words: int) -> str:
        return " ".join(rng.choices(words, k=num_words))

    shared_prefix = f"{make_text(40)} {prose(rng, 10)}"
    toxic_texts = [f"{shared_prefix} nincompoop {make_text(1)}" for _ in range(150)]
    toxic_texts += [
        f"{make_text(20)} {rng.choice(['nincompoop', 'grobble' + make_text(1)])}"
        for _ in range(60)
    ]
    texts = toxic_texts + [make_text(20) for _ in range(300)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    labels += [(0, 0), (1, None), (None, 1), (9001, 0), (9005, 0), (777_777, 1)]
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS], "toxic", "id")
    model = fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    cases = {
        shared_prefix: False,
        "a n1ncompoop": True,
        "GROBBLEFACE": True,
        make_text(100_000) + " nincompoop": True,
    }
    scored = score_toxicity(
        documents(spark, [*enumerate(cases), *EDGE_CASE_DOCUMENTS], "toxicity"), model
    ).collect()
    assert {
        row.text: row.toxicity >= 0.5 for row in scored if row.text in cases
    } == cases
    edge_case_scores = [row.toxicity for row in scored if row.text not in cases]
    assert edge_case_scores == pytest.approx(
        [model.background] * len(EDGE_CASE_DOCUMENTS)
    )


def test_model_falls_back_to_known_terms_without_labels(spark, no_documents):
    model = fit_toxicity(
        no_documents, table(spark, [], LABELS_SCHEMA), known_terms=[Term("nincompoop")]
    )
    assert list(model.terms) == [Term("nincompoop")]
    assert score_toxicity(no_documents, model).collect() == []
    assert {
        row.toxicity
        for row in score_toxicity(
            documents(spark, EDGE_CASE_DOCUMENTS), ToxicityModel([])
        ).collect()
    } == {0}
