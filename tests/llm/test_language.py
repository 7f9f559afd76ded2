"""Test language identification accuracy on held-out data. The languages defined here are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from kinscope.llm import language, queries
from kinscope.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_language,
    filter_known_languages,
)
from kinscope.llm.tables import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, table

LABELLED_SCHEMA = "text string, lang string"


def test_identifies_language_of_held_out_documents(spark, sample_tables):
    docs = read_corpus_table(spark, sample_tables, "documents")
    rows = (
        queries.document_languages(spark, sample_tables)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_handles_more_than_eight_languages_and_edge_cases(spark, no_documents):
    rng = random.Random(8)
    syllables = {f"l{i}": prose(rng, 25).split() for i in range(11)}

    def make_text(lang: str, num_words: int) -> str:
        return " ".join(
            "".join(rng.choices(syllables[lang], k=2)) for _ in range(num_words)
        )

    train_rows = [(make_text(lang, 400), lang) for lang in syllables] + [
        (None, "l0"),
        ("abc", None),
        ("12", "mute"),
    ]
    filters = fit_language_filters(table(spark, train_rows, LABELLED_SCHEMA))
    cases = {make_text(lang, 6).upper(): lang for lang in syllables} | {
        make_text("l2", 20) + make_text("l9", 50_000): "l9"
    }
    docs = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (50, "совсем другой язык"),
            (51, "€ ٣ 😀"),
            *enumerate(cases),
        ],
        "lang_pred",
    )
    predictions = identify_language(docs, filters).collect()
    assert len(predictions) == docs.count()
    assert {
        row.text: row.lang_pred for row in predictions if row.text in cases
    } == cases
    assert {
        (row.doc_id, row.lang_score) for row in predictions if row.lang_pred == "und"
    } == {(doc_id, 0) for doc_id in (9001, 9002, 9003, 9004, 51)}
    filtered_df = filter_known_languages(docs.where("doc_id < 9005"), filters)
    assert_same_rows(
        filtered_df.collect(),
        [(doc_id, text, "extra") for doc_id, text in enumerate(cases)],
    )
    assert identify_language(no_documents, filters).collect() == []


def test_score_corrects_for_bloom_filter_false_positives():
    random_bits = (
        np.random.default_rng(9).random((1, 1 << language.SLOT_BITS)) < 0.8
    ).astype(np.uint8)
    filters = LanguageFilters(("noise",), random_bits, np.array([0.8**language.PROBES]))
    text = prose(random.Random(9), 3000, "".join(map(chr, range(0x4E00, 0x6000))))
    assert filters.predict(pa.array([text]))[0]["lang_score"].as_py() < 0.05


def test_breaks_ties_by_language_frequency(spark):
    filters = fit_language_filters(
        table(spark, [("same", "a"), ("same", "b"), ("same", "b")], LABELLED_SCHEMA)
    )
    assert filters.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "b", "lang_score": 1.0}
    ]
    assert filters.predict(pa.array(["", "1"])).field("lang_pred").to_pylist() == [
        "und",
        "und",
    ]


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_words(spark):
    filters = fit_language_filters(table(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    assert {row.lang_pred for row in identify_language(docs, filters).collect()} == {
        "und"
    }
    assert_same_rows(
        filter_known_languages(docs, filters).collect(), EDGE_CASE_DOCUMENTS[4:]
    )


def test_rejects_too_many_language_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_filters(
            spark.range(600).selectExpr("'text' AS text", "id AS lang")
        )


def test_duplicate_training_rows_do_not_change_filters(spark):
    rng = random.Random(14)
    rows = [
        (prose(rng, 50, alphabet), alphabet)
        for alphabet in ("abcdefg", "efghijk")
        for _ in range(20)
    ]
    baseline, with_duplicates = (
        fit_language_filters(table(spark, data, "text string, lang string"))
        for data in (rows, rows + rows[:1] * 5000)
    )
    assert (
        baseline.languages == with_duplicates.languages
        and (baseline.slices == with_duplicates.slices).all()
    )
