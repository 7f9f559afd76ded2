"""Test license notice detection against a naive phrase search, and SPDX expression evaluation."""

import pytest

from kinscope.llm import queries
from kinscope.llm.licenses import (
    CORE_PHRASES,
    NO_NOTICE_PERMISSIVENESS,
    PHRASES,
    evaluate,
    scan_licenses,
)
from kinscope.llm.tables import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, tokenize_words


def find_phrase_matches(text: str | None, phrases: dict[str, str]) -> list[tuple]:
    words = tokenize_words(text)
    tokenized_phrases = [(phrase, phrase.split()) for phrase in sorted(phrases)]
    return [
        (phrases[phrase], phrase, start)
        for start, word in enumerate(words)
        for phrase, phrase_words in tokenized_phrases
        if word == phrase_words[0]
        and words[start : start + len(phrase_words)] == phrase_words
    ]


def test_license_scan_matches_naive_search_on_sample(spark, sample_tables):
    expected = []
    for doc_id, text in (
        read_corpus_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        core_matches = find_phrase_matches(text, CORE_PHRASES)
        starts = [start for _, _, start in core_matches]
        labels = [
            ",".join(sorted({label for label, _, _ in matches}))
            for matches in (core_matches, find_phrase_matches(text, PHRASES))
        ]
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(core_matches),
                *start_bounds,
                *labels,
            )
        )
    assert any(row[2] for row in expected)
    assert_same_rows(
        queries.license_scan(spark, sample_tables).drop("score").collect(), expected
    )


def test_notice_detection_handles_edge_cases(spark, no_documents):
    texts = [
        "é UNDER\nthe (MIT) license; CC-BY-NC cc by nc",
        "thunder the mit license, acc by nc, apache license version 20, cc by ncé, under the",
        "mit license. GNU General Public License, version 3",
        "word " * 100_000 + "Apache License, Version 2.0",
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    scanned_df = scan_licenses(documents(spark, rows, "notices", "freedom"))
    assert_same_rows(
        [
            (row.doc_id, row.n_words, list(map(tuple, row.notices)))
            for row in scanned_df.collect()
        ],
        [
            (doc_id, len(tokenize_words(text)), find_phrase_matches(text, PHRASES))
            for doc_id, text in rows
        ],
    )
    assert scan_licenses(no_documents).collect() == []


@pytest.mark.parametrize(
    ("expression", "bracketed", "freedom"),
    [
        ("MIT OR GPL-2.0+ AND CC-BY-NC-4.0", "(mit OR (gpl-2 AND cc-by-nc))", 0.9),
        (
            "(MIT or GPL-2.0-only) and CC-BY-NC-SA-4.0",
            "((mit OR gpl-2) AND cc-by-nc-sa)",
            0.2,
        ),
        (
            "CC0-1.0 AND GPL-3.0 WITH Font-exception-2.0",
            "(cc0 AND (gpl-3 WITH font-exception-2))",
            0.7,
        ),
        (
            "((Apache-2.0)) AND BSD-3-Clause AND LicenseRef-x */",
            "((apache-2 AND bsd-3-clause) AND licenseref-x)",
            0.3,
        ),
        ("MIT. Prose follows (or not", "mit", 0.9),
    ],
)
def test_expressions_respect_precedence_and_parentheses(expression, bracketed, freedom):
    terms = evaluate(expression)
    assert (terms.expression, terms.freedom) == (bracketed, pytest.approx(freedom))


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "(MIT", "AND MIT", "()", "MIT AND OR ISC", "(" * 5000]
)
def test_malformed_expressions_evaluate_to_none(expression):
    assert evaluate(expression) is None


def test_permissiveness_combines_spdx_tags_and_phrases(spark):
    cases = {
        "é // SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT\nor GPL-3.0": (
            ["cc-by-nc", "mit"],
            0.9,
        ),
        "spdx-license-identifier: MIT\nPictures: CC BY-NC": (["cc-by-nc", "mit"], 0.2),
        "All rights reserved. Released under the MIT License.": (
            ["all-rights-reserved", "mit"],
            0.9,
        ),
        "All rights reserved.": (["all-rights-reserved"], 0.0),
        "SPDX-License-Identifier:": ([], NO_NOTICE_PERMISSIVENESS),
        "MIT": ([], NO_NOTICE_PERMISSIVENESS),
    }
    actual = scan_licenses(documents(spark, enumerate(cases))).collect()
    assert {row.text: (row.licenses, row.freedom) for row in actual} == cases
