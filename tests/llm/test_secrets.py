"""Test secret detection and redaction. All credentials in this module are fake."""

import hashlib
import random
import re
import string

from kinscope.llm import queries
from kinscope.llm.secrets import find_secrets, redact_secrets
from kinscope.llm.tables import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents

HEX = "9f2b7c41d08e5a36b1c4f7092de83a5561c0b7ee"
KEY = "q8Zr2LxV0bTn4KwP7cYh1MsD9fGj3UaE"


def find_known_secret_spans(text: str | None) -> list[tuple]:
    assignment_re = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_re, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_scan_matches_reference_regexes_on_sample(spark, sample_tables):
    expected = []
    for doc_id, text in (
        read_corpus_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        spans = find_known_secret_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(queries.secret_scan(spark, sample_tables).collect(), expected)


def test_detects_known_secret_formats_in_edge_cases(spark, vocabulary):
    texts = [
        f"😀é API_KEY' :  \"{HEX}\" AKIA{'A1' * 6} AKIA{'B' * 11} {HEX[:31]}",
        "token=secret: longenough, to\u212aen=12345678, Passwd:1234567 password=12345678",
        "x " * 300_000 + f"secret={HEX}",
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    actual = (
        find_secrets(documents(spark, rows, "secrets"), vocabulary)
        .select("doc_id", "secrets")
        .collect()
    )
    assert_same_rows(
        [
            (doc_id, [span[:3] for span in spans if span.kind != "random"])
            for doc_id, spans in actual
        ],
        [(doc_id, find_known_secret_spans(text)) for doc_id, text in rows],
    )


def test_token_efficiency_flags_random_strings_but_not_digests_or_identifiers(
    spark, vocabulary
):
    rng = random.Random(4)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 60))
        )
        for _ in range(200)
    ]
    non_secrets = [
        HEX.upper(),
        f"commit/{HEX}",
        f"sha512-{KEY}==",
        "550e8400-e29b-41d4-a716-446655440000",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "20250401T120000Z-000123",
        "AbstractXMLHttpRequestFactoryBean",
        "MAX_TCP_RX_BUF_SZ_V2_X86",
        "usr/lib/x86_64/libgtk3/xkb",
        "Donaudampfschifffahrtsgesellschaft",
        "=" * 40 + "-" * 40,
    ]
    docs = documents(
        spark, enumerate(f"é see {value} here" for value in keys + non_secrets)
    )
    findings = (
        find_secrets(docs, vocabulary)
        .selectExpr("text", "inline(secrets)")
        .where("kind = 'random'")
        .collect()
    )
    detected = {row.text[row.start : row.end] for row in findings}
    assert detected <= set(keys) and len(detected) >= 0.97 * len(keys)


def test_redacts_each_secret_once_and_preserves_other_text(
    spark, vocabulary, no_documents
):
    rows = [*EDGE_CASE_DOCUMENTS, (1, f'😀 token = "{HEX}" and {KEY}.')]
    redacted_df = redact_secrets(documents(spark, rows), vocabulary)
    assert_same_rows(
        redacted_df.collect(),
        [*EDGE_CASE_DOCUMENTS, (1, '😀 token = "[SECRET]" and [SECRET].')],
    )
    assert find_secrets(redacted_df, vocabulary).where("size(secrets) > 0").isEmpty()
    assert find_secrets(no_documents, vocabulary).collect() == []
