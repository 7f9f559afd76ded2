"""Credential detection and redaction.

Known formats are detected with regexes. Keys in unknown formats are detected by token efficiency: a
BPE vocabulary has long tokens for human-written text, so a string that needs almost one token per
character is treated as machine-generated.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.values import quoted
from kinscope.llm.batches import make_arrow_udf, clean_text
from kinscope.llm.bpe import Vocabulary

# (kind, pattern, minimum length of the "value" capture group)
PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(?P<value>AKIA[A-Z0-9]+)", 16),
    ("hex", r"(?P<value>[0-9a-f]{32,})", 32),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in PATTERNS)
RANDOM_KIND = "random"

# Random base64 has about 1.4 characters per token and random hex 1.7; words and names have over 2.5.
MAX_CHARACTERS_PER_TOKEN = 1.8
PLACEHOLDER = "[SECRET]"

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
# Known false positives: strings that tokenize poorly but are not credentials.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?i:(?:.*[/_-])?(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}))
    | (?:md5|sha1|sha256|sha384|sha512)-.+                          # integrity attributes
    | (?i:.*[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}.*)          # UUIDs
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                   # ULIDs
    | [A-Z]{0,4}[0-9TZ+/_-]+                                        # numbers, dates and serial numbers
    | [+/_-]*+(?:(?>[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[0-9]{0,4}+(?:[+/_-]++|=*$))++   # words, snake_case and paths
    | [a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+[0-9]{0,4}+)++[A-Z]{0,5}=*     # camelCase
    """,
    re.VERBOSE | re.ASCII,
)

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("value_start", pa.int64()),
    ]
)


class Span(NamedTuple):
    """A finding's code point offsets, with ``end`` exclusive. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for leftmost non-overlapping matches. Arrow's faster matcher prefilters the rows."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _scan(
    texts: pa.Array, vocabulary: Vocabulary, max_characters_per_token: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, pattern, min_length in PATTERNS:
        for row, match in _iter_matches(texts, pattern):
            if len(match["value"]) >= min_length:
                spans_by_row[row].append(
                    Span(kind, *match.span(), match.start("value"))
                )
    known_spans = {
        (row, span.value_start, span.end)
        for row, spans in enumerate(spans_by_row)
        for span in spans
    }
    candidates = [
        (row, match)
        for row, match in _iter_matches(texts, _CANDIDATE_PATTERN)
        if (row, *match.span()) not in known_spans
        and not _ALLOWLIST_PATTERN.fullmatch(match[0])
    ]
    strings = pa.array([match[0] for _, match in candidates], pa.string())
    chars_per_token = (
        pc.utf8_length(strings).to_numpy()
        / pc.list_value_length(vocabulary.encode(strings)).to_numpy()
    )
    for index in np.flatnonzero(chars_per_token <= max_characters_per_token):
        row, match = candidates[index]
        spans_by_row[row].append(Span(RANDOM_KIND, *match.span(), match.start()))
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN,
) -> DataFrame:
    """Add a ``secrets`` array column with one ``Span`` struct per finding in the full text.

    Spans of different kinds may overlap. They are sorted by start offset, with ties in ``PATTERNS``
    order and ``random`` last. Null or empty text yields no spans. All rows are preserved, including
    duplicates, and an existing ``secrets`` column is overwritten. Requires no shuffle.
    """

    def find_secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            _scan(texts, vocabulary, max_characters_per_token), pa.list_(_SPAN_TYPE)
        )

    scan_udf = make_arrow_udf(
        docs.sparkSession, find_secret_spans, pa.list_(_SPAN_TYPE)
    )
    return docs.withColumn("secrets", scan_udf(clean_text(text_column)))


def redact_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace every secret reported by ``find_secrets`` with ``placeholder``, merging overlapping spans.

    The key name in an assignment is preserved. Null texts, texts without secrets and all other
    columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan(texts, vocabulary, max_characters_per_token)
        redacted = [
            _redact_spans(text.as_py(), spans, placeholder) if spans else None
            for text, spans in zip(texts, spans_by_row)
        ]
        return pa.array(redacted, pa.string())

    redact_udf = make_arrow_udf(docs.sparkSession, redact_batch, pa.string())
    return docs.withColumn(
        text_column,
        F.coalesce(redact_udf(clean_text(text_column)), quoted(text_column)),
    )
