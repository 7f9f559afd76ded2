"""License notice detection and permissiveness scoring.

One Aho-Corasick automaton finds all notice phrases and ``SPDX-License-Identifier`` tags in a single
pass over a text's words. The expression after a tag is evaluated with the shunting-yard algorithm.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kinscope.llm.batches import (
    make_arrow_udf,
    python_values,
    clean_text,
    with_struct_fields,
)
from kinscope.llm.words import Words, split_words

# Maps license notice phrases to license labels.
CORE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PHRASES = CORE_PHRASES | {
    "under the mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache org licenses license 2": "apache-2",
    "apache license 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3": "cc-by",
    "cc by 4": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution 4": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# Permissiveness score per license family, from 0 (no reuse allowed) to 1 (unrestricted reuse).
PERMISSIVENESS = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], 1.0),
    **dict.fromkeys(["mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"], 0.9),
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl"], 0.7),
    **dict.fromkeys(["gpl", "agpl", "gfdl", "eupl", "cc-by-sa"], 0.6),
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.2),
    "all-rights-reserved": 0.0,
}
NO_NOTICE_PERMISSIVENESS = 0.5
UNKNOWN_LICENSE_PERMISSIVENESS = 0.3
# A license exception (WITH) relaxes conditions, so it raises the score by this fraction of the gap to 1.
EXCEPTION_BONUS = 0.25

_SPDX_TAG = "spdx license identifier"
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_EXPRESSION_TOKEN = re.compile(
    rb"""[ \t:="']*([()]|[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?)"""
)

_NOTICE_TYPE = pa.struct(
    [("label", pa.string()), ("phrase", pa.string()), ("word", pa.int64())]
)
_SCAN_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("notices", pa.list_(_NOTICE_TYPE)),
        ("expressions", pa.list_(pa.string())),
        ("licenses", pa.list_(pa.string())),
        ("freedom", pa.float64()),
    ]
)


class LicenseTerms(NamedTuple):
    """An evaluated license expression: its fully parenthesized form, license labels and permissiveness score."""

    expression: str
    labels: frozenset[str]
    freedom: float


def spdx_to_label(identifier: str) -> str:
    """Convert an SPDX identifier to a label, e.g. ``Apache-2.0`` to ``apache-2``, ``CC-BY-NC-4.0`` to ``cc-by-nc``."""
    name = re.sub(r"(\+|-only|-or-later)$", "", identifier.lower())
    return (
        re.sub(r"-[\d.]+$", "", name)
        if name.startswith("cc")
        else name.removesuffix(".0")
    )


def get_permissiveness(label: str) -> float:
    """Return the permissiveness score for ``label``, using the longest prefix match on license family."""
    families = [
        family for family in PERMISSIVENESS if f"{label}-".startswith(f"{family}-")
    ]
    return (
        PERMISSIVENESS[max(families, key=len)]
        if families
        else UNKNOWN_LICENSE_PERMISSIVENESS
    )


def _parse_to_postfix(source: bytes, position: int) -> tuple[list[str], int]:
    """Parse the expression at ``position`` and return its postfix tokens (empty if incomplete) and end offset.

    Parsing stops before the first token that cannot continue the expression, such as trailing prose.
    """
    output = []
    operators = []
    depth = 0
    expects_operand = True
    while match := _EXPRESSION_TOKEN.match(source, position):
        token = match[1].decode().lower()
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operators.append(token)
            depth += 1
        elif token == ")":
            while (operator := operators.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
        position = match.end()
    return [] if expects_operand or depth else output + operators[::-1], position


def _evaluate_postfix(postfix: list[str]) -> LicenseTerms | None:
    stack: list[LicenseTerms] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            label = spdx_to_label(token)
            stack.append(
                LicenseTerms(label, frozenset([label]), get_permissiveness(label))
            )
            continue
        right, left = stack.pop(), stack.pop()
        expression = f"({left.expression} {token.upper()} {right.expression})"
        if token == "with":
            stack.append(
                LicenseTerms(
                    expression,
                    left.labels,
                    left.freedom + EXCEPTION_BONUS * (1 - left.freedom),
                )
            )
        else:
            combine = max if token == "or" else min
            stack.append(
                LicenseTerms(
                    expression,
                    left.labels | right.labels,
                    combine(left.freedom, right.freedom),
                )
            )
    return stack[0] if stack else None


def evaluate(expression: str) -> LicenseTerms | None:
    """Evaluate an SPDX expression, returning None if it is malformed.

    Operator precedence is WITH, then AND, then OR. OR takes the more permissive score, AND the more restrictive.
    """
    return _evaluate_postfix(_parse_to_postfix(expression.encode(), 0)[0])


def _normalize_texts(words: Words) -> Iterator[str]:
    """Join and pad each text's words with single spaces, decoding to one character per byte."""
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays(words.bounds, words.values), " "
    )
    return (
        f" {text.decode('latin-1')} "
        for text in python_values(joined.view(pa.binary()))
    )


def _build_automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    labels = {**phrases, _SPDX_TAG: None}
    automaton = ahocorasick.Automaton()
    for (phrase, label), key in zip(
        labels.items(), _normalize_texts(split_words(pa.array(list(labels))))
    ):
        if key.strip():
            automaton.add_word(key, (len(key), phrase, label))
    automaton.make_automaton()
    return automaton


def _scan_text(
    automaton: ahocorasick.Automaton, normalized: str, words: Words, word_offset: int
) -> tuple:
    notices = []
    expressions = []
    labels = set()
    scores = []
    word_idx = prev_start = expression_end = 0
    for start, phrase, label in sorted(
        (end + 1 - size, *rest) for end, (size, *rest) in automaton.iter(normalized)
    ):
        word_idx = word_idx + normalized.count(" ", prev_start, start)
        prev_start = start
        if label is not None:
            notices.append((label, phrase, word_idx))
            labels.add(label)
            # Don't score a phrase inside an SPDX expression, as it may be only one of several alternatives.
            if words.starts[word_offset + word_idx] >= expression_end:
                scores.append(get_permissiveness(label))
        elif words.starts[word_offset + word_idx] >= expression_end:
            postfix, end = _parse_to_postfix(
                words.source, words.ends[word_offset + word_idx + _SPDX_TAG.count(" ")]
            )
            if terms := _evaluate_postfix(postfix):
                expressions.append(terms.expression)
                labels |= terms.labels
                scores.append(terms.freedom)
                expression_end = end
    # "All rights reserved" usually precedes a license grant, so it applies only if no grant is found.
    permissiveness = min(
        filter(None, scores), default=0.0 if scores else NO_NOTICE_PERMISSIVENESS
    )
    return notices, expressions, sorted(labels), permissiveness


def scan_licenses(
    docs: DataFrame, text_column: str = "text", phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """Scan the full text for license notices and add the following columns. Requires no shuffle.

    - ``n_words``: the number of words, split on non-alphanumeric ASCII characters.
    - ``notices``: ``label``, ``phrase`` and starting ``word`` index (zero-based) of every case-insensitive
      match of a phrase's word sequence, sorted by position, then phrase. Matches may overlap.
    - ``expressions``: the well-formed SPDX expressions, fully parenthesized.
    - ``licenses``: the sorted, distinct labels from notices and expressions.
    - ``freedom``: the score of the most restrictive notice or expression; see ``PERMISSIVENESS``.

    Null or empty text has no words and, like any text without a notice, scores ``NO_NOTICE_PERMISSIVENESS``.
    All rows are preserved, including duplicates, and existing columns with these names are overwritten.
    """
    automaton = _build_automaton(phrases)

    def license_notices(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        rows = zip(
            words.counts.tolist(), _normalize_texts(words), words.bounds.tolist()
        )
        return pa.array(
            [
                (count, *_scan_text(automaton, text, words, offset))
                for count, text, offset in rows
            ],
            _SCAN_TYPE,
        )

    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, license_notices, _SCAN_TYPE)(
            clean_text(text_column)
        ),
    )
