"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

``lexicon.Trie`` finds exact and fuzzy matches of abusive terms. A window around each hit then
determines whether the writer uses the term or only mentions it: in quotation marks, in a quoted line, or
after a word such as "called". ``toxicity_training`` learns the terms and all weights from labels.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kinscope.llm.batches import (
    make_arrow_udf,
    struct_array,
    clean_text,
    with_struct_fields,
)
from kinscope.llm.lexicon import Term, Trie
from kinscope.llm.words import Words, split_words

WINDOW_WORDS = 8
# Default multiplier on a hit's strength in each context, before training.
CONTEXT_WEIGHTS = {
    "addressed": 1.0,
    "plain": 0.95,
    "reported": 0.45,
    "quoted": 0.3,
    "cited": 0.1,
}

# Words that introduce reported speech or a mention of a word, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    """said says called calls calling wrote writes shouted quoted word words term insult slur
    sagte nannte schrieb wort schimpfwort
    disait appelé traité insulte
    dijo llamó escribió palabra insulto""".split()
)
# Second-person words that address the reader, in the same languages.
ADDRESSING_WORDS = frozenset(
    "you your yourself du dich dir dein tu toi vous tú eres usted".split()
)

# ASCII replacements for typographic quotation marks, dashes and spaces.
_PLAIN_PUNCTUATION = {"[“”„«»]": '"', "[‘’]": "'", "[–—…¡¿ ]": " "}
_OPEN_QUOTE = re.compile(
    rb"""(?:(?<![^\s(\[:])"(?!\s)[^"\n]*|(?<![^\s(\[:])'(?!\s)(?:[^'\n]|\b'\b)*)\Z"""
)
_CLOSING_QUOTE = re.compile(rb"""[^"\n]*?(?<!\s)["'](?!\w)""")

_HIT_TYPE = pa.struct(
    {
        "term": pa.int32(),
        "edits": pa.int32(),
        "context": pa.string(),
        "word": pa.string(),
        "place": pa.int64(),
    }
)
_SCORE_TYPE = pa.struct(
    [("toxicity", pa.float64()), ("toxic_hits", pa.list_(_HIT_TYPE))]
)


class Hit(NamedTuple):
    """A match of ``word`` (at zero-based word index ``place``) to term id ``term``, at edit distance ``edits``."""

    term: int
    edits: int
    context: str
    word: str
    place: int = 0


def lexicon_words(texts: pa.Array) -> Words:
    """Split texts into words for lexicon training and matching. Typographic punctuation is also a delimiter."""
    if pc.any(pc.match_substring_regex(texts, "|".join(_PLAIN_PUNCTUATION))).as_py():
        for pattern, replacement in _PLAIN_PUNCTUATION.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
    return split_words(texts)


def _classify_context(words: Words, position: int, row: int, line_start: int) -> str:
    """Classify a hit's context from the surrounding words on the same line."""
    first = max(position - WINDOW_WORDS, np.searchsorted(words.starts, line_start))
    last = min(position + WINDOW_WORDS, words.bounds[row + 1] - 1)
    before = words.source[
        max(line_start, words.starts[first] - 2) : words.starts[position]
    ]
    after = words.source[words.ends[position] : words.ends[last] + 3]
    is_quoted = words.source.startswith(b">", line_start) or (
        _OPEN_QUOTE.search(before) and _CLOSING_QUOTE.match(after)
    )
    preceding = words.values[first:position].to_pylist()
    if not REPORTING_WORDS.isdisjoint(preceding):
        return "cited" if is_quoted else "reported"
    if is_quoted:
        return "quoted"
    return "plain" if ADDRESSING_WORDS.isdisjoint(preceding) else "addressed"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the weight of each context, and the ``background`` score of a text without hits."""

    terms: Sequence[Term]
    context_weights: Mapping[str, float] = field(default_factory=CONTEXT_WEIGHTS.copy)
    background: float = 0.0

    def strength(self, term_id: int, edits: int) -> float:
        return self.terms[term_id].strength * (
            self.terms[term_id].misspelled if edits else 1
        )

    def evidence(self, hits: Iterable[Hit]) -> dict[str, float]:
        """Return the probability that each context contains an abusive term.

        Each distinct word counts once per context, using its strongest matching term.
        """
        max_strengths: dict[tuple[str, str], float] = {}
        for hit in hits:
            key = hit.context, hit.word
            max_strengths[key] = max(
                max_strengths.get(key, 0), self.strength(hit.term, hit.edits)
            )
        context_probs: dict[str, float] = {}
        for (context, _), strength in max_strengths.items():
            context_probs[context] = 1 - (1 - context_probs.get(context, 0)) * (
                1 - strength
            )
        return context_probs

    def score(self, hits: Iterable[Hit]) -> float:
        clean_probs = (
            1 - self.context_weights[context] * prob
            for context, prob in self.evidence(hits).items()
        )
        return 1 - (1 - self.background) * math.prod(clean_probs)

    def hits(self, texts: pa.Array, trie: Trie) -> list[list[Hit]]:
        """Return each text's hits in order. A word that matches several terms yields one hit per term."""
        words = lexicon_words(texts)
        word_ids, vocabulary = words.numbered()
        vocabulary = pc.utf8_lower(vocabulary)
        matches = defaultdict(list)
        for term_id, edits, matched_ids in trie.matches(vocabulary):
            for word_id in matched_ids.tolist():
                matches[word_id].append((term_id, edits))
        positions = np.flatnonzero(np.isin(word_ids, list(matches)))
        line_starts = np.flatnonzero(
            np.frombuffer(b"\n" + words.source, np.uint8) == ord("\n")
        )
        hit_line_starts = line_starts[
            np.searchsorted(line_starts, words.starts[positions], side="right") - 1
        ]
        hits_by_row: list[list[Hit]] = [[] for _ in range(len(texts))]
        for position, row, line_start in zip(
            positions,
            np.searchsorted(words.bounds, positions, side="right") - 1,
            hit_line_starts,
        ):
            context, word = (
                _classify_context(words, position, row, line_start),
                vocabulary[word_ids[position]].as_py(),
            )
            hits_by_row[row] += [
                Hit(*match, context, word, position - words.bounds[row])
                for match in matches[word_ids[position]]
            ]
        return hits_by_row


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability that the full text is abusive, and ``toxic_hits``, its ``Hit`` structs.

    Null or empty text has no hits and gets the model's background score. All rows are preserved,
    including duplicates, and existing columns with these names are overwritten. Requires no shuffle.
    """
    trie = Trie(model.terms)

    def score_batch(texts: pa.Array) -> pa.Array:
        hits = model.hits(texts, trie)
        return struct_array(_SCORE_TYPE, list(map(model.score, hits)), hits)

    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, score_batch, _SCORE_TYPE)(
            clean_text(text_column)
        ),
    )
