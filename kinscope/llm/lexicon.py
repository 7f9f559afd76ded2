"""Fuzzy matching of words against a lexicon by intersecting Levenshtein automata with a trie.

Each word's automaton uses bit-parallel simulation (Wu and Manber, 1992): bit i of state d is set if
the word's first i characters are within d edits of the current trie prefix. The trie is traversed once
per batch, vectorized across all words. A word is pruned from a branch once it can no longer match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinscope.kernels.matrices import concat_ranges
from kinscope.llm.words import code_points

MAX_EDITS = 2
# States are 32-bit masks and must be wider than the longest word that can match a full term.
MAX_TERM_LENGTH = 28
CHARACTERS_PER_EDIT = 4


class Term(NamedTuple):
    """A lowercase lexicon entry. If ``stem`` is set, it also matches as a prefix.

    ``strength`` is the probability that a text containing the term is toxic. Fuzzy matches scale
    it by ``misspelled``; set that to 0 to require the exact spelling.
    """

    text: str
    stem: bool = False
    strength: float = 0.95
    misspelled: float = 0.7

    @property
    def max_edits(self) -> int:
        return (
            min(MAX_EDITS, len(self.text) // CHARACTERS_PER_EDIT)
            if self.misspelled
            else 0
        )


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    # Entry d is a bitmask of the word lengths that a term in this subtree can match with d edits.
    lengths: list[int] = field(default_factory=lambda: [0] * (MAX_EDITS + 1))


class Trie:
    def __init__(self, terms: Sequence[Term]):
        if not all(0 < len(term.text) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} characters")
        self._terms, self._root = terms, _Node()
        self._alphabet = sorted(
            {ord(character) for term in terms for character in term.text}
        )
        for term_idx, term in enumerate(terms):
            node, term_length = self._root, len(term.text)
            for character in term.text:
                node = node.children.setdefault(
                    self._alphabet.index(ord(character)), _Node()
                )
                for length in range(
                    term_length - term.max_edits, term_length + term.max_edits + 1
                ):
                    node.lengths[term.max_edits] |= 1 << length
                if term.stem:
                    node.lengths[0] |= (1 << 32) - (1 << term_length)
            node.terms.append(term_idx)

    def matches(self, words: pa.StringArray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield a term index, an edit distance, and the indices of the words matching at exactly that distance."""
        char_masks, ends = self._character_places(words)
        initial_states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        stack = [(self._root, np.arange(len(words)), ends, initial_states)]
        while stack:
            node, active, ends, states = stack.pop()
            for term_idx in node.terms:
                term = self._terms[term_idx]
                matched = np.zeros(len(active), bool)
                for edits, state in enumerate(states[: term.max_edits + 1]):
                    accepted = (state if term.stem and not edits else state & ends) != 0
                    yield term_idx, edits, active[accepted & ~matched]
                    matched |= accepted
            for letter, child in node.children.items():
                num_states = 1 + max(
                    edits for edits, lengths in enumerate(child.lengths) if lengths
                )
                next_states = _advance_states(
                    states[:num_states], char_masks[letter].take(active)
                )
                viable = [
                    (state != 0) & (ends & mask != 0)
                    for state, mask in zip(next_states, child.lengths)
                    if mask
                ]
                if len(idx := np.flatnonzero(np.logical_or.reduce(viable))):
                    stack.append(
                        (
                            child,
                            active.take(idx),
                            ends.take(idx),
                            [state.take(idx) for state in next_states],
                        )
                    )

    def _character_places(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return bitmasks of each letter's one-based positions in each word, and of each word's last position."""
        points, lengths = code_points(words)
        char_ids = np.full(
            max(points.max(initial=0), *self._alphabet, 0) + 1, len(self._alphabet)
        )
        char_ids[self._alphabet] = np.arange(len(self._alphabet))
        bits = np.uint32(1) << concat_ranges(np.ones_like(lengths), lengths).astype(
            np.uint32
        )
        masks = np.zeros((len(self._alphabet) + 1, len(words)), np.uint32)
        np.add.at(
            masks.ravel(),
            char_ids[points] * len(words) + np.repeat(np.arange(len(words)), lengths),
            bits,
        )
        return masks, np.uint32(1) << np.minimum(lengths, 31).astype(np.uint32)


def _advance_states(
    states: list[np.ndarray], char_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one trie character, allowing a match, insertion, substitution or deletion."""
    next_states = [states[0] << 1 & char_masks]
    for fewer_edits_state, state in zip(states, states[1:]):
        next_states.append(
            state << 1 & char_masks
            | fewer_edits_state
            | (fewer_edits_state | next_states[-1]) << 1
        )
    return next_states
