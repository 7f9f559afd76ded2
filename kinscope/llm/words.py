"""Vectorized tokenization of text batches, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinscope.llm.batches import binary_array, get_bytes_and_offsets, lengths_to_offsets

# Sets of ASCII word separators. All other characters are treated as part of a word.
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

SPACE = ord(" ")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order and with A-Z lowercased.

    Text ``i`` contains the words ``values[bounds[i]:bounds[i + 1]]``. ``source`` holds the
    original texts, each followed by a newline, and word ``j`` is ``source[starts[j]:ends[j]]``.
    """

    values: pa.StringArray
    bounds: np.ndarray
    source: bytes
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.StringArray]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array, separators: bytes = NOT_ALPHANUMERIC) -> Words:
    """Split texts into maximal runs of non-separator characters. ``separators`` must include whitespace."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    data, offsets = get_bytes_and_offsets(lines)
    source = data.tobytes()
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    normalized = np.frombuffer(source.translate(translation_table), np.uint8)
    in_word = normalized != SPACE
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2]
    values = binary_array(
        source.translate(translation_table, separators),
        lengths_to_offsets(ends - starts),
    )
    return Words(
        values.view(pa.string()), np.searchsorted(starts, offsets), source, starts, ends
    )


def code_points(values: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and the length of each string."""
    data, _ = get_bytes_and_offsets(values)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return points, pc.utf8_length(values).to_numpy()


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each sequence's prefix hash with its next value, returning the updated 64-bit hashes."""
    mixed = (hashes + values) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MULTIPLIER
    return mixed
