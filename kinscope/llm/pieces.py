"""Pre-tokenization: split texts into the pre-tokens within which BPE merges bytes.

``SPLIT_PATTERN`` boundaries depend only on neighbouring characters, so a whole batch is split with
vectorized comparisons of shifted arrays, without creating a Python object per pre-token.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from kinscope.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    python_values,
)
from kinscope.llm.words import SPACE, code_points

# The pattern used to build the default rank file, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_WHITESPACE = regex.compile(r"\s")


def pretokenize(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return each text's matches of ``pattern`` as UTF-8 bytes. Only the default pattern is vectorized."""
    if pattern != SPLIT_PATTERN:
        finditer = regex.compile(pattern).finditer
        return pa.array(
            ([match[0] for match in finditer(text)] for text in python_values(texts)),
            pa.list_(pa.binary()),
        )
    data, offsets = get_bytes_and_offsets(texts)
    codepoints, lengths = code_points(texts)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    starts = char_offsets[_pretoken_starts(codepoints, lengths_to_offsets(lengths))]
    pretokens = binary_array(data, np.append(starts, len(data)))
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), pretokens
    )


def _classify_code_points(codepoints: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Letters and numbers are classified with Arrow because its Unicode tables are as old as tiktoken's.
    ``regex`` adopts newly assigned letters sooner and would split them differently.
    """
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    characters = list(map(chr, unique_codepoints))
    char_array = pa.array(characters, pa.string())
    char_classes = np.full(codepoints.max(initial=0) + 1, _OTHER, np.uint8)
    char_classes[unique_codepoints[python_values(pc.utf8_is_alpha(char_array))]] = (
        _LETTER
    )
    char_classes[unique_codepoints[python_values(pc.utf8_is_numeric(char_array))]] = (
        _NUMBER
    )
    char_classes[list(map(ord, filter(_WHITESPACE.match, characters)))] = _WHITE
    return char_classes.take(codepoints)


def _pretoken_starts(codepoints: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start of each ``SPLIT_PATTERN`` match in concatenated texts delimited by ``text_offsets``."""
    char_classes = _classify_code_points(codepoints)
    is_whitespace = char_classes == _WHITE
    is_text_start = np.zeros(len(codepoints) + 1, bool)
    is_text_start[text_offsets] = True
    is_start = is_text_start.copy()
    # A pre-token is a run of one character class with an optional leading space.
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        codepoints[:-1] != SPACE
    )
    # The last character of a whitespace run starts a new pre-token, unless the run ends the text.
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    apostrophes = np.flatnonzero(is_start[:-1] & (codepoints == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start[:-1])
