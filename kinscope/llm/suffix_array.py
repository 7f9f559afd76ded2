"""Suffix array construction and batched search over one shard of word ids."""

from collections.abc import Iterator

import numpy as np


def suffix_array(word_ids: np.ndarray) -> np.ndarray:
    """Return the start of every suffix of ``word_ids`` (non-negative integers), in lexicographic suffix order.

    Uses prefix doubling (Manber and Myers, 1993): an initial sort orders the suffixes by their first few
    words, and each iteration doubles the prefix length, re-sorting only the suffixes that are still tied.
    """
    size = len(word_ids)
    position_bits = size.bit_length()
    word_bits = (int(word_ids.max(initial=0)) + 1).bit_length()
    prefix_len = max(1, (64 - position_bits) // word_bits)
    padded = np.concatenate(
        [word_ids + 1, np.zeros(prefix_len, word_ids.dtype)]
    ).astype(np.uint64)
    keys = np.arange(size, dtype=np.uint64)
    for offset in range(prefix_len):
        keys |= padded[offset : offset + size] << np.uint64(
            position_bits + (prefix_len - 1 - offset) * word_bits
        )
    keys.sort()
    suffixes = (keys & np.uint64((1 << position_bits) - 1)).astype(np.int64)
    keys >>= np.uint64(position_bits)
    # A suffix's rank is the first index of its tie group, plus one; the empty suffix has rank 0.
    rank = np.zeros(size + 1, np.int64)
    unresolved = np.arange(size)
    while len(unresolved):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes[unresolved]] = (
            np.maximum.accumulate(unresolved * is_group_start[:-1]) + 1
        )
        unresolved = unresolved[~(is_group_start[:-1] & is_group_start[1:])]
        tied = suffixes[unresolved]
        keys = rank[tied] << 32 | rank[np.minimum(tied + prefix_len, size)]
        sort_order = np.argsort(keys, kind="stable")
        suffixes[unresolved], keys = tied[sort_order], keys[sort_order]
        prefix_len *= 2
    return suffixes


def iter_match_ranges(
    word_ids: np.ndarray, suffixes: np.ndarray, query: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Binary-search for the suffixes of ``query`` at ``starts``, extending the match one word at a time.

    For each length from 1 up, yield the length, the starts whose prefix of that length occurs in
    ``word_ids``, and the matching ranges of the suffix array ``suffixes``. Each sequence must end
    with a sentinel id that does not occur in the other.
    """
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(suffixes))
    length = 0
    while len(starts):
        targets = query[starts + length]
        shifted_ids = word_ids[length:]
        low = _lower_bound(shifted_ids, suffixes, low, high, targets)
        high = _lower_bound(shifted_ids, suffixes, low, high, targets + 1)
        starts, low, high = (values[low < high] for values in (starts, low, high))
        length += 1
        yield length, starts, low, high


def _lower_bound(
    word_ids: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_below = word_ids[suffixes[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
    return low
