"""Word shingling, circulant MinHash signatures, and exact Jaccard matching within a bounded tile."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from kinscope.kernels.graphs import spanning_forest
from kinscope.kernels.matrices import concat_ranges
from kinscope.llm.batches import lengths_to_offsets, python_values
from kinscope.llm.words import WHITESPACE, extend_hash, split_words

DOMAIN_BITS = 20
ROWS_PER_BAND = 4
# False negative rate: the probability that a pair exactly at the threshold collides in no LSH band.
MISS_PROBABILITY = 1e-7

_SHINGLES_PER_BATCH = 1024
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class Shingles:
    """The ``width``-word shingles of a batch of texts. A shorter text is one shingle, padded with word id 0.

    Text ``i`` has the shingles from ``bounds[i]`` up to ``bounds[i + 1]``, and shingle ``j``
    starts at ``words[starts[j]]``. Word id ``n`` maps to ``vocabulary[n - 1]``.
    """

    width: int
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        tokens = split_words(texts, WHITESPACE)
        word_ids, vocabulary = tokens.numbered()
        offsets = lengths_to_offsets(np.maximum(tokens.counts, width))
        words = np.zeros(offsets[-1], np.int32)
        words[concat_ranges(offsets[:-1], tokens.counts)] = word_ids + 1
        counts = np.where(tokens.counts, np.maximum(tokens.counts - width + 1, 1), 0)
        return cls(
            width,
            vocabulary,
            words,
            concat_ranges(offsets[:-1], counts),
            lengths_to_offsets(counts),
        )

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes that are stable across batches."""
        word_bytes = python_values(self.vocabulary.view(pa.binary()))
        word_hashes = np.array(
            [0, *map(xxhash.xxh3_64_intdigest, word_bytes)], np.uint64
        )[self.words]
        hashes = np.uint64(0)
        for column in sliding_window_view(word_hashes, self.width).T:
            hashes = extend_hash(hashes, column)
        return self._sets(hashes[self.starts])

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as collision-free ids, comparable only within this batch."""
        shingles = np.ascontiguousarray(
            sliding_window_view(self.words, self.width)[self.starts]
        )
        packed = pa.Array.from_buffers(
            pa.binary(4 * self.width),
            len(shingles),
            [None, pa.py_buffer(shingles.ravel())],
        )
        return self._sets(packed.dictionary_encode().indices.to_numpy())

    def _sets(self, values: np.ndarray) -> list[np.ndarray]:
        values = values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return np.split(
            values[is_first[:-1]], lengths_to_offsets(is_first)[self.bounds[1:-1]]
        )


class CirculantMinHash:
    """C-MinHash (Li and Li, 2021), which derives all signature coordinates from two permutations.

    The first permutation scatters a set over the domain. Coordinate k is the minimum of the permuted
    set under the second permutation, circularly shifted by k positions. The values of one element
    under all shifts therefore form a contiguous slice of the second permutation.
    """

    def __init__(self, threshold: float, seed: int = 0):
        band_miss_probability = max(1 - threshold**ROWS_PER_BAND, MISS_PROBABILITY)
        self.bands = math.ceil(math.log(MISS_PROBABILITY, band_miss_probability))
        self.length = self.bands * ROWS_PER_BAND
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(1 << DOMAIN_BITS).astype(np.uint32)
        permutation = rng.permutation(1 << DOMAIN_BITS).astype(np.uint32)
        self.circle = np.resize(permutation, len(permutation) + self.length - 1)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per set of 64-bit hashes."""
        shifted = sliding_window_view(self.circle, self.length)
        signatures = np.full((len(sets), self.length), 1 << DOMAIN_BITS, np.uint32)
        for signature, hashes in zip(signatures, sets):
            positions = self.scatter[hashes >> np.uint64(64 - DOMAIN_BITS)]
            for start in range(0, len(positions), _SHINGLES_PER_BATCH):
                np.minimum(
                    signature,
                    shifted[positions[start : start + _SHINGLES_PER_BATCH]].min(axis=0),
                    out=signature,
                )
        return signatures

    def minimizers(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the element minimizing each coordinate, one row per sorted set. Ties go to the smallest.

        The minima of large sets are all near 0 and collide by chance. Minimizers match only on shared elements.
        """
        inverse_scatter, value_to_position = self._inverses
        positions = value_to_position.take(
            self.signatures(sets), mode="wrap"
        ) - np.arange(self.length)
        elements = inverse_scatter.take(positions, mode="wrap").astype(
            np.uint64
        ) << np.uint64(64 - DOMAIN_BITS)
        for leading_bits, hashes in zip(elements, sets):
            if len(hashes):
                leading_bits[:] = hashes[np.searchsorted(hashes, leading_bits)]
        return elements

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket keys per sorted set, hashing each band's index and minimizers."""
        bands = self.minimizers(sets).reshape(len(sets), self.bands, ROWS_PER_BAND)
        keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in range(ROWS_PER_BAND):
            keys = extend_hash(keys, bands[:, :, row])
        return keys.view(np.int64)

    @cached_property
    def _inverses(self) -> np.ndarray:
        size = len(self.scatter)
        inverses = np.empty((2, size), np.int32)
        inverses[0, self.scatter] = inverses[1, self.circle[:size]] = np.arange(
            size, dtype=np.int32
        )
        return inverses


def find_component_roots(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the lowest index in each set's connected component, linking at Jaccard similarity >= ``threshold``."""
    roots = np.arange(len(sets))
    sizes = np.array([len(elements) for elements in sets])
    set_ids = np.repeat(roots, sizes)
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    shared_counts = np.bincount(set_ids[is_shared], minlength=len(sets))
    is_candidate = (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    ) & (sizes > 0)
    if is_candidate.sum() < 2:
        return roots
    is_shared &= is_candidate[set_ids]
    overlap = _intersection_counts(
        lengths_to_offsets(is_candidate)[set_ids[is_shared]],
        lengths_to_offsets(frequencies > 1)[element_ids[is_shared]],
    )
    union = sizes[is_candidate, None] + sizes[is_candidate] - overlap
    src, dst = np.nonzero(
        np.triu(overlap * threshold.denominator >= union * threshold.numerator, 1)
    )
    roots[is_candidate] = roots[is_candidate][
        spanning_forest(src, dst, len(overlap))[1]
    ]
    return roots


def _intersection_counts(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Multiply a sparse binary matrix by its transpose, in column chunks of bounded size."""
    height = rows.max() + 1
    width = min(columns.max() + 1, _MATRIX_CELLS // height)
    chunk_ids, offsets = np.divmod(columns, width)
    overlap = np.zeros((height, height), np.int64)
    for chunk_id in range(chunk_ids.max() + 1):
        dense = np.zeros((height, width), np.float32)
        dense[rows[chunk_ids == chunk_id], offsets[chunk_ids == chunk_id]] = 1
        overlap += (dense @ dense.T).astype(np.int64)
    return overlap
