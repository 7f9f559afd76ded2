"""Byte-level BPE encoding and decoding with a published rank file.

Text is pre-tokenized into pieces with a regex. Within each piece, the adjacent token pair whose
concatenated bytes have the lowest rank is merged, leftmost first, until no mergeable pair remains.
A segment tree over the piece's byte positions keeps the next pair at its root. Each merge updates
three leaves, so encoding a piece of n bytes takes O(n log n) time in the worst case.
"""

import base64
import os
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.values import quoted
from kinscope.kernels.matrices import concat_ranges
from kinscope.llm.batches import (
    make_arrow_udf,
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    clean_text,
)
from kinscope.llm.pieces import SPLIT_PATTERN, pretokenize

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Segment trees with more leaves than this are too rare to benefit from vectorized merging.
MAX_SHARED_WIDTH = 256

_LEAVES_PER_BATCH = 1 << 16
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class Vocabulary:
    """A BPE vocabulary mapping byte strings to ranks, which serve as token ids. Must cover all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._pattern = pattern
        # Sentinel id for "no token". It sorts after the rank of every real pair.
        self._none = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._none + 1)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pair_keys = pd.Index(list(pair_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), self._none])

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file. Defaults to ``DEFAULT_RANK_FILE`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
        ) as rank_file:
            entries = filter(None, map(bytes.split, rank_file))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pieces are deduplicated so that each is encoded only once."""
        pieces = pretokenize(texts, self._pattern)
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes. Null lists are treated as empty; null or unknown ids become U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._none), flat_ids, self._none
        )
        data, offsets = get_bytes_and_offsets(
            self._tokens.fill_null(_REPLACEMENT_BYTES).take(lookup_ids)
        )
        return binary_array(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each token's id is stored at its first byte position; its other positions hold the sentinel.
        ids = self._byte_ids[data]
        exact_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[np.repeat(exact_ids >= 0, lengths)] = self._none
        ids[starts[exact_ids >= 0]] = exact_ids[exact_ids >= 0]
        # Pad each tree with a leaf at both ends so that every token has two neighbours.
        widths = np.where(
            exact_ids >= 0, 0, 1 << np.ceil(np.log2(lengths + 2)).astype(int)
        )
        for width in np.unique(
            widths[(widths > 0) & (widths <= MAX_SHARED_WIDTH)]
        ).tolist():
            bucket = np.flatnonzero(widths == width)
            for batch in np.array_split(
                bucket, 1 + len(bucket) * width // _LEAVES_PER_BATCH
            ):
                positions = concat_ranges(starts[batch], lengths[batch])
                leaves = concat_ranges(
                    np.arange(len(batch)) * width + 1, lengths[batch]
                )
                padded_ids = np.full(len(batch) * width, self._none)
                padded_ids[leaves] = ids[positions]
                ids[positions] = self._merge_side_by_side(padded_ids, width)[leaves]
        if len(long_pieces := np.flatnonzero(widths > MAX_SHARED_WIDTH)):
            pair_ranks = dict(zip(self._pair_keys.tolist(), self._pair_ranks.tolist()))
            for piece in long_pieces:
                span = slice(offsets[piece], offsets[piece + 1])
                ids[span] = self._merge_alone(
                    ids[span].tolist(), int(widths[piece]), pair_ranks
                )
        valid = ids != self._none
        return pa.ListArray.from_arrays(
            lengths_to_offsets(valid)[offsets].astype(np.int32),
            ids[valid].astype(np.int32),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pair_keys.get_indexer(left << 32 | right)]

    def _merge_side_by_side(self, ids: np.ndarray, width: int) -> np.ndarray:
        """Apply vectorized BPE merges to pieces padded to ``width`` leaves, one merge per piece per iteration.

        Each node stores ``rank << 32 | position``, so the minimum is the leftmost pair with the lowest rank.
        ``levels[0]`` holds the leaves of all trees and ``levels[-1]`` holds their roots.
        """
        positions = np.arange(len(ids))
        prev_pos, next_pos = positions - 1, positions + 1
        levels = [self._rank(ids, np.roll(ids, -1)) << 32 | positions]
        for _ in range(width.bit_length() - 1):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        while len(best_pairs := levels[-1][levels[-1] < self._none << 32]):
            left = best_pairs & 0xFFFFFFFF
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            ids[left], ids[right] = best_pairs >> 32, self._none
            next_pos[left], prev_pos[after] = after, left
            ranks = self._rank(
                ids[np.concatenate([before, left])], ids[np.concatenate([left, after])]
            )
            nodes = np.concatenate([before, left, right])
            values = np.concatenate([ranks, ids[right]]) << 32 | nodes
            for level in levels[:-1]:
                level[nodes] = values
                values = np.minimum(values, level[nodes ^ 1])
                nodes >>= 1
            levels[-1][nodes] = values
        return ids

    def _merge_alone(
        self, piece: list[int], width: int, pair_ranks: dict[int, int]
    ) -> list[int]:
        """Apply BPE merges to one long piece in pure Python, since NumPy call overhead would dominate."""
        sentinel = self._none
        ids = [sentinel, *piece] + [sentinel] * (width - len(piece))
        prev_pos = list(range(-1, width))
        next_pos = list(range(1, width + 1))

        def get_leaf_value(position: int) -> int:
            return (
                pair_ranks.get(ids[position] << 32 | ids[next_pos[position]], sentinel)
                << 32
                | position
            )

        tree = [0] * width + [get_leaf_value(position) for position in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] >> 32 < sentinel:
            left = tree[1] & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> 32, sentinel
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (prev_pos[left], left, right):
                node = width + position
                value = get_leaf_value(position)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return ids[1 : len(piece) + 1]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize the full text into a ``token_ids`` column, without special tokens. Requires no shuffle.

    Null or empty text yields an empty list. All rows are preserved, including duplicates, and an existing
    ``token_ids`` column is overwritten. With ``verify``, a round-trip check fails the job if the ids
    do not decode to the original text, for example when the split pattern skips characters.
    """

    def token_ids(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        if verify and not vocabulary.decode(ids).equals(texts.cast(pa.binary())):
            raise ValueError("some token ids do not decode to their text")
        return ids

    encode_udf = make_arrow_udf(docs.sparkSession, token_ids, pa.list_(pa.int32()))
    return docs.withColumn("token_ids", encode_udf(clean_text(text_column)))


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column; cast it to ``string`` to get the text.

    Null lists decode to empty bytes, and null or unknown ids to U+FFFD. All rows are preserved, and an
    existing ``decoded`` column is overwritten.
    """
    decode_udf = make_arrow_udf(df.sparkSession, vocabulary.decode, pa.binary())
    return df.withColumn("decoded", decode_udf(F.col(quoted(ids_column))))
