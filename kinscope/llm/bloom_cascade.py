"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017), in pure Spark SQL.

The first level holds the member keys. The second holds the first level's false positives among the other
keys of the universe, the third holds the second level's false positives among the members, and so on until
none remain. The first level that rejects a key determines whether it is a member. Lookups are exact for
every key in the universe and need no join, and the cascade takes a few bits per member.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinscope.operators.lookup import lookup_join
from kinscope.storage.scratch import MaterializedFrame, scratch_table, store

# The first level filters the whole universe at a 1/256 false positive rate. Later levels only filter the remainder.
FIRST_LEVEL_HASHES = 8
LATER_LEVEL_HASHES = 4


def _bit_positions(key: Column, depth: int, n_hashes: int, n_bits: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(depth), F.lit(i), key), F.lit(n_bits))
        for i in range(n_hashes)
    ]


def _bit_count(n_keys: int, n_hashes: int) -> int:
    """Return the filter size in bits at which ``n_keys`` keys set half the bits, rounded up to 64-bit words."""
    return 64 * math.ceil(n_keys * n_hashes / math.log(2) / 64)


@dataclass(frozen=True)
class Level:
    """A single Bloom filter. Hashes are seeded by depth, so false positives are independent across levels."""

    depth: int
    hashes: int
    words: list[int]

    @classmethod
    def of(cls, keys: MaterializedFrame, depth: int, n_hashes: int) -> "Level":
        n_bits = _bit_count(keys.rows, n_hashes)
        positions = F.explode(
            F.array(*_bit_positions(F.col("key"), depth, n_hashes, n_bits))
        ).alias("bit")
        words_df = (
            keys.frame.select(positions)
            .groupBy(F.expr("bit div 64"))
            .agg(F.expr("bit_or(1L << int(bit % 64))"))
        )
        words = dict(words_df.collect())
        return cls(depth, n_hashes, [words.get(i, 0) for i in range(n_bits // 64)])

    def accepts(self, key: Column) -> Column:
        # Catalyst constant-folds this into a single array; a list literal would create one expression per word.
        words = F.from_json(F.lit(str(self.words)), "array<bigint>")
        positions = _bit_positions(key, self.depth, self.hashes, 64 * len(self.words))
        return reduce(
            and_,
            (F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1 for bit in positions),
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: list[Level]

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is a member. The result is exact only for members and keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bits: int
) -> BloomCascade | None:
    """Build a cascade that distinguishes the ``key`` values of ``members`` from all others in ``universe``.

    The universe is scanned once, and only the keys that pass the first level are shuffled. Each level
    is sized before it is built. Returns None if the total size would exceed ``max_bits``.
    """
    levels: list[Level] = []
    included = store(members.select("key").dropna().distinct(), scratch_table)
    excluded = None
    while included.rows:
        n_hashes = LATER_LEVEL_HASHES if levels else FIRST_LEVEL_HASHES
        if (
            sum(64 * len(level.words) for level in levels)
            + _bit_count(included.rows, n_hashes)
            > max_bits
        ):
            return None
        levels.append(Level.of(included, len(levels), n_hashes))
        is_hit = levels[-1].accepts(F.col("key"))
        if excluded is None:
            false_pos = lookup_join(
                universe.select("key").dropna().where(is_hit).distinct(),
                included,
                "key",
                "anti",
            )
        else:
            false_pos = excluded.frame.where(is_hit)
        included, excluded = store(false_pos, scratch_table), included
    return BloomCascade(levels)
