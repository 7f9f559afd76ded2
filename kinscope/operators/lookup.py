"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from kinscope.functions.values import quoted, row_size_sql
from kinscope.storage.scratch import MaterializedFrame, scratch_table, store

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 500_000

_ROWS = "_lookup_rows"
_SALTS = "_lookup_salts"
_SALT = "_lookup_salt"
_WORD, _BITS = "_lookup_word", "_lookup_bits"


def fits_broadcast(table: MaterializedFrame) -> bool:
    return table.rows <= BROADCAST_MAX_ROWS and table.bytes <= BROADCAST_MAX_BYTES


def derive_lookup_table(
    source: MaterializedFrame, subset: DataFrame
) -> DataFrame | MaterializedFrame:
    """Return ``subset`` as a lookup table, reusing the size statistics of ``source`` if it is broadcastable."""
    return replace(source, frame=subset) if fits_broadcast(source) else subset


def select_broadcastable_subset(
    table: MaterializedFrame, column: str
) -> MaterializedFrame:
    """Select the top rows by an integer column that fit the broadcast limits, using a power-of-two cutoff."""
    bin_sql = f"floor(log2(greatest({column}, 1)))"
    sizes = table.frame.groupBy(F.expr(bin_sql)).agg(
        F.count("*"), F.expr(f"sum({row_size_sql(table.frame.schema)})")
    )
    subset = MaterializedFrame(table.frame.limit(0), 0, 0, {})
    for cutoff, rows, size in sorted(sizes.collect(), reverse=True):
        candidate = MaterializedFrame(
            table.frame.where(f"{bin_sql} >= {cutoff}"),
            subset.rows + rows,
            subset.bytes + size,
            {},
        )
        if not fits_broadcast(candidate):
            break
        subset = candidate
    return subset


def lookup_join(
    rows: DataFrame,
    table: DataFrame | MaterializedFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key; ``how`` is inner, left, semi or anti.

    The table is materialized once to determine its size. Small tables are broadcast. Large tables
    use a shuffle join, with hot keys salted across as many tasks as needed.
    """
    keys = [on] if isinstance(on, str) else list(on)
    materialized = table if isinstance(table, MaterializedFrame) else store(table)
    if fits_broadcast(materialized):
        return rows.join(F.broadcast(materialized.frame), keys, how)
    return _salted_join(
        rows,
        materialized.frame,
        keys,
        how,
        rows.groupBy(*keys).agg(F.count("*").alias(_ROWS)),
    )


def prefilter_by_bitmap(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep ``rows`` whose ``key`` may be in ``table``, using a broadcastable bitmap. False positives are possible."""
    word_index = F.expr(
        f"pmod(shiftright(xxhash64({key}), 6), {max(1, BROADCAST_MAX_ROWS)})"
    )
    mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = table.groupBy(word_index.alias(_WORD)).agg(
        F.expr(f"bit_or({mask}) AS {_BITS}")
    )
    return (
        lookup_join(rows.withColumn(_WORD, word_index), bitmap, _WORD)
        .where(f"({_BITS} & {mask}) != 0")
        .drop(_WORD, _BITS)
    )


def with_group_aggregates(
    rows: DataFrame, key: str, having: str = "true", **agg_exprs: str
) -> DataFrame:
    """Add per-``key`` SQL aggregates to each row and keep the groups that satisfy ``having``.

    Uses partial aggregation and a join, because a window would move each group into a single task.
    ``rows`` is scanned twice, and rows with a null key are dropped.
    """
    aggregates = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {_ROWS: "count(*)", **agg_exprs}.items()
    ]
    groups = store(rows.groupBy(key).agg(*aggregates).where(having), scratch_table)
    if fits_broadcast(groups):
        return rows.join(F.broadcast(groups.frame.drop(_ROWS)), key)
    return _salted_join(
        rows, groups.frame.drop(_ROWS), [key], "inner", groups.frame.select(key, _ROWS)
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, counts: DataFrame
) -> DataFrame:
    skewed_keys = store(
        counts.where(f"{_ROWS} > {ROWS_PER_SALT}"), total=f"sum({_ROWS})"
    )
    if not skewed_keys.rows:
        return rows.join(table, keys, how)
    # At most n keys can each hold over 1/n of the rows, so raising the cutoff keeps the hot keys broadcastable.
    max_keys = max(
        1,
        min(
            BROADCAST_MAX_ROWS,
            int(skewed_keys.rows * BROADCAST_MAX_BYTES / skewed_keys.bytes),
        ),
    )
    rows_per_salt = (
        ROWS_PER_SALT
        if fits_broadcast(skewed_keys)
        else math.ceil(skewed_keys.metrics["total"] / max_keys)
    )
    hot_keys = skewed_keys.frame.where(f"{_ROWS} > {rows_per_salt}").select(
        *keys, F.expr(f"int(ceil({_ROWS} / {rows_per_salt})) AS {_SALTS}")
    )
    # Derive the salt from row content so that partitioning is deterministic across task retries.
    scalar_columns = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salt = F.pmod(F.hash(*scalar_columns), F.expr(f"coalesce({_SALTS}, 1)"))
    all_salts = F.expr(f"explode(sequence(0, coalesce({_SALTS}, 1) - 1))")
    salted_rows, replicated_table = (
        side.join(F.broadcast(hot_keys), keys, "left")
        .withColumn(_SALT, salt_expr)
        .drop(_SALTS)
        for side, salt_expr in ((rows, salt), (table, all_salts))
    )
    return salted_rows.join(replicated_table, [*keys, _SALT], how).drop(_SALT)
