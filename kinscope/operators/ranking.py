"""Top-N selection, per group or over a whole DataFrame."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinscope.storage.scratch import store


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int = 1,
    *,
    rank_as: str | None = None,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group or, if ``with_ties``, all rows with a dense rank of at most ``n``.

    Spark also applies the rank limit (up to 1000 by default) before the shuffle, so each task
    shuffles only its top rows of a skewed group.
    """
    rank = F.dense_rank() if with_ties else F.row_number()
    rank_column = rank_as or "_rank"
    ranked = df.withColumn(
        rank_column, rank.over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    top_rows = ranked.where(f"{rank_column} <= {n}")
    return top_rows if rank_as else top_rows.drop(rank_column)


def collect_top_n(df: DataFrame, column: str, n: int) -> pa.Table:
    """Collect up to ``n`` rows in descending order of an integer-valued column, breaking ties by hash.

    A sort with a limit would send ``n`` rows from every partition to a single task, so a large input
    is first filtered to at most ``3 * n`` rows using an approximate quantile.
    """
    keyed = df.selectExpr("*", f"{column} + xxhash64(*) / pow(2, 65) AS _key")
    candidates = keyed.limit(3 * n).toArrow()
    if len(candidates) == 3 * n:
        materialized = store(keyed)
        fraction = n / materialized.rows
        (cutoff,) = materialized.frame.approxQuantile(
            "_key", [1 - 2 * fraction], fraction / 2
        )
        candidates = materialized.frame.where(F.col("_key") >= cutoff).toArrow()
    return candidates.sort_by([("_key", "descending")])[:n].drop_columns("_key")
