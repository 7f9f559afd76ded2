"""Tiled shuffle used by all similarity joins to compare vectors that share a bucket.

The caller assigns each vector the ``buckets`` that may contain its matches. Spark groups the vectors
by bucket and splits large buckets into tiles of bounded size, so a skewed bucket with a third of all
rows becomes many balanced tasks. Each tile is scored as a matrix product and reduced in the same task.
A pair that shares several buckets is counted only in the lowest, so results need no ``distinct``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kinscope.kernels.reducers import Reducer
from kinscope.kernels.scoring import BOTH, LEFT, NO_MATCH, RIGHT, Scoring, Tiles
from kinscope.operators.lookup import lookup_join
from kinscope.operators.measures import COSINE, Measure
from kinscope.operators.partitioning import GroupFunction, map_groups, choose_task_count
from kinscope.storage.scratch import MaterializedFrame, observe_metrics, store

# Bounds on the number of rows per tile side. Long vectors count as several rows.
MIN_TILE_SIDE = 1024
MAX_TILE_SIDE = 8192
ENTRIES_PER_ROW = 128

# Shuffling one row costs about as much as scoring this many pairs.
PAIRS_PER_SHUFFLED_ROW = 4000
_PAIRS_PER_TASK = 100_000_000
_TILES_PER_CORE = 8

# A row with null buckets is unbucketed. Pairs involving such a row are compared in one of three reserved buckets.
_BOTH_UNFILED, _LEFT_UNFILED, _RIGHT_UNFILED = range(2**63 - 3, 2**63)
FIRST_RESERVED_BUCKET = _BOTH_UNFILED
# Optional input column, false for bucketed rows that are known not to match any unbucketed row.
NEEDS_UNBUCKETED_JOIN = "_meets_unfiled"


@dataclass(frozen=True)
class Tiling:
    """Tile assignments: each row in ``rows`` has a ``bucket``, a ``tile`` number in that bucket and a join ``side``."""

    rows: DataFrame
    tasks: int
    symmetric: bool = True
    within: Sequence[str] = ()


def join_buckets(
    left: DataFrame,
    right: DataFrame | None,
    reducer: Reducer,
    *,
    threshold: float | str = NO_MATCH,
    measure: Measure = COSINE,
    within: Sequence[str] = (),
    share_one_bucket: bool = False,
) -> DataFrame:
    """Score the pairs of different ids that share a bucket and return the output of ``reducer``.

    Rows must be distinct and have ``id``, ``buckets`` (array of bigint), ``weights`` and, if sparse,
    ``dims``. A row with null ``buckets`` is compared with every row. ``left`` is joined with ``right``,
    or with itself if ``right`` is None. Inputs are read twice, so they should be materialized.
    An input already stored by ``bucket`` can be passed as is, including that column. It must have one
    row per vector and bucket that the other input can match, or a single row if ``buckets`` is null.

    ``threshold`` is a number or the name of a column in ``left``. The non-null ``within`` columns act
    as additional join keys and come first in row-level results. Set ``share_one_bucket`` only if no
    pair shares more than one bucket; it skips the check for duplicate pairs.
    """
    return score_tiles(
        build_tiles(left, right, within, share_one_bucket), reducer, threshold, measure
    )


def join_single_bucket(
    vectors: MaterializedFrame, reducer: Reducer, threshold: float = NO_MATCH
) -> DataFrame:
    """Like ``join_buckets``, for one small bucket of dense vectors. Skips the counting pass as the size is known."""
    load = max(1, vectors.rows, vectors.bytes / (8 * ENTRIES_PER_ROW))
    n_tasks, tile_side = _plan_tile_layout(
        vectors.frame.sparkSession, load**2 / 2, load
    )
    load_exprs = (f"{load}D AS {side}_load" for side in ("left", "right"))
    postings = vectors.frame.selectExpr(
        "*",
        "0L AS bucket",
        f"{BOTH} AS side",
        "cast(array() AS array<bigint>) AS earlier_buckets",
        *load_exprs,
    )
    return score_tiles(
        Tiling(_assign_postings_to_tiles(postings, tile_side), n_tasks),
        reducer,
        threshold,
    )


def map_tiles(
    tiling: Tiling, func: GroupFunction, schema: StructType | str
) -> DataFrame:
    """Repartition by tile and call ``func(rows, tile_ids)`` on batches of complete tiles.

    A bucket's tiles go to consecutive partitions, since hash partitioning would skew the load across tasks.
    """
    bucket_key = ["bucket", *tiling.within]
    partition_id = f"int(pmod(hash({', '.join(bucket_key)}) + tile, {tiling.tasks}))"
    partitioned = tiling.rows.repartitionById(tiling.tasks, F.expr(partition_id))
    return map_groups(partitioned, [*bucket_key, "tile"], func, schema)


def score_tiles(
    tiling: Tiling, reducer: Reducer, threshold: float | str, measure: Measure = COSINE
) -> DataFrame:
    """Repartition by tile, score each tile and return the output of ``reducer``."""
    passthrough = reducer.carried
    if passthrough:
        passthrough = {column: ("a", column) for column in tiling.within} | passthrough
    input_types = {field.name: field.dataType for field in tiling.rows.schema}
    value_schema = StructType.fromDDL(reducer.values)
    passthrough_fields = [
        StructField(name, input_types[column])
        for name, (_, column) in passthrough.items()
    ]
    scoring = Scoring(measure.score, measure.overlap, measure is COSINE)
    symmetric = tiling.symmetric

    def reduce_tiles(rows: pa.Table, tile_ids: np.ndarray) -> Iterator[pa.Table]:
        for result in reducer.reduce(
            Tiles(rows, tile_ids, scoring, threshold, symmetric)
        ):
            columns = {
                name: rows[column].take(result[side])
                for name, (side, column) in passthrough.items()
            }
            yield pa.table(
                columns | {name: result[name] for name in value_schema.names}
            )

    return map_tiles(
        tiling, reduce_tiles, StructType(passthrough_fields + value_schema.fields)
    )


def _build_postings(rows: DataFrame, side: int, most_earlier: int | None) -> DataFrame:
    """Explode to one row per vector and bucket, with its join ``side`` and its lower buckets as ``earlier_buckets``."""
    payload = [
        column
        for column in rows.columns
        if column not in ("bucket", "buckets", NEEDS_UNBUCKETED_JOIN)
    ]
    own_unbucketed, other_unbucketed = {
        LEFT: (_LEFT_UNFILED, _RIGHT_UNFILED),
        RIGHT: (_RIGHT_UNFILED, _LEFT_UNFILED),
        BOTH: (_LEFT_UNFILED, _LEFT_UNFILED),
    }[side]
    reserved_buckets = f"array({other_unbucketed})"
    if NEEDS_UNBUCKETED_JOIN in rows.columns:
        reserved_buckets = f"if({NEEDS_UNBUCKETED_JOIN}, {reserved_buckets}, array())"
    buckets = f"coalesce(buckets || {reserved_buckets}, array({_BOTH_UNFILED}, {own_unbucketed}))"
    side_expr = (
        f"if(bucket = {_LEFT_UNFILED}, nvl2(buckets, {RIGHT}, {LEFT}), {BOTH})"
        if side == BOTH
        else side
    )
    n_earlier = (
        "position" if most_earlier is None else f"least(position, {most_earlier})"
    )
    # The outer explode prevents Spark from inferring a filter that would recompute the buckets.
    postings = (
        rows.withColumnRenamed("bucket", "_stored")
        .withColumn("buckets", F.expr("sort_array(array_distinct(buckets))"))
        .selectExpr("*", f"posexplode_outer({buckets}) AS (position, bucket)")
    )
    if "bucket" in rows.columns:
        # Only the replica in a vector's lowest bucket is sent to the reserved buckets.
        postings = postings.where(
            f"buckets IS NULL OR _stored = if(bucket < {_BOTH_UNFILED}, bucket, get(buckets, 0))"
        )
    return postings.selectExpr(
        *payload,
        "bucket",
        f"{side_expr} AS side",
        f"if(bucket < {_BOTH_UNFILED}, slice(buckets, 1, {n_earlier}), array()) AS earlier_buckets",
    )


def build_tiles(
    left: DataFrame,
    right: DataFrame | None = None,
    within: Sequence[str] = (),
    share_one_bucket: bool = False,
    most_earlier: int | None = None,
) -> Tiling:
    """Count the postings per bucket and split them into tiles and tasks accordingly.

    ``most_earlier`` caps the length of a posting's ``earlier_buckets``, so a pair may be counted in several buckets.
    """
    most_earlier = 0 if share_one_bucket else most_earlier
    postings = _build_postings(left, BOTH if right is None else LEFT, most_earlier)
    if right is not None:
        postings = postings.unionByName(
            _build_postings(right, RIGHT, most_earlier), allowMissingColumns=True
        )
    bucket_key = ["bucket", *within]
    load_expr = (
        f"sum(greatest(1, size(weights) / {ENTRIES_PER_ROW}))"
        if "weights" in left.columns
        else "sum(1D)"
    )
    bucket_loads, observation = observe_metrics(
        postings.groupBy(*bucket_key).agg(
            F.expr(f"{load_expr} FILTER (WHERE side != {RIGHT}) AS left_load"),
            F.expr(f"{load_expr} FILTER (WHERE side != {LEFT}) AS right_load"),
            F.expr(f"min(side) != {BOTH} AS has_sides"),
        ),
        pairs="coalesce(sum(left_load * right_load / if(has_sides, 1, 2)), 0)",
        rows="coalesce(sum((left_load + right_load) / if(has_sides, 1, 2)), 0)",
    )
    # Buckets filtered out here get a single tile, or none if they have rows on only one side.
    load_lookup = store(
        bucket_loads.where(
            f"left_load * right_load > if(has_sides, 0, {MIN_TILE_SIDE**2})"
        ).drop("has_sides")
    )
    n_tasks, tile_side = _plan_tile_layout(
        left.sparkSession, *itemgetter("pairs", "rows")(observation.get)
    )
    if load_lookup.rows:
        with_loads = lookup_join(postings, load_lookup, bucket_key, "left").where(
            f"side = {BOTH} OR left_load IS NOT NULL"
        )
        tiled = _assign_postings_to_tiles(with_loads, tile_side)
    else:
        tiled = postings.where(f"side = {BOTH}").selectExpr("*", "0L AS tile")
    return Tiling(tiled, n_tasks, right is None, within)


def _plan_tile_layout(
    spark: SparkSession, pairs: float, rows: float
) -> tuple[int, int]:
    """Choose the task count and tile side. Larger tiles reduce replication, but every core should get several."""
    n_tasks = choose_task_count(
        spark, (pairs + PAIRS_PER_SHUFFLED_ROW * rows) / _PAIRS_PER_TASK
    )
    balanced_side = math.isqrt(
        int(pairs / (_TILES_PER_CORE * choose_task_count(spark)))
    )
    return n_tasks, min(MAX_TILE_SIDE, max(MIN_TILE_SIDE, balanced_side))


def _assign_postings_to_tiles(postings: DataFrame, tile_side: int) -> DataFrame:
    """Hash each bucket's rows into blocks based on its load, and replicate a row for each block it is compared with."""
    payload = [
        column
        for column in postings.columns
        if column not in ("side", "left_load", "right_load")
    ]
    n_own_blocks, n_other_blocks = (
        f"coalesce(ceil(if(side = {side}, right_load, left_load) / {tile_side}), 1)"
        for side in (RIGHT, LEFT)
    )
    block_expr = f"if({n_own_blocks} > 1, pmod(xxhash64({', '.join(payload)}), {n_own_blocks}), 0)"
    side_expr = f"CASE WHEN side != {BOTH} OR own = other THEN side WHEN own < other THEN {LEFT} ELSE {RIGHT} END"
    tile_expr = f"""CASE side
        WHEN {LEFT} THEN own * {n_other_blocks} + other
        WHEN {RIGHT} THEN other * {n_own_blocks} + own
        ELSE greatest(own, other) * (greatest(own, other) + 1) DIV 2 + least(own, other) END"""
    return (
        postings.selectExpr("*", f"{block_expr} AS own")
        .selectExpr("*", f"explode(sequence(0, {n_other_blocks} - 1)) AS other")
        .selectExpr(*payload, f"{side_expr} AS side", f"{tile_expr} AS tile")
    )
