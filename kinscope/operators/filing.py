"""Assign sparse vectors to buckets so that every similar pair shares at least one bucket.

This uses prefix filtering (Bayardo, Ma and Srikant, WWW 2007). Dimensions are ordered globally by
ascending frequency. The first dimension shared by a matching pair must appear early in both
vectors, because all preceding weight is missing from the other vector and the measure bounds that
unmatched weight. Each vector therefore only needs to be indexed by its leading dimensions.

With a fixed set of dimensions, bucket sizes grow linearly with the collection and candidate pairs
grow quadratically. Oversized buckets are split by applying the same filter to the next shared
dimension, provided a sample shows that this reduces cost. Very long vectors, which would be
replicated to thousands of buckets, are left unindexed and compared with all others in blocks.
Dimension order, splitting and the full-scan fallback affect only performance, never recall.
"""

import warnings
from collections.abc import Callable, Sequence
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.kernels.matrices import ragged_column, squared_norm_fractions
from kinscope.kernels.prefixes import DimensionOrder, Postings, prefix_postings
from kinscope.operators import tiles
from kinscope.operators.lookup import lookup_join
from kinscope.operators.measures import COSINE, Measure
from kinscope.operators.ranking import collect_top_n
from kinscope.storage.scratch import materialize

# Size limits for the two hash lists sent to tasks. Dimensions beyond the first limit are treated as
# equally rare; oversized buckets beyond the second are tiled but not split.
MAX_RANKED_DIMENSIONS = 1 << 20
MAX_SPLITS_PER_PASS = 1 << 20
MAX_SPLIT_PASSES = 3

# A bucket is oversized if it has more than this many candidate pairs per row.
CROWDED_PAIRS_PER_ROW = 25_000
TRIAL_SHARE = 0.02

# Bounds on the data-dependent bucket count above which a vector falls back to a full scan.
MIN_BUCKETS_FOR_FULL_SCAN = 256
MAX_BUCKETS_TO_UNFILE = 16_384

_NO_BUCKETS = np.zeros(0, dtype=np.int64)


def prefix_buckets(
    left: DataFrame,
    right: DataFrame | None,
    threshold: float | str,
    measure: Measure = COSINE,
    within: Sequence[str] = (),
) -> Column:
    """Build the ``buckets`` column for ``join_buckets``, valid for the materialized vectors or any subset."""
    if measure.slack is None:
        warnings.warn(
            "the measure has no slack, so all pairs of vectors are scored", stacklevel=2
        )
        return F.expr("array(0L)")
    return _PrefixIndexBuilder(left, right, threshold, measure, within).buckets()


def most_frequent_dimensions(vectors: DataFrame) -> DataFrame:
    """Return ``hash`` and ``count`` of the most frequent dimensions, to persist as the ``stable_buckets`` order."""
    counts = (
        vectors.selectExpr("explode(dims) AS dim")
        .groupBy(F.expr("xxhash64(dim) AS hash"))
        .count()
    )
    return vectors.sparkSession.createDataFrame(
        collect_top_n(counts, "count", MAX_RANKED_DIMENSIONS)
    )


def stable_buckets(commonest: DataFrame, threshold: float) -> Column:
    """Build a ``buckets`` column that is consistent across indexing runs and needs no counting pass."""
    hashes = (
        commonest.toArrow()
        .sort_by([("count", "descending"), ("hash", "ascending")])["hash"]
        .to_numpy()
    )
    order = _broadcast_dimension_order(
        commonest.sparkSession, hashes, is_complete=False
    )
    return _posting_column(
        order, F.lit(float(threshold)), COSINE, MAX_BUCKETS_TO_UNFILE, _NO_BUCKETS
    )


def drop_redundant_buckets(indexed_vectors: DataFrame) -> DataFrame:
    """Drop singleton ``buckets`` and deduplicate buckets with identical members.

    The input must be materialized and have unique ids. This is worthwhile when buckets are so
    selective that near-duplicates share many of them and other vectors do not.
    """
    postings = indexed_vectors.selectExpr(
        "id", "explode(array_distinct(buckets)) AS bucket"
    )
    fingerprint_sql = (
        "struct(count(*) AS size, bit_xor(xxhash64(1, id)), bit_xor(xxhash64(2, id)))"
    )
    distinct_buckets = (
        postings.groupBy("bucket")
        .agg(F.expr(f"{fingerprint_sql} AS members"))
        .where("members.size > 1")
        .groupBy("members")
        .agg(F.expr("min(bucket) AS bucket"))
    )
    retained_postings = lookup_join(
        postings, distinct_buckets.select("bucket"), "bucket", "semi"
    )
    buckets_by_id = retained_postings.groupBy("id").agg(
        F.expr("collect_list(bucket) AS kept")
    )
    pruned = F.expr("nvl2(buckets, coalesce(kept, array()), NULL)")
    return materialize(
        indexed_vectors.join(buckets_by_id, "id", "left")
        .withColumn("buckets", pruned)
        .drop("kept")
    )


def _max_buckets_per_vector(n_vectors: int, n_entries: int) -> float:
    """Estimate the bucket count at which replicating a vector costs as much as a full scan."""
    effective_rows = max(n_vectors, n_entries / tiles.ENTRIES_PER_ROW)
    break_even = (
        effective_rows / tiles.PAIRS_PER_SHUFFLED_ROW
        + 2 * effective_rows / tiles.MAX_TILE_SIDE
    )
    return min(MAX_BUCKETS_TO_UNFILE, max(MIN_BUCKETS_FOR_FULL_SCAN, break_even))


def _broadcast_dimension_order(
    spark: SparkSession, commonest_first: np.ndarray, is_complete: bool
) -> Broadcast:
    sort_indices = np.argsort(commonest_first)
    order = DimensionOrder(
        commonest_first[sort_indices], len(sort_indices) - sort_indices, is_complete
    )
    return spark.sparkContext.broadcast(tuple(order))


def _posting_column(
    order: Broadcast,
    threshold: Column,
    measure: Measure,
    most: float,
    split: np.ndarray,
    element: Callable[[Postings], pa.Array] = attrgetter("bucket"),
    element_type: str = "bigint",
) -> Column:
    """Build an array column with one ``element`` per posting, or null if a vector exceeds ``most`` postings."""
    slack, overlap = measure.slack, measure.overlap

    def index_batch(
        hashes: pa.Array, weights: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        sq_norms, norm_fractions = squared_norm_fractions(weights, overlap)
        with np.errstate(all="ignore"):
            slack_fractions = np.nan_to_num(
                slack(thresholds.to_numpy(), sq_norms) / sq_norms, nan=-1
            )
        postings = prefix_postings(
            hashes,
            norm_fractions,
            slack_fractions,
            DimensionOrder(*order.value),
            split,
            most,
        )
        lengths = np.bincount(postings.row, minlength=len(hashes))
        return ragged_column(lengths, element(postings), is_null=postings.is_unfiled)

    hashed_dims = F.expr("transform(dims, dim -> xxhash64(dim))")
    return F.arrow_udf(index_batch, f"array<{element_type}>")(
        hashed_dims, "weights", threshold
    )


class _PrefixIndexBuilder:
    """Collect the dimension and bucket statistics needed to build the prefix index for one join."""

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame | None,
        threshold: float | str,
        measure: Measure,
        within: Sequence[str],
    ):
        self._within = list(within)
        if right is None:
            self._vectors = left
            pair_count_sql = "count(*) * (count(*) - 1D) / 2"
        else:
            self._vectors = left.selectExpr("*", "1 AS is_left").unionByName(
                right, allowMissingColumns=True
            )
            pair_count_sql = "double(count(is_left)) * (count(*) - count(is_left))"
        self._sizes = [
            F.expr("count(*) AS n_rows"),
            F.expr(f"{pair_count_sql} AS n_pairs"),
        ]

        hashes, n_rows, n_pairs = self._count_dimensions()
        self._may_be_crowded = (n_pairs > CROWDED_PAIRS_PER_ROW * n_rows).any()
        self._column = partial(
            _posting_column,
            _broadcast_dimension_order(
                left.sparkSession, hashes, len(hashes) < MAX_RANKED_DIMENSIONS
            ),
            F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold)),
            measure,
            _max_buckets_per_vector(
                n_vectors=n_rows.max(initial=0), n_entries=n_rows.sum()
            ),
        )

    def buckets(self) -> Column:
        split = evaluated = _NO_BUCKETS
        for _ in range(MAX_SPLIT_PASSES if self._may_be_crowded else 0):
            oversized = self._crowded_buckets(split)
            oversized = oversized.filter(~np.isin(oversized["bucket"], evaluated))
            new_splits = (
                self._worth_splitting(split, oversized)
                if len(oversized)
                else _NO_BUCKETS
            )
            if not len(new_splits):
                break
            split = np.append(split, new_splits)
            evaluated = np.append(evaluated, oversized["bucket"])
        return self._column(split)

    def _count_dimensions(self) -> list[np.ndarray]:
        """Return hashes, row counts and pair counts of shared dimensions, by descending pair count.

        A null sentinel dimension holds the totals for all vectors.
        """
        shared_dims = (
            self._vectors.selectExpr("*", "explode(array_append(dims, NULL)) AS dim")
            .groupBy(F.expr("xxhash64(dim) AS hash"))
            .agg(*self._sizes)
            .where("n_pairs > 0")
        )
        return [
            column.to_numpy()
            for column in collect_top_n(
                shared_dims, "n_pairs", MAX_RANKED_DIMENSIONS
            ).columns
        ]

    def _crowded_buckets(self, split: np.ndarray) -> pa.Table:
        """Return each oversized ``bucket`` with its ``n_pairs`` in the sample."""
        postings = self._sample().withColumn(
            "bucket", F.explode_outer(self._column(split))
        )
        oversized = self._totals(postings, ["bucket"]).where(
            f"n_pairs > {TRIAL_SHARE * CROWDED_PAIRS_PER_ROW}D * n_rows"
        )
        return collect_top_n(oversized, "n_pairs", MAX_SPLITS_PER_PASS)

    def _worth_splitting(self, split: np.ndarray, oversized: pa.Table) -> np.ndarray:
        """Return the oversized buckets that cost less when split. Buckets of near-duplicates do not benefit."""
        sub_buckets = self._column(
            np.append(split, oversized["bucket"]),
            lambda postings: pa.StructArray.from_arrays(
                [postings.parent, postings.bucket], ["bucket", "part"]
            ),
            "struct<bucket: bigint, part: bigint>",
        )
        after = self._totals(
            self._sample().select("*", F.inline_outer(sub_buckets)), ["bucket", "part"]
        )
        before = self._vectors.sparkSession.createDataFrame(oversized).selectExpr(
            "bucket", "n_pairs AS n_pairs_before"
        )
        cost_sql = f"n_pairs + {TRIAL_SHARE * tiles.PAIRS_PER_SHUFFLED_ROW}D * n_rows"
        buckets_to_split = after.join(before, "bucket").where(
            f"{cost_sql} < n_pairs_before"
        )
        return buckets_to_split.select("bucket").toArrow()["bucket"].to_numpy()

    def _sample(self) -> DataFrame:
        """Sample vectors for evaluating splits. Sampling scales each bucket's pairs per row by ``TRIAL_SHARE``."""
        return self._vectors.sample(TRIAL_SHARE, seed=0)

    def _totals(self, postings: DataFrame, join_keys: list[str]) -> DataFrame:
        """Return ``n_rows`` and ``n_pairs`` per ``bucket``, pairing rows on ``within`` and ``join_keys``."""
        sizes = postings.groupBy(*self._within, *join_keys).agg(*self._sizes)
        totals = sizes.groupBy("bucket").agg(
            F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_pairs) AS n_pairs")
        )
        return totals.where("bucket IS NOT NULL")
