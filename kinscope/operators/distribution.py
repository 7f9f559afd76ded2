"""Exact and sampled distributions of pairwise cosine similarity for dense vectors."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.kernels.histograms import cosine_histogram
from kinscope.kernels.reducers import AllMatches, ScoreHistogram
from kinscope.operators.lookup import with_group_aggregates
from kinscope.operators.sweeps import Blocks, Meeting, sweep
from kinscope.operators.tiles import join_buckets
from kinscope.storage.scratch import store

SAMPLE_PAIRS = 1_500_000

_MIN_POOL_ROWS = 8
_QUANTILE_ACCURACY = 100_000


def score_histogram(vectors: DataFrame, bins: int) -> DataFrame:
    """Compute ``n_pairs`` for each cosine ``bin`` from 0 to 1, over all pairs with different ids.

    Distinct vectors are scored in a block sweep, and each task emits only bin counts. Ids need not be
    unique: pairs that share an id are counted in tiles and subtracted.
    """

    def compute_partial_histogram(block_pairs: Iterator[Meeting]) -> Iterator[pa.Table]:
        counts = np.zeros(bins, dtype=np.int64)
        for buffered_index, buffered, streamed_index, streamed in block_pairs:
            counts += cosine_histogram(
                buffered, None if streamed_index == buffered_index else streamed, bins
            )
        yield pa.table({"bin": np.arange(bins), "n_pairs": counts})

    def add_duplicate_pairs(
        counts: DataFrame, distinct: DataFrame, sign: int
    ) -> DataFrame:
        duplicate_counts = distinct.selectExpr(
            f"{bins - 1}L", "copies * (copies - 1) DIV 2"
        )
        return counts.union(duplicate_counts).selectExpr(
            "int(bin) AS bin", f"{sign} * n_pairs AS n_pairs"
        )

    per_id = store(
        vectors.groupBy(F.expr("id AS owner"), "weights").agg(
            F.expr("count(*) AS copies")
        )
    ).frame
    deduplicated = store(per_id.groupBy("weights").agg(F.expr("sum(copies) AS copies")))
    all_counts = sweep(
        Blocks(deduplicated),
        None,
        compute_partial_histogram,
        "bin bigint, n_pairs bigint",
    )
    repeated_ids = with_group_aggregates(
        per_id, "owner", "n_vectors > 1", n_vectors="count(*)"
    ).selectExpr(
        "owner", "to_json(weights) AS id", "weights", "copies", "array(0L) AS buckets"
    )
    same_id_counts = join_buckets(
        repeated_ids, None, ScoreHistogram(bins), within=["owner"]
    )
    empty_bins = vectors.sparkSession.range(bins, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    counts = (
        add_duplicate_pairs(all_counts, deduplicated.frame, 1)
        .union(add_duplicate_pairs(same_id_counts, per_id, -1))
        .union(empty_bins)
    )
    return counts.groupBy("bin").agg(F.expr("sum(n_pairs) AS n_pairs"))


def sample_pair_scores(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``score`` for a uniform sample of pairs with different ids, and the total number of such pairs.

    Rows are hashed into buckets, and pairs within each bucket are scored. Every row is included
    and the cost is linear. A small input uses a single bucket, so all its pairs are scored. Rows
    that share an id and a vector must differ in some other column.
    """
    id_counts = vectors.groupBy("id").agg(F.expr("cast(count(*) AS decimal(19)) AS n"))
    n_rows, n_same_id = (
        int(total or 0)
        for total in id_counts.selectExpr("sum(n)", "sum(n * n)").first()
    )
    n_pairs = (n_rows**2 - n_same_id) // 2
    n_buckets = max(1, min(n_pairs // SAMPLE_PAIRS, math.ceil(n_rows / _MIN_POOL_ROWS)))
    bucketed = vectors.selectExpr(
        "*", f"array(pmod(xxhash64(*), {n_buckets})) AS buckets"
    )
    return join_buckets(bucketed, None, AllMatches(columns=())).select("score"), n_pairs


def estimate_pair_counts(vectors: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return ``n_candidates`` and the ``estimated_pairs`` at or above each threshold, indexed by ``level``."""
    scores, n_pairs = sample_pair_scores(vectors)
    fraction_exprs = ", ".join(
        f"coalesce(avg(int(score >= {threshold}D)), 0)" for threshold in thresholds
    )
    return (
        scores.selectExpr(f"array({fraction_exprs}) AS shares")
        .selectExpr("posexplode(shares) AS (level, share)")
        .selectExpr(
            "level",
            f"{n_pairs}L AS n_candidates",
            f"bigint(rint(share * {n_pairs})) AS estimated_pairs",
        )
    )


def estimate_quantiles(vectors: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the total ``n_pairs`` and the estimated ``score`` quantile for each probability, indexed by ``level``."""
    scores, n_pairs = sample_pair_scores(vectors)
    quantiles = F.percentile_approx(
        "score", list(probabilities), _QUANTILE_ACCURACY
    ).alias("quantiles")
    return (
        scores.agg(quantiles)
        .selectExpr("*", f"explode(sequence(0, {len(probabilities) - 1})) AS level")
        .selectExpr("level", f"{n_pairs}L AS n_pairs", "quantiles[level] AS score")
    )
