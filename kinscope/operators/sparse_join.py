"""Exact similarity join for sparse vectors: assign them to buckets, then score pairs within each bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.kernels.reducers import AllMatches, Reducer
from kinscope.operators.filing import prefix_buckets
from kinscope.operators.measures import COSINE, ColumnMeasure, Measure
from kinscope.operators.screening import (
    should_prefilter,
    prefilter_candidates,
    materialize_bucketed_vectors,
)
from kinscope.operators.tiles import join_buckets
from kinscope.storage.scratch import materialize


def sparse_join(
    left: DataFrame,
    right: DataFrame | None,
    reducer: Reducer,
    threshold: float | str,
    *,
    measure: Measure = COSINE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply ``reducer`` to all pairs of packed vectors that meet the threshold.

    See ``join_buckets`` for the arguments. A threshold column must be constant in each ``within`` group.
    """
    buckets = prefix_buckets(left, right, threshold, measure, within)
    # Materialize the inputs: the join reads them twice, and bucket assignment is the most expensive part of a read.
    bucketed = materialize_bucketed_vectors(left.withColumn("buckets", buckets))
    left = bucketed.frame
    if right is not None:
        right = materialize(right.withColumn("buckets", buckets))
    elif (
        measure is COSINE
        and not isinstance(threshold, str)
        and should_prefilter(bucketed, threshold)
    ):
        left = prefilter_candidates(left, threshold, within)
    return join_buckets(
        left, right, reducer, threshold=threshold, measure=measure, within=within
    )


def similar_pairs(
    vectors: DataFrame,
    threshold: float | str,
    *,
    others: DataFrame | None = None,
    measure: Measure | ColumnMeasure = COSINE,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``id_a``, ``id_b`` and ``score`` for every pair of different ids that meets the threshold.

    In a self-join of ``vectors``, ``id_a`` is the smaller id; otherwise ``id_b`` comes from ``others``.
    Each ``carry`` column is passed through from both rows, with the suffixes ``_a`` and ``_b``.
    """
    if isinstance(measure, Measure):
        reducer = AllMatches(("id", *carry))
        return sparse_join(
            vectors, others, reducer, threshold, measure=measure, within=within
        ).drop("dot")
    scoring_columns = ["dims", "weights", *[threshold] * isinstance(threshold, str)]
    reducer = AllMatches(("id", *carry, *scoring_columns))
    candidates = sparse_join(
        vectors, others, reducer, threshold, measure=measure.at_most, within=within
    )
    score = measure.score(
        *(F.map_from_arrays(f"dims_{side}", f"weights_{side}") for side in "ab")
    )
    min_score = F.col(f"{threshold}_a") if isinstance(threshold, str) else threshold
    return (
        candidates.withColumn("score", score.cast("double"))
        .where((F.col("score") >= min_score) & F.expr("abs(score) < double('inf')"))
        .drop(
            "dot",
            *(
                f"{column}_{side}"
                for column in scoring_columns
                if column not in carry
                for side in "ab"
            ),
        )
    )


def orient_pairs_by_hash(pairs: DataFrame) -> DataFrame:
    """Orient each pair so that ``hash_a`` is less than ``hash_b``, dropping pairs with equal hashes."""
    return pairs.where("hash_a != hash_b").selectExpr(
        "if(hash_a < hash_b, id_a, id_b) AS id_a",
        "if(hash_a < hash_b, id_b, id_a) AS id_b",
        "least(hash_a, hash_b) AS hash_a",
        "greatest(hash_a, hash_b) AS hash_b",
        "score",
    )
