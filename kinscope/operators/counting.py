"""Counts of similar pairs, computed without materializing the pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.vectors import self_cosine
from kinscope.kernels.reducers import NeighbourCounts, NeighbourTotals
from kinscope.kernels.scoring import NO_MATCH
from kinscope.operators.copies import DuplicateGroups
from kinscope.operators.filing import prefix_buckets, drop_redundant_buckets
from kinscope.operators.measures import COSINE
from kinscope.operators.sparse_join import sparse_join
from kinscope.operators.tiles import join_buckets
from kinscope.storage.scratch import materialize


def count_neighbours(
    groups: DuplicateGroups,
    threshold: float | str,
    cutoffs: Sequence[float] = (NO_MATCH,),
    within: Sequence[str] = (),
) -> DataFrame:
    """Count the neighbours per member (``n_partners``) of each duplicate group, omitting groups with none.

    Neighbours must score at least ``threshold``. They are counted once for each additional cutoff
    they meet, with ``level`` giving its index in ``cutoffs``.
    """
    inter_group = sparse_join(
        groups.distinct, None, NeighbourCounts(tuple(cutoffs)), threshold, within=within
    )
    threshold_col = F.col(threshold) if isinstance(threshold, str) else F.lit(threshold)
    intra_group = (
        groups.distinct.where("copies > 1")
        .select("*", F.posexplode(F.lit(list(cutoffs))).alias("level", "cutoff"))
        .where(self_cosine("weights") >= F.greatest("cutoff", threshold_col))
        .selectExpr(*within, "id", "copies", "level", "copies - 1 AS n_partners")
    )
    return (
        inter_group.unionByName(intra_group)
        .groupBy(*within, "id", "copies", "level")
        .agg(F.expr("sum(n_partners) AS n_partners"))
    )


def threshold_stats(vectors: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute ``n_pairs``, ``n_docs`` and ``max_neighbours`` for each threshold, indexed by ``level``."""
    counts = count_neighbours(DuplicateGroups(vectors), min(thresholds), thresholds)
    zero_counts = vectors.sparkSession.range(
        len(thresholds), numPartitions=1
    ).selectExpr("id AS level", "0L AS copies", "0L AS n_partners")
    return (
        counts.drop("id")
        .unionByName(zero_counts)
        .groupBy("level")
        .agg(
            F.expr("sum(copies * n_partners) DIV 2 AS n_pairs"),
            F.expr("sum(copies) AS n_docs"),
            F.expr("max(n_partners) AS max_neighbours"),
        )
    )


def match_counts(groups: DuplicateGroups, threshold: float) -> DataFrame:
    """Return every member of ``groups`` with ``n_partners``, its number of similar documents."""
    counts = count_neighbours(groups, threshold).select("id", "n_partners")
    return groups.to_members(counts, "left").fillna(0, ["n_partners"])


def label_affinity(vectors: DataFrame, label: str, threshold: float) -> DataFrame:
    """Aggregate similar pairs by their unordered pair of values in a non-null column, such as the host.

    Returns ``<label>_a`` <= ``<label>_b``, ``n_pairs``, ``mean_score`` and ``n_docs``.
    """
    distinct = DuplicateGroups(vectors).distinct
    columns = ("id", "copies", label)
    inter_group = sparse_join(
        distinct, None, NeighbourTotals(by=label, columns=columns), threshold
    )
    intra_group = (
        distinct.where("copies > 1")
        .withColumn("score", self_cosine("weights"))
        .selectExpr(
            *columns,
            f"{label} AS partner_label",
            "copies - 1 AS n_partners",
            "(copies - 1) * score AS total",
        )
    )
    # Each pair is counted once for each of its two documents, so divide by 2.
    return (
        inter_group.unionByName(intra_group)
        .groupBy(*columns, "partner_label")
        .agg(F.expr("sum(n_partners) AS n_partners"), F.expr("sum(total) AS total"))
        .groupBy(
            F.least(label, "partner_label").alias(f"{label}_a"),
            F.greatest(label, "partner_label").alias(f"{label}_b"),
        )
        .agg(
            F.expr("sum(copies * n_partners) DIV 2 AS n_pairs"),
            F.expr("sum(copies * total) / sum(copies * n_partners) AS mean_score"),
            F.expr("sum(copies) AS n_docs"),
        )
    )


def agreement_counts(
    first: DataFrame, second: DataFrame, threshold: float
) -> DataFrame:
    """Count the neighbours of each ``id`` under two vector representations: ``n_first``, ``n_second``, ``n_both``.

    The final join includes only documents with neighbours in both representations. It uses composite
    bucket keys from both vectors, which avoids pairing up large groups that are similar in only one.
    """
    by_first, by_second = (
        materialize(match_counts(DuplicateGroups(vectors), threshold))
        for vectors in (first, second)
    )
    matched = [
        vectors.where("n_partners > 0").select("id", "dims", "weights")
        for vectors in (by_first, by_second)
    ]
    left, right = (
        vectors.withColumn("buckets", prefix_buckets(vectors, None, threshold))
        for vectors in matched
    )
    groups = DuplicateGroups(
        materialize(
            left.join(
                right.toDF("id", "second_dims", "second_weights", "second_buckets"),
                "id",
            )
        )
    )
    buckets_expr = "flatten(transform(buckets, a -> transform(second_buckets, b -> xxhash64(a, b) DIV 2)))"
    bucketed = materialize(
        groups.distinct.withColumn("buckets", F.expr(buckets_expr)).drop(
            "second_buckets"
        )
    )
    bucketed = drop_redundant_buckets(bucketed)
    partial_counts = (
        join_buckets(
            bucketed,
            None,
            NeighbourCounts((threshold,), COSINE.score),
            threshold=threshold,
        )
        .select("id", "n_partners")
        .union(groups.distinct.selectExpr("id", "copies - 1"))
    )
    by_both = groups.to_members(
        partial_counts.groupBy("id").agg(F.expr("sum(n_partners) AS n_partners"))
    )
    counts = (
        by_first.selectExpr(
            "id", "n_partners AS n_first", "0L AS n_second", "0L AS n_both"
        )
        .union(by_second.selectExpr("id", "0L", "n_partners", "0L"))
        .union(by_both.selectExpr("id", "0L", "0L", "n_partners"))
    )
    return counts.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
