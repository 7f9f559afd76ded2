"""Deduplication of identical vectors.

Duplicates are collapsed into a single row with a count before a join, and the result is expanded
back to the original rows afterwards. All counting, ranking and clustering operators work this way;
only jobs that must output every pair compare duplicates with each other.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.vectors import self_cosine
from kinscope.operators.lookup import fits_broadcast, lookup_join, derive_lookup_table
from kinscope.storage.scratch import store


class DuplicateGroups:
    """Groups of rows in ``vectors`` that are identical in every column except ``id``.

    ``distinct`` has one row per group, keyed by its smallest ``id``, with the group size in ``copies``.
    """

    def __init__(self, vectors: DataFrame):
        self._vectors = vectors
        self._content = [column for column in vectors.columns if column != "id"]
        # Spark uses sort-based aggregation here; a leading hash key short-circuits nearly every comparison.
        groups = vectors.groupBy(
            F.xxhash64(*self._content).alias("_hash"), *self._content
        )
        deduplicated = groups.agg(F.expr("min(id) AS id"), F.expr("count(*) AS copies"))
        self.stored = store(
            deduplicated.drop("_hash"), largest="coalesce(max(copies), 0)"
        )
        self.distinct = self.stored.frame
        self.largest_group: int = self.stored.metrics["largest"]

    @cached_property
    def members(self) -> DataFrame:
        """All original rows with their ``group_id`` and group size (``copies``).

        If the duplicated vectors are too large to broadcast, prefiltering on their hashes avoids
        shuffling the unique rows.
        """
        content_expr = f"struct({', '.join(self._content)}) AS _content"
        duplicates = self.distinct.where("copies > 1").selectExpr(
            content_expr, "id AS group_id", "copies"
        )
        duplicates = (
            derive_lookup_table(self.stored, duplicates)
            if fits_broadcast(self.stored)
            else store(duplicates)
        )
        rows = self._vectors.selectExpr("*", content_expr)
        if fits_broadcast(duplicates):
            joined = lookup_join(rows, duplicates, "_content", "left")
        else:
            hash_expr = "xxhash64(_content) AS _hash"
            hashes, rows = store(
                duplicates.frame.selectExpr(hash_expr)
            ), rows.selectExpr("*", hash_expr)
            unique_rows = rows.limit(0)
            if fits_broadcast(hashes):
                unique_rows, rows = (
                    lookup_join(rows, hashes, "_hash", how) for how in ("anti", "semi")
                )
            joined = lookup_join(rows, duplicates, "_content", "left").unionByName(
                unique_rows, allowMissingColumns=True
            )
        return joined.selectExpr(
            *self._vectors.columns,
            "coalesce(group_id, id) AS group_id",
            "coalesce(copies, 1) AS copies",
        )

    def own_matches(self, condition: str = "true") -> DataFrame:
        """Return a cosine self-match (``id_a``, ``id_b``, ``score``) for each group with at least two rows."""
        groups = self.distinct.where(f"copies > 1 AND ({condition})")
        scored = groups.withColumn("score", self_cosine("weights"))
        return scored.selectExpr("id AS id_a", "id AS id_b", "score")

    def to_members(self, group_results: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``members`` to ``group_results``, which has one row per group, keyed by ``id``."""
        return lookup_join(
            self.members,
            group_results.withColumnRenamed("id", "group_id"),
            "group_id",
            how,
        )
