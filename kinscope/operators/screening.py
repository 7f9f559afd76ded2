"""Prefiltering that prunes a sparse vector's buckets before the vector is replicated to them.

A long vector has many buckets but matches in few of them. The tiled join therefore runs first on
compact sketches (the ``outline`` column), which give an upper bound on cosine similarity. Full
vectors are shuffled only to buckets where that bound meets the threshold. A matching pair always
keeps its lowest shared bucket.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinscope.kernels.outlines import may_match, outlines_of
from kinscope.operators.lookup import lookup_join
from kinscope.operators.tiles import (
    FIRST_RESERVED_BUCKET,
    NEEDS_UNBUCKETED_JOIN,
    build_tiles,
    map_tiles,
)
from kinscope.storage.scratch import MaterializedFrame, materialize, store

# Prefiltering is worthwhile once the replicated vectors exceed both this total and this average entry count.
MIN_COPIED_ENTRIES = 5_000_000
MIN_ENTRIES_PER_COPY = 24

# Near-duplicates almost always share one of their first few buckets, so checking those prunes the rest.
_MAX_EARLIER_BUCKETS = 2


def materialize_bucketed_vectors(bucketed: DataFrame) -> MaterializedFrame:
    """Materialize packed vectors with their ``buckets``, counting the rows and entries a join would replicate."""
    n_replicas = "bigint(coalesce(array_size(buckets), 1))"
    return store(
        bucketed,
        copies=f"coalesce(sum({n_replicas}), 0)",
        entries=f"coalesce(sum({n_replicas} * size(weights)), 0)",
    )


def should_prefilter(bucketed: MaterializedFrame, threshold: float) -> bool:
    n_replicas = bucketed.metrics["copies"]
    n_entries = bucketed.metrics["entries"]
    return threshold > 0 and n_entries > max(
        MIN_COPIED_ENTRIES, MIN_ENTRIES_PER_COPY * n_replicas
    )


def outline() -> Column:
    """Return the binary sketch of a packed vector as the ``outline`` column."""
    hashes = F.expr("transform(dims, dim -> xxhash64(dim))")
    return F.arrow_udf(outlines_of, "binary")(hashes, "weights").alias("outline")


def find_candidate_buckets(
    sketches: DataFrame,
    threshold: float,
    within: Sequence[str] = (),
    most_earlier: int | None = None,
) -> DataFrame:
    """Return the required buckets for each ``_key`` whose ``outline`` has a candidate match.

    ``_needed`` lists the lowest bucket shared with each candidate. If ``most_earlier`` is set
    (see ``build_tiles``), it may include higher buckets too.
    """

    def filter_candidate_postings(
        rows: pa.Table, tile_ids: np.ndarray
    ) -> Iterator[pa.Table]:
        yield rows.select(["_key", "bucket"]).filter(
            may_match(rows, tile_ids, threshold)
        )

    tiling = build_tiles(materialize(sketches), None, within, most_earlier=most_earlier)
    candidate_postings = map_tiles(
        tiling, filter_candidate_postings, "_key bigint, bucket bigint"
    )
    return candidate_postings.groupBy("_key").agg(
        F.expr("collect_set(bucket) AS _needed")
    )


def prefilter_candidates(
    bucketed: DataFrame, threshold: float, within: Sequence[str] = ()
) -> DataFrame:
    """Materialize the rows that may have a match at the cosine threshold, keeping only their candidate ``buckets``.

    Also flags the rows that must be compared with unbucketed rows, to avoid replicating every row for that join.
    """
    # Rows with the same key share candidate buckets, which can add replicas but never drops a pair.
    keyed = bucketed.withColumn("_key", F.xxhash64("id", *within))
    candidate_buckets = find_candidate_buckets(
        keyed.select("_key", *within, "buckets", outline()),
        threshold,
        within,
        _MAX_EARLIER_BUCKETS,
    )
    candidates = lookup_join(keyed, candidate_buckets, "_key").withColumn(
        "buckets", F.array_intersect("buckets", "_needed")
    )
    needs_unbucketed_join = F.array_max("_needed") >= FIRST_RESERVED_BUCKET
    return materialize(
        candidates.select(
            *bucketed.columns, needs_unbucketed_join.alias(NEEDS_UNBUCKETED_JOIN)
        )
    )
