"""Group near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification.

1. Sketch each text once and deduplicate texts with identical shingle sets.
2. Bucket documents by band key, then merge buckets with the same minimum document id (the ``hub``)
   into a cell. Only texts that belong to a cell are shuffled.
3. Verify candidates on their full shingle sets in tiles, which are bounded batches of documents.
   A tile emits at most one edge per document rather than all pairs. A cell that fits in one tile is
   verified in full. An oversized cell is split into a ring of overlapping tiles, which connects a
   large cluster of near-duplicates at linear cost.
4. If an oversized cell still contains multiple groups, apply an exact prefix filter to prune documents
   that only share a passage, then compare the rest across groups, tile by tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.values import quoted
from kinscope.llm.batches import (
    make_arrow_udf,
    lengths_to_offsets,
    slices,
    struct_array,
    clean_text,
    with_struct_fields,
)
from kinscope.llm.minhash import CirculantMinHash, Shingles, find_component_roots
from kinscope.operators.components import connected_components
from kinscope.operators.lookup import lookup_join, with_group_aggregates
from kinscope.operators.partitioning import map_groups, choose_task_count
from kinscope.operators.ranking import collect_top_n
from kinscope.storage.scratch import MaterializedFrame, scratch_table, store

# A tile holds two blocks of about this many shingles.
BLOCK_SHINGLES = 1 << 17
# The prefix filter sorts the most frequent shingles last. It is exact for any ordering, so this cap loses no matches.
MAX_RANKED_SHINGLES = 500_000

_TASK_BYTES = 4 * 1024 * 1024
_ASSIGNMENT_KINDS = ("early", "late", "hub")
_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("bands", pa.list_(pa.int64())),
    ]
)


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Group near-duplicates, returning the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each document is represented as a set of ``shingle_words``-word shingles, tokenized on ASCII whitespace
    with A-Z lowercased; a shorter text is a single shingle. Two documents match if their Jaccard similarity
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and ``kept``
    is true for the document with that id. Every match is verified on the full texts. LSH banding misses
    a match with probability at most ``minhash.MISS_PROBABILITY``.

    A text that is null or has no words has no shingles and never matches. Rows with a null id never
    match either, and are kept with a null component. Rows that share an id are treated as one document
    with the matches of all its texts. Other columns are not read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(
        F.col(quoted(id_column)).alias("id"), clean_text(text_column).alias("text")
    )
    linker = _Linker(texts, shingle_words, Fraction(threshold).limit_denominator())
    sketches = scratch_table(linker.sketches())
    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    duplicates = with_group_aggregates(
        valid_sketches.select("id", "digest"),
        "digest",
        "first != last",
        first="min(id)",
        last="max(id)",
    )
    duplicate_edges = store(
        duplicates.where("id != first").selectExpr(
            "first AS id_a", "id AS id_b", "digest"
        ),
        scratch_table,
    )
    unique_sketches = lookup_join(
        valid_sketches.withColumnRenamed("id", "id_b"),
        duplicate_edges,
        ["id_b", "digest"],
        "anti",
    )
    groups = linker.groups(
        unique_sketches.withColumnRenamed("id_b", "id"),
        duplicate_edges.frame.drop("digest"),
    )
    return (
        lookup_join(sketches.select("id", "n_shingles"), groups, "id", "left")
        .selectExpr("id", "n_shingles", "coalesce(component_id, id) AS component_id")
        .selectExpr(
            f"id AS {quoted(id_column)}",
            "n_shingles",
            "component_id",
            "id <=> component_id AS kept",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as ``kept``, with all input columns.

    Rows with the same id and text are deduplicated.
    """
    groups = near_duplicate_groups(
        docs, id_column, text_column, shingle_words, threshold
    )
    status_by_id = groups.groupBy(quoted(id_column)).agg(
        F.expr("bool_and(kept) AS kept"), F.expr("count(*) AS row_count")
    )
    affected_ids = scratch_table(
        status_by_id.where(
            f"{quoted(id_column)} IS NOT NULL AND (NOT kept OR row_count > 1)"
        )
    )
    deduplicated = lookup_join(
        docs, affected_ids.select(quoted(id_column)), id_column, "anti"
    )
    repeated_ids = store(affected_ids.where("kept").select(quoted(id_column)))
    if repeated_ids.rows:
        deduplicated = deduplicated.union(
            lookup_join(docs, repeated_ids, id_column, "semi").dropDuplicates(
                [id_column, text_column]
            )
        )
    return deduplicated.select(*map(quoted, docs.columns))


@dataclass(frozen=True)
class _Linker:
    """Pipeline stages that read ``texts`` (``id``, ``text``).

    Stages exchange cell assignments: a document's ``id``, the cell's ``hub``, and the document's ``weight`` in a tile.
    """

    texts: DataFrame
    width: int
    threshold: Fraction

    def sketches(self) -> DataFrame:
        width = self.width
        minhash = CirculantMinHash(float(self.threshold))

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sets = Shingles.of(texts, width).hashed_sets()
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            return struct_array(
                _SKETCH_TYPE,
                list(map(len, sets)),
                digests,
                list(minhash.band_keys(sets)),
            )

        return with_struct_fields(
            self.texts,
            make_arrow_udf(self.texts.sparkSession, compute_sketches, _SKETCH_TYPE)(
                "text"
            ),
        ).drop("text")

    def groups(self, unique_sketches: DataFrame, edges: DataFrame) -> MaterializedFrame:
        """Return ``id`` and ``component_id`` for matched documents, given unique sketches and exact-duplicate edges."""
        # The minimum weight limits the documents per tile; the maximum lets a few very long documents share a tile.
        weight_expr = f"least(n_shingles + {BLOCK_SHINGLES // 512}, {BLOCK_SHINGLES // 4}) AS weight"
        postings = unique_sketches.selectExpr(
            "id", weight_expr, "explode(bands) AS bucket"
        )
        collisions = with_group_aggregates(
            postings, "bucket", "hub != last", hub="min(id)", last="max(id)"
        )
        cell_members = collisions.groupBy("id", "hub").agg(
            F.expr("max(weight) AS weight"), F.expr("count(*) AS bands")
        )
        assignments = with_group_aggregates(
            scratch_table(cell_members),
            "hub",
            blocks=f"ceil(sum(weight) / {BLOCK_SHINGLES})",
        )
        oversized_cells = store(assignments.where("blocks > 2"), scratch_table)
        single_tile_cells = assignments.where("blocks <= 2").selectExpr(
            "id", "xxhash64(hub) AS tile"
        )
        candidates = _with_texts(
            single_tile_cells.union(_ring_tiles(oversized_cells.frame)), self.texts
        )
        edges = edges.union(self._verified(candidates))
        groups = store(connected_components(edges), scratch_table)
        if (
            oversized_cells.rows
            and (
                unresolved := _find_unresolved_docs(oversized_cells.frame, groups)
            ).rows
        ):
            texts = scratch_table(
                lookup_join(candidates.frame.drop("tiles"), unresolved, "id")
            )
            tiles = _tiles_between_groups(
                scratch_table(self._prefixes(texts)), float(self.threshold)
            )
            edges = edges.union(self._verified(_with_texts(tiles, texts)))
            groups = store(connected_components(edges), scratch_table)
        return groups

    def _verified(self, candidates: MaterializedFrame) -> DataFrame:
        """Return verified edges (``id_a``, ``id_b``) that span the connected components within each tile."""
        width, threshold = self.width, self.threshold

        def verify_tiles(
            table: pa.Table, tile_indices: np.ndarray
        ) -> Iterator[pa.Table]:
            sets = Shingles.of(table["text"].combine_chunks(), width).exact_sets()
            bounds = pairwise(lengths_to_offsets(np.bincount(tile_indices)).tolist())
            roots = np.concatenate(
                [
                    start + find_component_roots(sets[start:end], threshold)
                    for start, end in bounds
                ]
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.table(
                {
                    "id_a": table["id"].take(roots[non_roots]),
                    "id_b": table["id"].take(non_roots),
                }
            )

        tile_docs = candidates.frame.selectExpr("explode(tiles) AS tile", "id", "text")
        num_tasks = choose_task_count(
            tile_docs.sparkSession, candidates.bytes / _TASK_BYTES
        )
        id_type = dict(tile_docs.dtypes)["id"]
        edges = map_groups(
            tile_docs.repartition(num_tasks, "tile"),
            ["tile"],
            verify_tiles,
            f"id_a {id_type}, id_b {id_type}",
        )
        return scratch_table(edges.distinct())

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``prefix``: enough of its rarest shingles that matching documents must share one."""
        width = self.width
        threshold = self.threshold
        ranked_shingles = self._ranked_shingles(texts)

        def compute_prefixes(batch: pa.Array) -> pa.Array:
            sets = Shingles.of(batch, width).hashed_sets()
            ranks = np.split(
                ranked_shingles.get_indexer(np.concatenate(sets)),
                np.cumsum(list(map(len, sets[:-1])), dtype=int),
            )
            prefixes = [
                shingles[
                    np.argsort(rank, kind="stable")[
                        : int(len(shingles) * (1 - threshold)) + 1
                    ]
                ].view(np.int64)
                for shingles, rank in zip(sets, ranks)
            ]
            return pa.array(prefixes, pa.list_(pa.int64()))

        prefix_udf = make_arrow_udf(
            texts.sparkSession, compute_prefixes, pa.list_(pa.int64())
        )
        return texts.withColumn("prefix", prefix_udf("text")).drop("text")

    def _ranked_shingles(self, texts: DataFrame) -> pd.Index:
        """Return the top shingles that repeat within batches, in ascending order of frequency."""
        width = self.width

        def count_repeated_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (chunk for batch in batches for chunk in slices(batch)):
                shingles, counts = np.unique_counts(
                    np.concatenate(Shingles.of(chunk["text"], width).hashed_sets())
                )
                yield pa.record_batch(
                    {
                        "shingle": shingles[counts > 1].view(np.int64),
                        "holders": counts[counts > 1],
                    }
                )

        counts = texts.select("text").mapInArrow(
            count_repeated_shingles, "shingle bigint, holders bigint"
        )
        totals = counts.groupBy("shingle").agg(F.expr("sum(holders) AS holders"))
        most_frequent = collect_top_n(totals, "holders", MAX_RANKED_SHINGLES)
        return pd.Index(most_frequent["shingle"].to_numpy()[::-1].astype(np.uint64))


def _with_texts(tiles: DataFrame, texts: DataFrame) -> MaterializedFrame:
    """Return ``id``, ``text`` and the list of ``tiles`` for each document assigned to a tile."""
    tiles_by_doc = store(
        tiles.groupBy("id").agg(F.expr("collect_set(tile) AS tiles")), scratch_table
    )
    return store(
        lookup_join(texts.select("id", "text"), tiles_by_doc, "id").distinct(),
        scratch_table,
    )


def _ring_tiles(oversized_cells: DataFrame) -> DataFrame:
    """Assign each document to two adjacent tiles of the oversized cell with which it shares the most bands."""
    best_cells = (
        oversized_cells.groupBy("id")
        .agg(F.expr("max(struct(bands, blocks, hub)) AS cell"))
        .select("id", "cell.*")
    )
    tile_expr = "xxhash64(hub, (pmod(xxhash64(id), blocks) + step) % blocks) AS tile"
    return best_cells.selectExpr("*", "explode(array(0, 1)) AS step").selectExpr(
        "id", tile_expr
    )


def _find_unresolved_docs(
    oversized_cells: DataFrame, groups: MaterializedFrame
) -> MaterializedFrame:
    """Return ``id``, ``weight``, ``group`` and ``group_size`` for documents in cells with multiple groups."""
    labeled_docs = lookup_join(oversized_cells, groups, "id", "left").withColumn(
        "group", F.coalesce("component_id", "id")
    )
    multi_group_cells = with_group_aggregates(
        labeled_docs, "hub", "first != last", first="min(group)", last="max(group)"
    )
    members = scratch_table(
        multi_group_cells.groupBy("id", "group").agg(F.expr("max(weight) AS weight"))
    )
    return store(
        with_group_aggregates(members, "group", group_size="count(*)"), scratch_table
    )


def _tiles_between_groups(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Assign documents to tiles so that every potential match across groups shares a tile.

    The first shingle shared by two matching documents is in both prefixes, and early in the smaller
    document's prefix (Xiao et al., 2008). Buckets are therefore only created for shingles that occur early
    in some prefix, with each bucket's largest group as its hub. Within a cell, non-hub documents with an
    ``early`` shingle are compared with all others. Pairs of two ``late`` or two ``hub`` documents can be skipped.
    """
    postings = prefixes.selectExpr(
        "*", "posexplode(prefix) AS (place, bucket)"
    ).selectExpr(
        "id",
        "weight",
        "group",
        "group_size",
        "bucket",
        f"place * {1 + threshold} <= size(prefix) AS early",
    )
    bucket_aggs = {
        "first": "min(group)",
        "last": "max(group)",
        "top": "max(struct(group_size, group))",
    }
    assignments = scratch_table(
        with_group_aggregates(
            postings,
            "bucket",
            "first != last AND needed",
            needed="bool_or(early)",
            **bucket_aggs,
        )
        .groupBy("id", "weight", F.col("top.group").alias("hub"))
        .agg(
            F.expr(
                "min(CASE WHEN group = top.group THEN 'hub' WHEN early THEN 'early' ELSE 'late' END) AS kind"
            )
        )
    )
    block_count_aggs = {
        f"n_{kind}": f"ceil(sum(if(kind = '{kind}', weight, 0)) / {BLOCK_SHINGLES})"
        for kind in _ASSIGNMENT_KINDS
    }
    # A cell's blocks are numbered contiguously by kind, so each document can skip the range it needs no comparison with.
    return (
        with_group_aggregates(assignments, "hub", **block_count_aggs)
        .selectExpr(
            "*",
            "CASE kind WHEN 'early' THEN 0 WHEN 'late' THEN n_early ELSE n_early + n_late END AS first",
            "CASE kind WHEN 'early' THEN n_early WHEN 'late' THEN n_late ELSE n_hub END AS alike",
        )
        .selectExpr(
            "*",
            "first + pmod(xxhash64(id), alike) AS block",
            "if(kind = 'early', 0, alike) AS skipped",
        )
        .selectExpr(
            "*", "explode(sequence(0, n_early + n_late + n_hub - skipped - 1)) AS turn"
        )
        .selectExpr("*", "if(turn < first, turn, turn + skipped) AS other")
        .where("other != block")
        .selectExpr(
            "id", "xxhash64(hub, least(block, other), greatest(block, other)) AS tile"
        )
    )
