"""Approximate nearest neighbours by inner product, with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the
vector's cell. A query's distance to a cell (the negated inner product) is the sum of its halves'
distances, so a heap over two sorted lists yields the cells nearest first. The entries in the probed
cells are then reranked using the original vectors.

Cells are concatenated and split into equal-sized shards, so a skewed cell spans multiple shards. Each
query is routed only to the shards containing its probed cells and is scored in blocks of bounded size.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinscope.functions.values import quoted
from kinscope.kernels.matrices import dense_matrix, concat_ranges
from kinscope.llm.batches import make_arrow_udf, in_sample, lengths_to_offsets, slices
from kinscope.operators.lookup import lookup_join
from kinscope.operators.partitioning import choose_task_count
from kinscope.storage.scratch import scratch_table, store

ENTRIES_PER_CELL = 32
MAX_CENTROIDS = 1024
SHARD_ENTRIES = 8192
BLOCK_QUERIES = 512

_MAX_KMEANS_STEPS = 25
# Matrix products only preselect candidates. This is their allowed error, relative to the product of the norms.
_ROUNDING_TOLERANCE = 1e-11


def filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return ``id`` and ``vector`` for the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty, all zeros, or contain a null or
    non-finite value. Deduplicates by id, keeping the smallest vector.
    """
    return (
        rows.selectExpr(
            f"{quoted(id_column)} AS id", f"{quoted(vector_column)} AS vector"
        )
        .where(
            "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        )
        .groupBy("id")
        .agg(F.expr("min(vector) AS vector"))
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(points, 1 + len(points) // 2048)
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[
        np.random.default_rng(0).permutation(len(unique_points))[:count]
    ]
    for _ in range(_MAX_KMEANS_STEPS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        for column, values in zip(centroids.T, points.T):
            np.divide(
                np.bincount(labels, values, len(centroids)),
                sizes,
                out=column,
                where=sizes > 0,
            )
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for both vector halves. Centroids ``i`` and ``j`` identify cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, [self.first.shape[1]], axis=-1)

    def cells(self, vectors: pa.Array) -> pa.Array:
        head, tail = self.halves(dense_matrix(vectors))
        return pa.array(
            _nearest_centroids(head, self.first) * len(self.second)
            + _nearest_centroids(tail, self.second),
            pa.int32(),
        )

    def nearest_cells(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending total distance. The heap holds the next cell of each active row."""
        head, tail = self.halves(query)
        rows = sorted(zip((-self.first @ head).tolist(), range(len(self.first))))
        columns = sorted(zip((-self.second @ tail).tolist(), range(len(self.second))))
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (rows[row + 1][0] + columns[0][0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Indexed ``entries`` (``id``, ``vector``, ``cell``, ``shard``) with their codebooks and cell sizes."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, training_values: int = 2_000_000
    ) -> "MultiIndex":
        """Index the output of ``filter_valid_vectors``, training on a sample of about ``training_values`` scalars.

        Inner products require equal dimensions, so only the most common dimension is indexed;
        ``nearest_neighbours`` handles mixed dimensions. Empty input produces an index that returns no results.
        """
        dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dim, count = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
        vectors = vectors.where(F.size("vector") == dim)
        sample = (
            vectors.where(in_sample(training_values / dim / max(count, 1), "id"))
            .toArrow()
            .sort_by("id")
        )
        points = dense_matrix(sample["vector"]) if len(sample) else np.zeros((1, dim))
        num_centroids = min(MAX_CENTROIDS, 1 + math.isqrt(count // ENTRIES_PER_CELL))
        codebooks = Codebooks(
            *(
                _kmeans(half, num_centroids)
                for half in np.split(points, [dim // 2], axis=1)
            )
        )
        cell_udf = make_arrow_udf(vectors.sparkSession, codebooks.cells, pa.int32())
        entries = scratch_table(vectors.withColumn("cell", cell_udf("vector")))
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        cell_ids = np.arange(len(sizes), dtype=np.int32)
        layout = pa.table(
            {"cell": cell_ids, "first": lengths_to_offsets(sizes)[:-1], "size": sizes}
        )
        entries_with_layout = entries.join(
            F.broadcast(vectors.sparkSession.createDataFrame(layout)), "cell"
        )
        shard_expr = f"(first + pmod(xxhash64(id), size)) div {SHARD_ENTRIES} AS shard"
        return cls(
            entries_with_layout.selectExpr("id", "vector", "cell", shard_expr),
            codebooks,
            sizes,
        )

    def search(self, queries: DataFrame, count: int, num_probes: int) -> DataFrame:
        """Find the top ``count`` entries in each query's nearest ``num_probes`` non-empty cells.

        Additional cells are probed if these contain too few entries.

        Returns ``query_id``, ``rank`` (1-based), ``id`` and ``score``, the exact inner product in double
        precision. Ties go to the smaller id, and the entry with the query's own id is excluded.
        """
        return _rerank_candidates(
            self._visits(self._fitting(queries), count, num_probes), self.entries, count
        )

    def exact_search(self, queries: pa.Table, count: int) -> DataFrame:
        """Run a brute-force search for one block of queries. Returns the ``search`` columns plus ``cell``."""

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                pa.table(chunk) for batch in batches for chunk in slices(batch)
            ):
                scores = (
                    dense_matrix(queries["vector"]) @ dense_matrix(chunk["vector"]).T
                )
                yield from _best(queries, chunk, count, scores).to_batches()

        schema = _result_schema(
            self.entries.sparkSession.createDataFrame(queries[:1]), self.entries
        )
        return _rank_top_k(self.entries.mapInArrow(scan_partition, schema), count)

    def cells_for_recall(
        self, queries: DataFrame, count: int, recall: float, sample_size: int = 256
    ) -> int:
        """Estimate how many cells to probe to reach ``recall``, using brute-force search on sampled queries."""
        sample = (
            self._fitting(queries)
            .where(in_sample(sample_size / max(queries.count(), 1), "id"))
            .toArrow()
        )
        if not len(sample):
            return 1
        ground_truth = dict(
            self.exact_search(sample, count)
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
            .collect()
        )
        required_probes = [1]
        probe_ranks = np.zeros(len(self.cell_sizes), np.int64)
        for query_id, query in zip(
            sample["id"].to_pylist(), dense_matrix(sample["vector"])
        ):
            head, tail = self.codebooks.halves(query)
            order = np.argsort(
                -np.add.outer(
                    self.codebooks.first @ head, self.codebooks.second @ tail
                ),
                axis=None,
            )
            probe_ranks[order] = np.cumsum(self.cell_sizes[order] > 0)
            required_probes += probe_ranks[ground_truth.get(query_id, [])].tolist()
        return int(np.quantile(required_probes, recall, method="higher"))

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return queries.where(
            F.size("vector")
            == self.codebooks.first.shape[1] + self.codebooks.second.shape[1]
        )

    def _visits(self, queries: DataFrame, count: int, num_probes: int) -> DataFrame:
        """Return one row per query and target ``shard``, with the ``cells`` to probe in that shard."""
        codebooks = self.codebooks
        sizes = self.cell_sizes
        offsets = lengths_to_offsets(self.cell_sizes)
        first_shard = offsets[:-1] // SHARD_ENTRIES
        shard_count = (offsets[1:] - 1) // SHARD_ENTRIES - first_shard + 1
        return_type = pa.list_(
            pa.struct([("shard", pa.int64()), ("cells", pa.list_(pa.int32()))])
        )

        def route_query(query: np.ndarray, cell_sizes: list[int]) -> list[tuple]:
            probed, num_entries = [], 0
            for cell in filter(cell_sizes.__getitem__, codebooks.nearest_cells(query)):
                probed.append(cell)
                num_entries += cell_sizes[cell]
                if len(probed) >= num_probes and num_entries > count:
                    break
            probed = np.sort(np.array(probed, np.int32))
            shards, starts = np.unique(
                concat_ranges(first_shard[probed], shard_count[probed]),
                return_index=True,
            )
            return list(
                zip(
                    shards.tolist(),
                    np.split(np.repeat(probed, shard_count[probed]), starts[1:]),
                )
            )

        def route_batch(vectors: pa.Array) -> pa.Array:
            cell_sizes = sizes.tolist()
            return pa.array(
                [route_query(query, cell_sizes) for query in dense_matrix(vectors)],
                return_type,
            )

        spark = queries.sparkSession
        repartitioned = queries.repartition(
            choose_task_count(spark, sizes.sum() / SHARD_ENTRIES), "id"
        )
        routed = repartitioned.withColumn(
            "visits", make_arrow_udf(spark, route_batch, return_type)("vector")
        )
        return routed.selectExpr("id", "vector", "inline(visits)")


def _result_schema(queries: DataFrame, entries: DataFrame) -> str:
    return f"query_id {dict(queries.dtypes)['id']}, id {dict(entries.dtypes)['id']}, score double, cell int"


def _rerank_candidates(probes: DataFrame, entries: DataFrame, count: int) -> DataFrame:
    """Cogroup each block of queries with its shard's entries and rank the candidates in the probed cells."""
    materialized = store(probes, scratch_table)
    block_counts = store(
        materialized.frame.groupBy("shard").agg(
            F.expr(f"ceil(count(*) / {BLOCK_QUERIES}) AS blocks")
        )
    )
    num_tasks = choose_task_count(
        probes.sparkSession, materialized.rows / BLOCK_QUERIES
    )
    query_blocks, entry_blocks = (
        lookup_join(df, block_counts, "shard")
        .withColumn("block", F.expr(block_expr))
        .repartition(num_tasks, "shard", "block")
        for df, block_expr in (
            (materialized.frame, "pmod(xxhash64(id), blocks)"),
            (entries, "explode(sequence(0, blocks - 1))"),
        )
    )

    def rerank(queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("cell")
        return _best(queries, shard, count, _score_probed_cells(queries, shard))

    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        entry_blocks.groupBy("shard", "block")
    )
    return _rank_top_k(
        cogrouped.applyInArrow(rerank, _result_schema(probes, entries)), count
    ).drop("cell")


def _score_probed_cells(queries: pa.Table, entries: pa.Table) -> np.ndarray:
    """Return inner products for each query's probed cells and -inf elsewhere. ``entries`` must be sorted by cell."""
    scores = np.full((len(queries), len(entries)), -np.inf)
    if not scores.size:
        return scores
    query_matrix = dense_matrix(queries["vector"])
    entry_matrix = dense_matrix(entries["vector"])
    probed = queries["cells"].combine_chunks()
    cell_order = np.argsort(probed.flatten().to_numpy(), kind="stable")
    query_indices = probed.value_parent_indices().to_numpy()[cell_order]
    cells, counts = np.unique_counts(probed.flatten().to_numpy())
    starts, ends = (
        np.searchsorted(entries["cell"].to_numpy(), cells, side).tolist()
        for side in ("left", "right")
    )
    for start, end, (lo, hi) in zip(
        starts, ends, pairwise(lengths_to_offsets(counts).tolist())
    ):
        scores[query_indices[lo:hi], start:end] = (
            query_matrix[query_indices[lo:hi]] @ entry_matrix[start:end].T
        )
    return scores


def _best(
    queries: pa.Table, entries: pa.Table, count: int, scores: np.ndarray
) -> pa.Table:
    """Return each query's top ``count`` entries, rescored in a fixed summation order so equal vectors tie."""
    rows = columns = np.empty(0, np.int64)
    exact_scores = np.empty(0)
    if scores.size:
        query_matrix = dense_matrix(queries["vector"])
        entry_matrix = dense_matrix(entries["vector"])
        self_match_idx = (
            pc.index_in(queries["id"], entries["id"]).fill_null(-1).to_numpy()
        )
        scores[self_match_idx >= 0, self_match_idx[self_match_idx >= 0]] = -np.inf
        cutoff_idx = max(len(entries) - count, 0)
        margins = (
            _ROUNDING_TOLERANCE
            * np.linalg.norm(query_matrix, axis=1)
            * np.linalg.norm(entry_matrix, axis=1).max()
        )
        cutoffs = np.array([np.sort(row)[cutoff_idx] for row in scores]) - margins
        rows, columns = np.nonzero(
            scores >= np.maximum(cutoffs, np.finfo(float).min)[:, None]
        )
        exact_scores = np.zeros(len(rows))
        for query_values, entry_values in zip(query_matrix.T, entry_matrix.T):
            exact_scores += query_values[rows] * entry_values[columns]
        order = np.lexsort(
            (pc.rank(entries["id"]).to_numpy()[columns], -exact_scores, rows)
        )
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        rows = rows[order]
        columns = columns[order]
        exact_scores = exact_scores[order]
    matches = entries.select(["id", "cell"]).take(columns)
    return pa.table(
        {
            "query_id": queries["id"].take(rows),
            "id": matches["id"],
            "score": exact_scores,
            "cell": matches["cell"],
        }
    )


def _rank_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "id", "score", "cell"
    ).where(F.col("rank") <= count)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    count: int = 20,
    recall: float = 0.96,
) -> DataFrame:
    """Find each query's approximate top ``count`` neighbours by inner product.

    Returns ``query_id``, ``rank``, the neighbour's id and the exact ``score``. If there are fewer than
    ``count`` candidates, all are returned. The number of probed cells is tuned to the target ``recall``.
    See ``filter_valid_vectors`` and ``MultiIndex`` for invalid rows, duplicate ids and tie-breaking.
    Other columns are not read, and the result is empty if either input is empty.

    Queries are only compared with vectors of the same dimension. An index is built for the most common
    dimension and for any with more than one shard of vectors. Each other dimension is searched as a single cell.
    """
    valid_vectors, valid_queries = (
        scratch_table(filter_valid_vectors(df, id_column, vector_column))
        for df in (vectors, queries)
    )
    dim_col = F.size("vector").alias("length")
    dim_counts = store(
        valid_vectors.groupBy(dim_col).count(),
        scratch_table,
        commonest="max_by(length, struct(count, length))",
    )
    is_common = (F.col("count") > SHARD_ENTRIES) | (
        F.col("length") == dim_counts.metrics["commonest"]
    )
    indexed_dims = [row.length for row in dim_counts.frame.where(is_common).collect()]
    results = []
    for dim in indexed_dims:
        index = MultiIndex.build(valid_vectors.where(dim_col == dim))
        dim_queries = valid_queries.where(dim_col == dim)
        results.append(
            index.search(
                dim_queries, count, index.cells_for_recall(dim_queries, count, recall)
            )
        )
    if len(indexed_dims) < dim_counts.rows or not results:
        probes, entries = (
            df.where(~dim_col.isin(indexed_dims)).withColumn("shard", dim_col)
            for df in (valid_queries, valid_vectors)
        )
        results.append(
            _rerank_candidates(
                probes.withColumn("cells", F.lit([0])),
                entries.withColumn("cell", F.lit(0)),
                count,
            )
        )
    return reduce(DataFrame.union, results).withColumnRenamed("id", id_column)
