"""Test the inverted multi-index against brute-force nearest neighbor search."""

import math

import numpy as np
import pytest

from kinscope.llm import multi_index, queries
from kinscope.llm.multi_index import (
    Codebooks,
    MultiIndex,
    nearest_neighbours,
    filter_valid_vectors,
)
from kinscope.llm.tables import SCHEMAS, read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import table, add_extra_columns


def brute_force_neighbors(rows: list[tuple], k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        scored = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbors


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_nearest_cells_yields_all_cells_ordered_by_summed_distance():
    codebook_a, codebook_b, query = (
        np.random.default_rng(10).normal(size=shape) for shape in ((7, 2), (9, 3), 5)
    )
    distances = -np.add.outer(codebook_a @ query[:2], codebook_b @ query[2:])
    assert (
        list(Codebooks(codebook_a, codebook_b).nearest_cells(query))
        == np.argsort(distances, axis=None).tolist()
    )


def test_search_meets_recall_target_with_exact_scores_on_sample(spark, sample_tables):
    rows = read_corpus_table(spark, sample_tables, "embeddings").collect()
    actual = sorted(queries.embedding_neighbours(spark, sample_tables).collect())
    expected = sorted(brute_force_neighbors(rows, 20))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert recall(actual, expected) >= 0.95
    vectors = dict(rows)
    exact_scores = [
        math.sumprod(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-14)


def test_probes_few_cells_for_clustered_data_and_shards_skewed_cell(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "SHARD_ENTRIES", 200)
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 25)
    rng = np.random.default_rng(11)
    points = (
        rng.normal(size=(12, 8))[rng.integers(0, 12, 3000)]
        + rng.normal(size=(3000, 8)) / 10
    )
    points[::3] = points[0]
    rows = list(enumerate(points.astype(np.float32).tolist()))
    vectors = filter_valid_vectors(
        table(spark, rows, SCHEMAS["embeddings"]), "vec_id", "embedding"
    )
    index = MultiIndex.build(vectors)
    query_vectors = vectors.where("id % 20 = 0")
    num_probes = index.cells_for_recall(query_vectors, 10, 0.96)
    assert (
        index.cell_sizes.sum() == 3000
        and num_probes < np.count_nonzero(index.cell_sizes) / 3
    )
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 300
    )
    assert (
        recall(
            index.search(query_vectors, 10, num_probes).collect(),
            brute_force_neighbors(rows, 10),
        )
        >= 0.95
    )


def test_ignores_invalid_and_duplicate_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (20, [-4.0, 0.5]),
        (5, [0.0, 9.0]),
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 50_000,
    ]
    rows = [
        *valid_rows,
        *valid_rows[:2],
        (5, [7.0, 7.0]),
        (None, [1.0, 1.0]),
        *((40 + 20 * i, vector) for i, vector in enumerate(edge_cases)),
    ]
    vectors = add_extra_columns(
        table(spark, rows, SCHEMAS["embeddings"]), "id", "vector", "score", "cell"
    )
    assert_same_rows(
        nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect(),
        brute_force_neighbors(valid_rows, 20),
    )
    assert nearest_neighbours(vectors, vectors.limit(0)).collect() == []
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []


def test_finds_neighbors_among_vectors_of_same_dimension(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "SHARD_ENTRIES", 50)
    rng = np.random.default_rng(12)
    ids = iter(range(1000))
    groups = [
        [
            (next(ids), vector)
            for vector in rng.normal(size=shape).astype(np.float32).tolist()
        ]
        for shape in ((120, 4), (80, 6), (40, 3), (3, 1))
    ]
    vectors = table(
        spark, [row for rows in groups for row in rows], SCHEMAS["embeddings"]
    )
    neighbors_df = nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), count=5, recall=1
    )
    assert_same_rows(
        neighbors_df.collect(),
        [row for rows in groups for row in brute_force_neighbors(rows, 5)],
    )
