"""Tests that trained models outperform their baselines on held-out data or come close to the optimum."""

import numpy as np
import pyarrow as pa
import pytest
from kinscope.learning.embeddings import kmeans_clusters
from kinscope.learning.judged import match_probabilities
from kinscope.operators.vectorizers import tfidf
from kinscope.sources.collection import Collection, read_index
from kinscope.sources.tables import read_table
from tests.brute_force import index_of, read_rows


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def _reference_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    rng = np.random.default_rng(0)
    centroids = points[:1]
    while len(centroids) < num_clusters:
        min_sq_distances = _squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
                ],
            ]
        )
    for _ in range(60):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return _squared_distances(points, centroids).min(axis=1).sum()


def _area_under_curve(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def _read_known_judgments(data_dir: str) -> list[dict]:
    documents = index_of(data_dir).documents
    return [
        row
        for row in read_rows(data_dir, "pair_judgments")
        if row["id_a"] in documents and row["id_b"] in documents
    ]


@pytest.mark.parametrize("n_distinct", [1, 3])
def test_kmeans_assigns_one_cluster_per_distinct_vector_when_fewer_than_k(
    spark, n_distinct
):
    vectors_df = spark.range(30).selectExpr(
        "id", f"array(1D, id % {n_distinct}) AS weights"
    )
    rows = kmeans_clusters(vectors_df, clusters=24).collect()
    assert len({row.cluster for row in rows}) == n_distinct
    assert [row.distance for row in rows] == pytest.approx([0] * 30)


def _read_train_test_labels(data_dir: str) -> tuple[dict[str, str], dict[str, str]]:
    """Return the training and held-out labels, each keyed by document ID."""
    splits: tuple[dict, dict] = ({}, {})
    for doc_id, row in index_of(data_dir).documents.items():
        if row["content_type"] is not None:
            splits[row["doc_version"] % 5 == 0][doc_id] = row["content_type"].lower()
    return splits


def _make_collection(spark, bodies: list[str]) -> Collection:
    return Collection(
        spark.createDataFrame(pa.table({"id": range(len(bodies)), "body": bodies}))
    )


def test_match_probability_is_independent_of_other_unlabeled_pairs(
    spark, awkward_tables
):
    index = read_index(spark, awkward_tables)
    judgments_df = read_table(spark, awkward_tables, "pair_judgments")
    pairs_df = judgments_df.selectExpr(
        "* EXCEPT (is_similar)",
        "if(judgment_id % 8 = 1, is_similar, NULL) AS is_similar",
    )
    all_probs, subset_probs = (
        dict(
            match_probabilities(index, df)
            .select("judgment_id", "probability")
            .collect()
        )
        for df in (
            pairs_df,
            pairs_df.where("judgment_id % 8 = 1 OR judgment_id % 40 = 0"),
        )
    )
    assert len(set(subset_probs.values())) > 1
    assert subset_probs == pytest.approx(
        {judgment_id: all_probs[judgment_id] for judgment_id in subset_probs}
    )
