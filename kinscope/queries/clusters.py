"""Clustering, centrality and label propagation queries on the document similarity graph."""

from pyspark.sql import DataFrame, SparkSession

from kinscope.functions.text import has_word
from kinscope.operators import clustering
from kinscope.operators.cluster_report import describe_clusters
from kinscope.operators.graph import SimilarityGraph
from kinscope.operators.packing import materialize_vectors
from kinscope.operators.propagation import compute_pagerank, spread_labels
from kinscope.operators.vectorizers import field_lengths
from kinscope.queries.inputs import KEYWORD, THRESHOLD
from kinscope.sources.collection import Collection, read_index


def _build_similarity_graph(index: Collection) -> SimilarityGraph:
    return SimilarityGraph(materialize_vectors(field_lengths(index)), THRESHOLD)


def _left_join_to_documents(index: Collection, results: DataFrame) -> DataFrame:
    """Left join results to all document ids. Zero-vector documents are not in the graph and get nulls."""
    return index.documents.select("id").join(results, "id", "left")


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component in the similarity graph."""
    index = read_index(spark, data_dir)
    return _left_join_to_documents(
        index, clustering.transitive_clusters(_build_similarity_graph(index))
    ).selectExpr(
        "id",
        "coalesce(component_id, id) AS component_id",
        "coalesce(component_size, 1) AS component_size",
    )


def cluster_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cluster's size, cohesion, medoid document and top fields."""
    return describe_clusters(
        _build_similarity_graph(read_index(spark, data_dir))
    ).withColumnRenamed("top_dims", "top_fields")


def leader_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build disjoint clusters in which every member is directly similar to its leader."""
    index = read_index(spark, data_dir)
    clusters = _left_join_to_documents(
        index, clustering.leader_clusters(_build_similarity_graph(index))
    )
    return clusters.selectExpr("id", "coalesce(leader_id, id) AS leader_id", "score")


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN-style clustering: core documents have at least four neighbours; unclustered ones are noise."""
    index = read_index(spark, data_dir)
    clusters = clustering.density_clusters(
        _build_similarity_graph(index), min_neighbours=4
    )
    return _left_join_to_documents(index, clusters).fillna("noise", ["role"])


def single_link_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spanning forest that gives the single-linkage clusters for any threshold >= 0.9."""
    return clustering.single_link_forest(
        _build_similarity_graph(read_index(spark, data_dir))
    )


def similarity_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each matched document, for selecting representative examples."""
    return compute_pagerank(_build_similarity_graph(read_index(spark, data_dir)))


def keyword_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest keyword hit and its hop distance for every document reachable from a hit."""
    index = read_index(spark, data_dir).keeping(is_hit=has_word("body", KEYWORD))
    hits = index.documents.where("is_hit").selectExpr("id", "0 AS hops", "id AS hit_id")
    reachable = spread_labels(
        _build_similarity_graph(index), "if(is_hit, id, NULL)", by_majority=False
    )
    return hits.union(reachable.where("wave > 0").select("id", "wave", "label"))


def content_type_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing content types by majority-vote label propagation, in breadth-first order."""
    index = read_index(spark, data_dir).keeping("content_type")
    inferred_types = spread_labels(
        _build_similarity_graph(index), "content_type", by_majority=True
    )
    return _left_join_to_documents(
        index.where("content_type IS NULL"), inferred_types
    ).toDF("id", "inferred_type", "round_no")
