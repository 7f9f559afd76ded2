"""K-means clustering and PCA for dense vectors (rows of ``id`` and ``weights``)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, Normalizer, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.vectors import norm
from kinscope.operators.partitioning import spread
from kinscope.storage.scratch import store

_SEED = 7


def _features(vectors: DataFrame) -> DataFrame:
    return spread(vectors, "id").select("id", array_to_vector("weights").alias("raw"))


def kmeans_clusters(vectors: DataFrame, clusters: int) -> DataFrame:
    """Cluster the L2-normalized vectors and return ``id``, ``cluster`` and the ``distance`` to the centroid."""
    normalized = (
        Normalizer(inputCol="raw", outputCol="features")
        .transform(_features(vectors))
        .drop("raw")
    )
    unit_vectors = store(
        normalized, differ="min(xxhash64(features)) < max(xxhash64(features))"
    )
    # KMeans fails unless there are at least two distinct points.
    if not unit_vectors.metrics["differ"]:
        return vectors.selectExpr("id", "0 AS cluster", "0D AS distance")
    model = KMeans(
        k=clusters, maxIter=50, tol=5e-3, seed=_SEED, predictionCol="cluster"
    ).fit(unit_vectors.frame)
    assignments = model.transform(unit_vectors.frame)
    centroids = assignments.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    return (
        assignments.join(F.broadcast(centroids.limit(clusters)), "cluster")
        .withColumn("unit", vector_to_array("features"))
        .select(
            "id",
            "cluster",
            norm("zip_with(unit, mean, (u, m) -> u - m)").alias("distance"),
        )
    )


def principal_components(vectors: DataFrame, n_components: int) -> DataFrame:
    """Return ``id`` and ``coords``, the centred vector projected onto the top principal components."""
    features = store(_features(vectors))
    if features.rows < 2:
        return vectors.selectExpr("id", f"array_repeat(0D, {n_components}) AS coords")
    scaler = StandardScaler(
        inputCol="raw", outputCol="centred", withMean=True, withStd=False
    )
    centred = scaler.fit(features.frame).transform(features.frame)
    projected = (
        PCA(k=n_components, inputCol="centred", outputCol="coords")
        .fit(centred)
        .transform(centred)
    )
    return projected.select("id", vector_to_array("coords").alias("coords"))
