"""Similarity join queries using different vectorizers and measures."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.functions.text import has_word, string_hash, tokens
from kinscope.kernels.explanations import ExplainedMatches
from kinscope.kernels.reducers import AllMatches
from kinscope.operators.dense_join import dense_pairs, top_pairs, usable_vectors
from kinscope.operators.measures import (
    MEASURES,
    NEGATIVE_DISTANCE,
    WEIGHTED_JACCARD,
    ColumnMeasure,
    Measure,
)
from kinscope.operators.packing import materialize_vectors
from kinscope.operators.pair_scores import score_pairs
from kinscope.operators.sparse_join import (
    orient_pairs_by_hash,
    similar_pairs,
    sparse_join,
)
from kinscope.operators.vectorizers import (
    VECTORIZERS,
    count_words,
    field_lengths,
    term_counts,
    tfidf,
)
from kinscope.queries.inputs import (
    KEYWORD,
    ROUNDED_THRESHOLD,
    THRESHOLD,
    load_embedding_vectors,
    load_index_vectors,
    run_index_job,
)
from kinscope.sources.collection import ROW_KEY, Collection, read_index, with_row_keys
from kinscope.sources.tables import read_table
from kinscope.sources.vectors import given_vectors

MAX_DISTANCE = 15.0


def hash_ordered_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar pairs with the lower id hash first, for compatibility with hash-ordered output.

    Hash-ordered output omits pairs whose id hashes collide, so they are excluded here too.
    """
    vectors = load_index_vectors(spark, data_dir).withColumn("hash", string_hash("id"))
    return orient_pairs_by_hash(similar_pairs(vectors, THRESHOLD, carry=["hash"]))


def cross_selection_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar pairs between keyword matches and documents indexed since March 2025."""
    is_recent = F.expr("indexed_at >= TIMESTAMP '2025-03-01 00:00:00Z'")
    flagged = read_index(spark, data_dir).keeping(
        is_hit=has_word("body", KEYWORD), is_recent=is_recent
    )
    vectors = materialize_vectors(field_lengths(flagged.where("is_recent OR is_hit")))
    pairs = similar_pairs(
        vectors.where("is_hit"), THRESHOLD, others=vectors.where("is_recent")
    )
    return pairs.toDF("left_id", "right_id", "score")


def tf_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar pairs by term frequency, matching the similarity job with vectorizer ``tf``."""
    return similar_pairs(
        materialize_vectors(term_counts(read_index(spark, data_dir))), ROUNDED_THRESHOLD
    )


def tfidf_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar pairs by TF-IDF, matching the similarity job with vectorizer ``tfidf``."""
    return similar_pairs(
        materialize_vectors(tfidf(read_index(spark, data_dir))), ROUNDED_THRESHOLD
    )


def field_tokens(collection: Collection) -> DataFrame:
    """Vectorize documents by token count, with one dimension per (field, token). Used as a plug-in."""
    words = F.transform(
        tokens(F.concat_ws(" ", "field_values")),
        lambda token: F.concat_ws(" ", token, "field_name"),
    )
    per_field = collection.stored_fields().withColumn("words", words)
    documents = per_field.groupBy(*collection.keys).agg(
        F.collect_list("words").alias("lists")
    )
    return count_words(documents, collection.keys, F.flatten("lists"))


def field_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity job with a plug-in vectorizer to find documents with similar field values."""
    VECTORIZERS.register("field_tokens", field_tokens)
    return run_index_job(
        spark, data_dir, vectorizer="field_tokens", round_scores=True
    ).drop("line")


# Plug-in measure. With all weights set to 1, dot products are intersection sizes and squared norms are set sizes.
JACCARD = Measure(
    score=lambda shared, size_a, size_b: shared / (size_a + size_b - shared),
    slack=lambda threshold, size: (1 - threshold) * size,
    reweigh=lambda weight: F.lit(1.0),
)


def field_set_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity job with the Jaccard plug-in to find documents with similar sets of populated fields."""
    MEASURES.register("jaccard", JACCARD)
    return run_index_job(spark, data_dir, measure="jaccard").drop("line")


def largest_gap(a: Column, b: Column) -> Column:
    """Return 1 minus the ratio of the Chebyshev distance to the maximum weight in either vector."""
    abs_diffs = F.map_zip_with(
        a, b, lambda _, left, right: F.abs(F.zeroifnull(left) - F.zeroifnull(right))
    )
    max_weight = F.greatest(F.array_max(F.map_values(a)), F.array_max(F.map_values(b)))
    return 1 - F.try_divide(F.array_max(F.map_values(abs_diffs)), max_weight)


# A power sum is at least its largest term and at most that term times the number of dimensions two arrays
# can hold. The join can filter on these sums, which bound both the Chebyshev distance and the maximum weight.
_POWER = 16
_MAX_DIMENSIONS = 2**32
_SUM_TOLERANCE = 1e-7


def _largest_gap_bound(
    shared: np.ndarray, powers_a: np.ndarray, powers_b: np.ndarray
) -> np.ndarray:
    power_sum_ratio = (powers_a + powers_b - 2 * shared) / np.maximum(
        powers_a, powers_b
    )
    return 1 - (np.maximum(power_sum_ratio - _SUM_TOLERANCE, 0) / _MAX_DIMENSIONS) ** (
        1 / _POWER
    )


# Plug-in measure evaluated on full vectors of lengths or counts.
LARGEST_GAP = ColumnMeasure(
    largest_gap,
    at_most=Measure(
        score=_largest_gap_bound,
        slack=lambda threshold, powers: powers
        * _MAX_DIMENSIONS
        * (1 / np.clip(threshold, 0.5, 1) - 1) ** _POWER,
        overlap=lambda a, b: (a**_POWER + b**_POWER - np.abs(a - b) ** _POWER) / 2,
    ),
)


def largest_gap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the similarity job with a plug-in measure to find pairs with a small normalized Chebyshev distance."""
    MEASURES.register("largest_gap", LARGEST_GAP)
    return run_index_job(spark, data_dir, measure="largest_gap").drop("line")


def euclidean_close_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close field-length vectors by Euclidean distance, which reflects magnitude as well as direction."""
    pairs = similar_pairs(
        load_index_vectors(spark, data_dir), -MAX_DISTANCE, measure=NEGATIVE_DISTANCE
    )
    return pairs.selectExpr("id_a", "id_b", "abs(score) AS distance")


def length_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs scoring at least 0.9 by weighted Jaccard, which is less sensitive to long fields than cosine."""
    return similar_pairs(
        load_index_vectors(spark, data_dir), THRESHOLD, measure=WEIGHTED_JACCARD
    )


def sparse_vector_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar pairs of valid external vectors, with their dot products."""
    source = Collection(
        with_row_keys(read_table(spark, data_dir, "sparse_vectors")),
        keys=("id", ROW_KEY),
    )
    pairs = sparse_join(
        materialize_vectors(given_vectors(source)),
        None,
        AllMatches(),
        ROUNDED_THRESHOLD,
    )
    return pairs.select("id_a", "id_b", "dot", "score")


def embedding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all document pairs with similar embeddings."""
    return dense_pairs(load_embedding_vectors(spark, data_dir), ROUNDED_THRESHOLD)


def top_scoring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most similar embedding pairs, useful before a threshold has been chosen."""
    return top_pairs(
        usable_vectors(
            read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        ),
        count=100,
    )


def listed_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the norms, dot product and cosine similarity of each labelled pair, or null where undefined."""
    judgments = read_table(spark, data_dir, "pair_judgments")
    scored = score_pairs(judgments, read_index(spark, data_dir), field_lengths)
    return scored.select("judgment_id", "norm_a", "norm_b", "dot", "score")


def pair_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each similar pair's top contributing field and the field with the largest difference."""
    return sparse_join(
        load_index_vectors(spark, data_dir), None, ExplainedMatches(), THRESHOLD
    )
