"""Score and explain a given set of document pairs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.vectors import cosine, dot_product, norm
from kinscope.operators.lookup import lookup_join, derive_lookup_table
from kinscope.operators.packing import to_entries
from kinscope.operators.partitioning import spread
from kinscope.operators.vectorizers import PER_DOCUMENT_VECTORIZERS, Vectorizer
from kinscope.sources.collection import Collection
from kinscope.storage.scratch import store


def _vectors_by_id(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``id`` and a ``vector`` struct of ``dims`` and ``weights`` per document, including zero vectors."""
    nonzero_entries = entries.where("weight != 0").selectExpr(
        "id", "struct(dim, double(weight) AS weight) AS entry"
    )
    return (
        nonzero_entries.unionByName(documents.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(entry)) AS entries"))
        .selectExpr(
            "id", "struct(entries.dim AS dims, entries.weight AS weights) AS vector"
        )
    )


def filter_documents_in_pairs(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the documents referenced by ``id_a`` or ``id_b`` in any pair."""
    return lookup_join(
        documents,
        pairs.selectExpr("explode(array(id_a, id_b)) AS id").distinct(),
        "id",
        "semi",
    )


def join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``attributes`` to both sides of each pair by ``id``, suffixing its columns with ``_a`` and ``_b``."""
    materialized = store(attributes)
    for side in "ab":
        renamed = materialized.frame.toDF(
            *(f"{column}_{side}" for column in attributes.columns)
        )
        pairs = lookup_join(
            pairs, derive_lookup_table(materialized, renamed), f"id_{side}", how
        )
    return pairs


def with_cosine(
    pairs: DataFrame, vector_a: str = "vector_a", vector_b: str = "vector_b"
) -> DataFrame:
    """Add ``norm_a``, ``norm_b``, ``dot`` and ``score`` from two vector structs; null where undefined."""
    dot = dot_product(
        f"{vector_a}.dims",
        f"{vector_a}.weights",
        f"{vector_b}.dims",
        f"{vector_b}.weights",
    )
    cosine_terms = {
        "norm_a": norm(f"{vector_a}.weights"),
        "norm_b": norm(f"{vector_b}.weights"),
        "dot": dot,
    }
    return pairs.withColumns(cosine_terms).withColumn(
        "score", cosine("dot", "norm_a", "norm_b")
    )


def score_pairs(
    pairs: DataFrame,
    collection: Collection,
    vectorizer: Vectorizer,
    known_only: bool = False,
) -> DataFrame:
    """Apply ``with_cosine`` to (``id_a``, ``id_b``) pairs, matching the scores of a full-collection join.

    Pairs with an unknown id get nulls, or are dropped if ``known_only`` is set. Only referenced documents
    are vectorized, unless the vectorizer needs corpus-wide statistics, as TF-IDF does.
    """
    subset = replace(
        collection, documents=filter_documents_in_pairs(collection.documents, pairs)
    )
    vectorized = (
        vectorizer(subset)
        if vectorizer in PER_DOCUMENT_VECTORIZERS
        else filter_documents_in_pairs(vectorizer(collection), pairs)
    )
    vectors = _vectors_by_id(subset.documents, to_entries(vectorized))
    with_vectors = join_pair_attributes(
        spread(pairs), vectors, "inner" if known_only else "left"
    )
    return with_cosine(with_vectors).drop("vector_a", "vector_b")


def confusion_counts(
    labelled_pairs: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of ``score`` against ``is_similar``.

    Returns one row per threshold, where ``level`` is its index in ``thresholds``.
    """
    thresholds_met_sql = " + ".join(
        f"if(score >= {threshold}D, 1, 0)" for threshold in thresholds
    )
    outcomes = labelled_pairs.groupBy(
        "is_similar", F.expr(f"{thresholds_met_sql} AS n_reached")
    ).count()
    zero_count_row = labelled_pairs.sparkSession.sql(
        "SELECT true AS is_similar, 0 AS n_reached, 0L AS count"
    )
    conditions = {
        "tp": "predicted AND is_similar",
        "fp": "predicted AND NOT is_similar",
        "fn": "NOT predicted AND is_similar",
        "tn": "NOT predicted AND NOT is_similar",
    }
    n_lower = [
        sum(other < threshold for other in thresholds) for threshold in thresholds
    ]
    return (
        outcomes.unionByName(zero_count_row)
        .select("*", F.posexplode(F.lit(n_lower)).alias("level", "n_lower"))
        .selectExpr("*", "n_reached > n_lower AS predicted")
        .groupBy("level")
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS match_precision",
            "try_divide(tp, tp + fn) AS match_recall",
        )
    )
