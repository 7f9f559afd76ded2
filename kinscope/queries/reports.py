"""Pairwise similarity reports for choosing a threshold or vectorizer."""

from pyspark.sql import DataFrame, SparkSession

from kinscope.functions.scores import min_score_for_threshold
from kinscope.operators.copies import DuplicateGroups
from kinscope.operators.counting import (
    agreement_counts,
    label_affinity,
    match_counts,
    threshold_stats,
)
from kinscope.operators.dense_join import dense_match_counts, dense_pair_count
from kinscope.operators.distribution import score_histogram
from kinscope.operators.packing import materialize_vectors
from kinscope.operators.pair_scores import confusion_counts, score_pairs
from kinscope.operators.vectorizers import dense_lengths, field_lengths, term_counts
from kinscope.queries.inputs import (
    ROUNDED_THRESHOLD,
    THRESHOLD,
    load_index_vectors,
    level_label,
    load_record_vectors,
)
from kinscope.sources.collection import read_index
from kinscope.sources.tables import read_table


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching pairs and documents at each of five thresholds."""
    percents = (80, 85, 90, 95, 99)
    thresholds = [min_score_for_threshold(percent / 100) for percent in percents]
    stats = threshold_stats(load_index_vectors(spark, data_dir), thresholds)
    return stats.select(
        level_label(percents, "threshold_pct"), "n_pairs", "n_docs", "max_neighbours"
    )


def judged_threshold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the default score on labelled pairs at thresholds from 5% to 95%."""
    percents = range(5, 100, 5)
    judgments = read_table(spark, data_dir, "pair_judgments").where(
        "is_similar IS NOT NULL"
    )
    scored = score_pairs(
        judgments, read_index(spark, data_dir), field_lengths, known_only=True
    )
    counts = confusion_counts(
        scored, [min_score_for_threshold(percent / 100) for percent in percents]
    )
    return counts.select(level_label(percents, "threshold_pct"), "*").drop("level")


def all_pairs_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 100-bin histogram of cosine similarity over all pairs of typed records."""
    return score_histogram(load_record_vectors(spark, data_dir), bins=100)


def record_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per row in a table with too many similar pairs to materialize."""
    vectors = dense_lengths(read_table(spark, data_dir, "documents"), "doc_id AS id")
    return dense_match_counts(vectors, ROUNDED_THRESHOLD).withColumnRenamed(
        "id", "doc_id"
    )


def document_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of pairs a run on ``documents`` would write at threshold 0.9999."""
    vectors = dense_lengths(read_table(spark, data_dir, "documents"), "doc_id AS id")
    return dense_pair_count(vectors, 0.9999)


def customer_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact pair count at threshold 0.999 for ``customer``, whose short values give few distinct vectors."""
    vectors = dense_lengths(read_table(spark, data_dir, "customer"), "c_custkey AS id")
    return dense_pair_count(vectors, 0.999)


def vectorizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs that match by field length only, by term frequency only, or by both."""
    index = read_index(spark, data_dir)
    counts = agreement_counts(
        materialize_vectors(field_lengths(index)),
        materialize_vectors(term_counts(index)),
        ROUNDED_THRESHOLD,
    )
    count_exprs = {
        "both": "n_both",
        "length_only": "n_first - n_both",
        "text_only": "n_second - n_both",
    }
    structs_sql = ", ".join(
        f"struct('{name}' AS found_by, coalesce(sum({expr}), 0) DIV 2 AS n_pairs, count_if({expr} > 0) AS n_docs)"
        for name, expr in count_exprs.items()
    )
    return counts.selectExpr(f"inline(array({structs_sql}))")


def host_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate similar pairs by host pair to identify shared templates and mirrors."""
    docs_with_host = (
        read_index(spark, data_dir).where("host IS NOT NULL").keeping("host")
    )
    return label_affinity(
        materialize_vectors(field_lengths(docs_with_host)), "host", THRESHOLD
    )


def unmatched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that appear in no similar pair, with the reason: ``zero_vector`` or ``no_match``."""
    counts = match_counts(
        DuplicateGroups(load_index_vectors(spark, data_dir)), THRESHOLD
    ).select("id", "n_partners")
    return (
        read_table(spark, data_dir, "index_docs")
        .join(counts, "id", "left")
        .where("coalesce(n_partners, 0) = 0")
        .selectExpr(
            "id", "host", "nvl2(n_partners, 'no_match', 'zero_vector') AS reason"
        )
    )
