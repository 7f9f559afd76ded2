"""A naive Bayes classifier built from joins and aggregations, so neither model nor data is collected to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.operators.lookup import lookup_join
from kinscope.operators.ranking import top_n_per_group
from kinscope.storage.scratch import materialize, store

# Weight of a dimension's frequency within a label, relative to its frequency across all documents.
_SMOOTHING_STRENGTH = 20
# Log-odds are summed as integers, so identical vectors get identical scores regardless of summation order.
_LOG_SCALE = 1_000_000


def predict_labels(
    training_entries: DataFrame, labels: DataFrame, entries: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return ``id`` and the most likely ``label`` for each of ``ids``, based on its non-zero dimensions.

    ``training_entries`` holds vector entries with a ``label`` column, and ``labels`` has one row per
    training document. ``entries`` holds the vector entries of the documents to classify. Documents
    with no dimension seen in training fall back to the most frequent label.
    """
    label_counts = store(
        labels.groupBy("label").agg(F.expr("count(*) AS n_label")),
        n_docs="coalesce(sum(n_label), 0)",
        commonest="min(struct(-n_label, label)).label",
    )
    joint_counts = materialize(
        training_entries.where("weight != 0")
        .groupBy("dim", "label")
        .agg(F.expr("count(*) AS n"))
    )
    dim_counts = joint_counts.groupBy("dim").agg(F.expr("sum(n) AS n_dim"))
    lift = f"(n / n_label) / (n_dim / {label_counts.metrics['n_docs']})"
    model = lookup_join(
        lookup_join(joint_counts, label_counts, "label"), dim_counts, "dim"
    ).selectExpr(
        "dim",
        "label",
        f"bigint({_LOG_SCALE} * ln(n_label)) AS prior",
        f"bigint({_LOG_SCALE} * log1p({_SMOOTHING_STRENGTH} * {lift})) AS evidence",
    )
    scores = (
        lookup_join(entries.where("weight != 0"), model, "dim")
        .groupBy("id", "label")
        .agg(F.expr("max(prior) + sum(evidence) AS log_odds"))
    )
    predictions = top_n_per_group(scores, ["id"], [F.desc("log_odds"), "label"])
    label = F.coalesce("label", F.lit(label_counts.metrics["commonest"])).alias("label")
    return ids.join(predictions, "id", "left").select("id", label)
