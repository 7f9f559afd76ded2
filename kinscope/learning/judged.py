"""Similarity measures trained on labelled pairs (rows of ``id_a``, ``id_b`` and ``is_similar``)."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.vectors import dot_product, norm
from kinscope.kernels.matrices import flatten_values, list_starts_and_lengths
from kinscope.learning.passes import BlockedRows, warn_unconverged
from kinscope.operators.lookup import fits_broadcast, lookup_join
from kinscope.operators.packing import to_packed_vectors
from kinscope.operators.pair_scores import (
    filter_documents_in_pairs,
    join_pair_attributes,
)
from kinscope.operators.partitioning import spread
from kinscope.operators.vectorizers import field_lengths, tfidf
from kinscope.sources.collection import Collection
from kinscope.storage.scratch import materialize, scratch_table, store

# Training has converged when the relative loss improvement or the step size falls below its minimum.
_MIN_GAIN = 0.005
_MIN_STEP_LENGTH = 1e-3
# L2 penalty on the log-weights, which keeps fields with few labelled pairs near a weight of 1.
_RIDGE = 0.5
_MAX_STEP = 0.5


def _feature_vectors(collection: Collection) -> dict[str, DataFrame]:
    """Build the document vectors (entries or packed) whose cosine similarities are the model's features."""
    lengths = materialize(field_lengths(collection).where("weight > 0"))
    # A rare field occurs in few templates, so sharing it is a much stronger signal than sharing a title.
    rarity = lengths.groupBy("dim").agg(F.expr("1 / sqrt(count(*)) AS weight"))
    rare_fields = lookup_join(lengths.drop("weight"), rarity, "dim")
    return {
        "lengths": lengths,
        "rare_fields": rare_fields,
        "wording": tfidf(collection),
    }


def match_probabilities(collection: Collection, pairs: DataFrame) -> DataFrame:
    """Train on the labelled pairs and predict the ``probability`` that each unlabelled pair is similar.

    Fits a logistic regression on three cosine similarities plus the maximum of the template
    (``rare_fields``) and ``wording`` similarities, since either alone implies a match. Pairs need a
    unique ``judgment_id``; pairs that reference an unknown document are dropped. Word and field
    frequencies come from the whole collection, so a pair's features do not depend on the other pairs.
    """
    doc_ids = store(filter_documents_in_pairs(collection.documents.select("id"), pairs))
    feature_vectors = _feature_vectors(collection)
    documents = doc_ids.frame
    for name, entries in feature_vectors.items():
        # If there are too many ids to broadcast, filter in the join below, which shuffles whole vectors, not entries.
        selected_entries = (
            lookup_join(entries, doc_ids, "id", "semi")
            if fits_broadcast(doc_ids)
            else entries
        )
        vectors = to_packed_vectors(selected_entries).selectExpr(
            "id", f"struct(dims, weights) AS {name}"
        )
        documents = documents.join(vectors, "id", "left")
    pair_features = join_pair_attributes(
        spread(pairs, "judgment_id"), documents, "inner"
    )
    for name in feature_vectors:
        a, b = f"{name}_a", f"{name}_b"
        dot = dot_product(f"{a}.dims", f"{a}.weights", f"{b}.dims", f"{b}.weights")
        cosine = F.try_divide(dot, norm(f"{a}.weights") * norm(f"{b}.weights"))
        pair_features = pair_features.withColumn(name, F.coalesce(cosine, F.lit(0.0)))
    features = F.array(*feature_vectors, F.greatest("rare_fields", "wording")).alias(
        "features"
    )
    examples = store(
        pair_features.select(*pairs.columns, features),
        similar_share="avg(int(is_similar))",
    )

    unlabelled = examples.frame.where("is_similar IS NULL")
    base_rate = examples.metrics["similar_share"]
    if base_rate in (None, 0, 1):
        return unlabelled.select(
            *pairs.columns,
            F.lit(0.5 if base_rate is None else base_rate).alias("probability"),
        )
    labelled = examples.frame.where("is_similar IS NOT NULL").select(
        array_to_vector("features").alias("features"),
        F.expr("double(is_similar) AS label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(labelled)
    log_odds = sum(
        F.get("features", i) * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return unlabelled.select(
        *pairs.columns,
        (1 / (1 + F.exp(-log_odds - model.intercept))).alias("probability"),
    )


def learn_field_weights(
    collection: Collection, labelled: DataFrame, max_passes: int = 100
) -> DataFrame:
    """Learn a ``weight`` for each ``field_name`` in the collection so that weighted cosines fit the labels.

    Minimizes the squared error with damped Gauss-Newton steps on the log-weights, one pass over the
    pairs per step. A step that does not reduce the loss is retried at half the step size. Fields in no
    labelled pair keep a weight of 1. Warns if training has not converged after ``max_passes``.
    """
    targets = labelled.groupBy("id_a", "id_b").agg(
        F.expr("count(*) AS n"), F.expr("avg(int(is_similar)) AS target")
    )
    training_collection = replace(
        collection, documents=filter_documents_in_pairs(collection.documents, labelled)
    )
    aligned_entries_sql = """map_entries(map_zip_with(
        map_from_arrays(dims_a, weights_a),
        map_from_arrays(dims_b, weights_b),
        (dim, a, b) -> struct(coalesce(a, 0) AS a, coalesce(b, 0) AS b)))"""
    examples = BlockedRows(
        join_pair_attributes(
            targets, to_packed_vectors(field_lengths(training_collection)), "inner"
        )
        .selectExpr("id_a", "id_b", "n", "target", f"{aligned_entries_sql} AS entries")
        .selectExpr(
            "* EXCEPT (entries)",
            "entries.key AS dims",
            "entries.value.a AS a",
            "entries.value.b AS b",
        ),
        "id_a",
        "id_b",
    )

    def evaluate(log_weights: DataFrame) -> tuple[float, DataFrame]:
        """Return the regularized loss and a DataFrame of each field's ``log_weight`` and proposed ``step``."""
        stats_schema = ", ".join(
            f"{name} double" for name in ("log_weight", "error", "slope", "curvature")
        )
        partial_stats = examples.apply(
            log_weights, _block_fit, f"dim string, {stats_schema}"
        )
        step_sql = (
            f"-(sum(slope) + {_RIDGE} * log_weight) / (sum(curvature) + {_RIDGE})"
        )
        fields = partial_stats.groupBy("dim", "log_weight").agg(
            F.expr("sum(error) AS error"),
            F.expr(f"greatest(-{_MAX_STEP}, least({_MAX_STEP}, {step_sql})) AS step"),
        )
        stored = store(
            fields,
            scratch_table,
            loss=f"coalesce(sum(error + {_RIDGE} * log_weight * log_weight), 0)",
        )
        return stored.metrics["loss"], stored.frame

    (loss, model), step_size = (
        evaluate(examples.dimensions().selectExpr("dim", "0D AS log_weight")),
        1.0,
    )
    for _ in range(max_passes):
        new_loss, new_model = evaluate(
            model.selectExpr("dim", f"log_weight + {step_size}D * step AS log_weight")
        )
        gain = loss - new_loss
        loss, model, step_size = (
            (new_loss, new_model, step_size)
            if gain > 0
            else (loss, model, step_size / 2)
        )
        if 0 <= gain <= _MIN_GAIN * loss or step_size < _MIN_STEP_LENGTH:
            break
    else:
        warn_unconverged("the field weights", max_passes)
    field_weights = model.selectExpr("dim AS field_name", "exp(log_weight) AS weight")
    return (
        collection.fields.select("field_name")
        .distinct()
        .join(field_weights, "field_name", "left")
        .fillna(1.0)
    )


def _block_fit(pairs: pa.Table, fields: pa.Table, field: np.ndarray) -> pa.Table:
    """Compute half the gradient (``slope``) and half the approximate Hessian diagonal (``curvature``) per field.

    Each pair's squared error is attributed to its first field.
    """
    starts, lengths = list_starts_and_lengths(pairs["dims"])

    def repeat_per_entry(pair_values: np.ndarray) -> np.ndarray:
        return np.repeat(pair_values, lengths)

    def weight_and_normalize(column: str) -> np.ndarray:
        weighted = (
            flatten_values(pairs[column])
            * np.exp(fields["log_weight"].to_numpy())[field]
        )
        return weighted / repeat_per_entry(
            np.sqrt(np.add.reduceat(weighted**2, starts))
        )

    a = weight_and_normalize("a")
    b = weight_and_normalize("b")
    n = pairs["n"].to_numpy()
    cosine = np.add.reduceat(a * b, starts)
    residual = cosine - pairs["target"].to_numpy()
    jacobian = 2 * a * b - repeat_per_entry(cosine) * (a**2 + b**2)
    return pa.table(
        {
            "dim": fields["dim"],
            "log_weight": fields["log_weight"],
            "error": np.bincount(field[starts], n * residual**2, len(fields)),
            "slope": np.bincount(
                field, repeat_per_entry(n * residual) * jacobian, len(fields)
            ),
            "curvature": np.bincount(
                field, repeat_per_entry(n) * jacobian**2, len(fields)
            ),
        }
    )
