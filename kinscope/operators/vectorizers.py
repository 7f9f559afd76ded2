"""Vectorizers and the registry that jobs use to look them up.

A vectorizer converts a ``Collection`` into sparse vectors that keep its key columns, in either format of
``operators.packing``. The entry format is the easier one to produce: ``dim`` (a string or number) and
``weight``, with at most one row per document and dimension.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinscope.functions.text import tokens, total_length
from kinscope.functions.values import has_text_form, quoted, value_length
from kinscope.kernels.matrices import flatten_values, ragged_column
from kinscope.operators.lookup import (
    fits_broadcast,
    select_broadcastable_subset,
    lookup_join,
)
from kinscope.operators.packing import to_entries
from kinscope.operators.partitioning import repartition_for_explode
from kinscope.operators.registry import Registry
from kinscope.sources.collection import ROW_KEY, Collection
from kinscope.sources.selection import searchable_text
from kinscope.sources.vectors import given_vectors
from kinscope.storage.scratch import store

Vectorizer = Callable[[Collection], DataFrame]


def column_lengths(records: DataFrame) -> dict[str, Column]:
    """Return a length expression for each column that has a text representation."""
    return {
        field.name: value_length(F.col(quoted(field.name)), field.dataType)
        for field in records.schema
        if field.name != ROW_KEY and has_text_form(field.dataType)
    }


def dense_lengths(records: DataFrame, *keys: str) -> DataFrame:
    """Select the ``keys`` expressions and the field lengths of typed records as a dense ``weights`` array."""
    weights = (
        F.array(*column_lengths(records).values())
        .cast("array<double>")
        .alias("weights")
    )
    return records.select(*map(F.expr, keys), weights)


def field_lengths(collection: Collection) -> DataFrame:
    """Build vectors with one dimension per field, weighted by the total length of its values.

    Documents generated by the same tool or template score as similar, regardless of their content.
    """
    if "doc_fields" in collection.documents.columns:
        entries = collection.stored_fields().withColumn(
            "length", total_length("field_values")
        )
    else:
        lengths = column_lengths(collection.documents)
        lengths_by_field = F.map_from_arrays(
            F.lit(list(lengths)), F.array(*lengths.values())
        )
        exploded = F.explode(lengths_by_field).alias("field_name", "length")
        entries = collection.known(collection.rows().select(*collection.keys, exploded))
    return entries.selectExpr(
        *collection.keys, "field_name AS dim", "double(length) AS weight"
    )


def count_words(df: DataFrame, keys: Sequence[str], words: Column) -> DataFrame:
    """Build packed vectors that count the occurrences of each value in a row's ``words`` array.

    Counts come from run-length encoding the sorted array, which avoids shuffling individual words.
    """
    # Spark may evaluate this before the filter below, so it must also handle an empty array.
    run_ends = "filter(sequence(0, size(words)), n -> n > 0 AND NOT get(words, n) <=> get(words, n - 1))"
    # Use a generator instead of a projection so that the filter does not recompute the array.
    return (
        df.select(*keys, F.explode_outer(F.array(F.sort_array(words))).alias("words"))
        .where("size(words) > 0")
        .selectExpr("*", f"{run_ends} AS ends")
        .selectExpr(
            *keys,
            "transform(ends, n -> words[n - 1]) AS dims",
            "transform(ends, (n, run) -> double(n - if(run = 0, 0, ends[run - 1]))) AS weights",
        )
    )


def term_counts(collection: Collection) -> DataFrame:
    """Build term frequency vectors with one dimension per token of the searchable text."""
    return count_words(
        collection.rows(),
        collection.keys,
        tokens(searchable_text(collection.documents)),
    )


class _TokenFrequencies:
    """A collection's materialized term ``counts`` and the document frequency (``df``) of its shared tokens.

    ``common`` holds as many of the most frequent shared tokens as fit in a broadcast. If ``is_complete``
    is true, all other tokens have a ``df`` of 1.
    """

    def __init__(self, collection: Collection):
        self._keys = collection.keys
        self.counts = store(term_counts(collection))
        frequencies = (
            self.counts.frame.selectExpr("explode(dims) AS dim")
            .groupBy("dim")
            .agg(F.expr("count(*) AS df"))
        )
        self._shared = store(frequencies.where("df > 1"))
        self.is_complete = fits_broadcast(self._shared)
        self.common = (
            self._shared
            if self.is_complete
            else select_broadcastable_subset(self._shared, "df")
        )
        self.idf = f"ln({self.counts.rows}D / df)"

    def rare_entries(self) -> DataFrame:
        """Return the term count entries for tokens not in ``common``, with their ``df``."""
        rare = lookup_join(to_entries(self.counts.frame), self.common, "dim", "anti")
        return lookup_join(rare, self._shared, "dim", "left").fillna(1, ["df"])

    def by_document(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by document key, assuming they are about the same size as ``counts``."""
        return repartition_for_explode(replace(self.counts, frame=rows), *self._keys)


def term_statistics(collection: Collection) -> DataFrame:
    """Compute ``tf``, ``df`` and ``weight`` = tf * ln(N / df) for each document and ``token``.

    ``tf`` is the token's count in the document, ``df`` the number of documents containing it, and N the
    number of documents with any token. The output is partitioned by document. Frequencies of the most
    common tokens are broadcast, so only rare tokens are shuffled individually, regardless of vocabulary size.
    """
    keys = collection.keys
    frequencies = _TokenFrequencies(collection)
    counts = frequencies.counts.frame.selectExpr("*", "1L AS rare_df")
    if not frequencies.is_complete:
        rare = frequencies.rare_entries().selectExpr(
            *keys, "array(dim)", "array(weight)", "df"
        )
        # The full vectors still contain their rare tokens, which get a null frequency and are filtered out below.
        counts = frequencies.counts.frame.selectExpr(
            "*", "bigint(NULL) AS rare_df"
        ).union(rare)
    return (
        lookup_join(
            to_entries(frequencies.by_document(counts)),
            frequencies.common,
            "dim",
            "left",
        )
        .withColumn("df", F.coalesce("df", "rare_df"))
        .where("df IS NOT NULL")
        .selectExpr(
            *keys,
            "dim AS token",
            "bigint(weight) AS tf",
            "df",
            f"weight * {frequencies.idf} AS weight",
        )
    )


def tfidf(collection: Collection) -> DataFrame:
    """Build TF-IDF vectors with one dimension per token, weighted as in ``term_statistics``.

    Vectors are weighted map-side and stay packed. A shuffle is needed only to merge partial vectors,
    which come from tokens too rare for the broadcast or from rows with duplicate keys.
    """
    keys = collection.keys
    frequencies = _TokenFrequencies(collection)
    counts = frequencies.counts
    idf_factors = frequencies.common.frame.selectExpr(
        "dim", f"{frequencies.idf} AS factor"
    )
    weighted = _scale_weights(
        counts.frame,
        idf_factors,
        math.log(max(counts.rows, 1)) if frequencies.is_complete else 0.0,
    )
    if not frequencies.is_complete:
        rare = frequencies.rare_entries()
        weighted = weighted.union(
            rare.selectExpr(*keys, "array(dim)", f"array(weight * {frequencies.idf})")
        )
    elif counts.frame.groupBy(F.xxhash64(*keys)).count().where("count > 1").isEmpty():
        return weighted
    return (
        frequencies.by_document(weighted.where("weights[0] != 0"))
        .groupBy(F.xxhash64(*keys), *keys)
        .agg(
            F.expr(
                "sort_array(flatten(collect_list(arrays_zip(dims, weights)))) AS entries"
            )
        )
        .select(*keys, "entries.dims", "entries.weights")
    )


def _scale_weights(
    vectors: DataFrame, factors: DataFrame, default_factor: float
) -> DataFrame:
    """Multiply each packed weight by the ``factor`` for its ``dim``. ``factors`` must be small enough to broadcast."""
    broadcast_factors = vectors.sparkSession.sparkContext.broadcast(
        factors.toArrow().combine_chunks()
    )

    def scale_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor_values = np.append(
            broadcast_factors.value["factor"].to_numpy(), default_factor
        )
        for batch in batches:
            dims = pc.list_flatten(batch["dims"])
            factor_indices = (
                pc.index_in(dims, broadcast_factors.value["dim"])
                .fill_null(-1)
                .to_numpy()
            )
            weights = flatten_values(batch["weights"]) * factor_values[factor_indices]
            nonzero = np.flatnonzero(weights)
            lengths = np.bincount(
                pc.list_parent_indices(batch["dims"]).to_numpy()[nonzero],
                minlength=len(batch),
            )
            scaled = {
                "dims": ragged_column(lengths, dims.take(nonzero)),
                "weights": ragged_column(lengths, weights[nonzero]),
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | scaled
            ).filter(lengths > 0)

    return vectors.mapInArrow(scale_batches, vectors.schema.toNullable())


# Vectorizers whose output for a document does not depend on the rest of the collection.
PER_DOCUMENT_VECTORIZERS = frozenset([field_lengths, term_counts, given_vectors])

VECTORIZERS: Registry[Vectorizer] = Registry(
    "vectorizer", simple=field_lengths, tf=term_counts, tfidf=tfidf, given=given_vectors
)
