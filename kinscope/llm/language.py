"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are interleaved, with one bit per language in each slot, so three probes return a bitmask of all
languages that contain an n-gram. A text's score for a language is the fraction of its n-grams found
in that language's filter, corrected for the filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinscope.functions.values import quoted
from kinscope.llm.batches import (
    make_arrow_udf,
    in_sample,
    limit_batch_size,
    lengths_to_offsets,
    slices,
    temp_column_name,
    struct_array,
    clean_text,
    with_struct_fields,
)
from kinscope.llm.words import NOT_LETTERS, SPACE, code_points, extend_hash, split_words
from kinscope.operators.lookup import with_group_aggregates
from kinscope.storage.scratch import scratch_table

UNDETERMINED = "und"

MAX_ORDER = 4
# An n-gram is characteristic of a language if its relative frequency is at least MIN_FREQUENCY (which caps them
# at 100,000 per language) and it is at most MAX_FREQUENCY_RATIO times as frequent in any other language.
MIN_FREQUENCY = 1e-5
MAX_FREQUENCY_RATIO = 3
SLOT_BITS = 20
PROBES = 3
# The filters take 128 KiB per language.
MAX_LANGUAGES = 512

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("lang_score", pa.float64())])


def _normalize_words(
    words: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase each word, prefix it with a space, and replace everything but letters and marks with spaces.

    Returns the code points, the offset of each word's leading space, and a mask of words containing a letter.
    """
    points, lengths = code_points(pc.binary_join_element_wise("", words, " "))
    alphabet = np.flatnonzero(np.bincount(points))
    categories = np.array([category(chr(point))[0] for point in alphabet], dtype=str)
    folded = np.full(points.max(initial=0) + 1, SPACE, np.uint64)
    is_letter = np.zeros(points.max(initial=0) + 1, bool)
    word_chars = alphabet[(categories == "L") | (categories == "M")]
    folded[word_chars] = [ord(chr(point).lower()[0]) for point in word_chars]
    is_letter[alphabet[categories == "L"]] = True
    starts = lengths_to_offsets(lengths)[:-1]
    padded = np.concatenate([folded[points], np.full(MAX_ORDER, SPACE, np.uint64)])
    return padded, starts, np.logical_or.reduceat(is_letter[points], starts)


def _ngram_hashes(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram hash at every position and a mask of n-grams within a single padded word."""
    size = len(points) - MAX_ORDER
    in_word = points != SPACE
    hashes, valid = np.uint64(0), np.ones(size, bool)
    for order in range(1, MAX_ORDER + 1):
        hashes = extend_hash(hashes, points[order - 1 : order - 1 + size])
        if order > 2:
            valid = valid & in_word[order - 2 : order - 2 + size]
        yield hashes.view(np.int64), (
            valid
            if order > 2
            else in_word[:size] | in_word[order - 1 : order - 1 + size]
        )


def _probe_shifts() -> list[int]:
    """Return the bit shift for each probe, so that each derives its slot from different bits of the hash."""
    return [64 - SLOT_BITS * (probe + 1) for probe in range(PROBES)]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, ordered from the most to the least common language.

    ``slices[p, s]`` holds the bits of languages ``8p`` to ``8p + 7`` in slot ``s``.
    """

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, hashes: np.ndarray, plane: int) -> np.ndarray:
        """Return a membership bitmask for each n-gram, covering the eight languages in ``plane``."""
        mask, *others = (
            self.slices[plane].take(hashes >> shift & (1 << SLOT_BITS) - 1)
            for shift in _probe_shifts()
        )
        for other in others:
            mask &= other
        return mask

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's language and score. Words are deduplicated within the batch before probing."""
        tokenized = split_words(texts, NOT_LETTERS)
        word_ids, vocabulary = tokenized.numbered()
        points, starts, has_letter = _normalize_words(vocabulary)
        ngrams = list(_ngram_hashes(points))
        has_words = tokenized.counts > 0

        def sum_per_text(per_word: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(texts), np.int64)
            sums[has_words] = np.add.reduceat(
                per_word.take(word_ids),
                tokenized.bounds[:-1][has_words],
                dtype=np.int64,
            )
            return sums

        def popcount(bits: Iterator[np.ndarray]) -> np.ndarray:
            return sum_per_text(np.add.reduceat(sum(bits), starts, dtype=np.int32))

        ngram_totals = np.maximum(
            popcount(valid.view(np.uint8) for _, valid in ngrams), 1
        )
        best_lang = np.full(len(texts), -1)
        best_score = np.full(len(texts), -np.inf)
        for plane in range(len(self.slices)):
            masks = [self.masks(hashes, plane) * valid for hashes, valid in ngrams]
            for bit, fp_rate in enumerate(
                self.false_positive_rates[8 * plane : 8 * plane + 8]
            ):
                score = (
                    popcount(mask >> bit & 1 for mask in masks) / ngram_totals - fp_rate
                ) / (1 - fp_rate)
                best_lang[score > best_score] = 8 * plane + bit
                best_score = np.maximum(score, best_score)
        best_lang[sum_per_text(has_letter) == 0] = -1
        labels = np.array([*self.languages, UNDETERMINED], dtype=object)
        return struct_array(
            _PREDICTION_TYPE,
            labels[best_lang],
            np.where(best_lang < 0, 0, best_score.clip(0, 1)),
        )


def _ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in slices(batch)):
        for language in chunk["language"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["language"], language))
            word_ids, vocabulary = split_words(texts, NOT_LETTERS).numbered()
            points, starts, _ = _normalize_words(vocabulary)
            weights = np.repeat(
                np.bincount(word_ids), np.diff(starts, append=len(points) - MAX_ORDER)
            )
            for hashes, valid in _ngram_hashes(points):
                ngrams = pa.table({"ngram": hashes[valid], "uses": weights[valid]})
                counts = ngrams.group_by("ngram", use_threads=False).aggregate(
                    [("uses", "sum")]
                )
                columns = {"ngram": counts["ngram"], "uses": counts["uses_sum"]}
                yield from pa.table(
                    {"language": pa.repeat(language, len(counts)), **columns}
                ).to_batches()


def fit_language_filters(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    documents_per_language: int = 5000,
) -> LanguageFilters:
    """Fit a Bloom filter for each language on a sample of about ``documents_per_language`` full texts.

    The sample is deduplicated, so repeated texts neither inflate it nor skew a language's frequencies.
    Rows with a null or ``und`` label and null texts contribute no n-grams. If there are no other rows,
    the filters are empty. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    label = F.col(quoted(language_column)).cast("string")
    labelled = docs.select(label.alias("name"), clean_text(text_column).alias("text"))
    labelled = labelled.where(F.col("name") != UNDETERMINED)
    doc_counts = (
        labelled.groupBy("name")
        .count()
        .orderBy(F.desc("count"), "name")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    labels = tuple(name for name, _ in doc_counts)
    planes = np.zeros((-(-len(labels) // 8), 1 << SLOT_BITS), np.uint8)
    if labels:
        indexed = labelled.select(
            (F.array_position(F.lit(list(labels)), F.col("name")) - 1).alias(
                "language"
            ),
            "text",
        )
        sample_rates = F.lit(
            [documents_per_language / count for _, count in doc_counts]
        )
        sample = indexed.where(
            in_sample(sample_rates[F.col("language").cast("int")], "text")
        ).distinct()
        bits = _filter_bits(sample).toArrow()
        planes.ravel()[bits["place"].to_numpy()] = bits["mask"].to_numpy()
    fill_ratios = [
        (planes[lang_idx // 8] >> lang_idx % 8 & 1).mean()
        for lang_idx in range(len(labels))
    ]
    return LanguageFilters(labels, planes, np.array(fill_ratios) ** PROBES)


def _filter_bits(sample: DataFrame) -> DataFrame:
    """Compute the ``mask`` for each ``place`` (flat index into the slices) set by a characteristic n-gram."""
    limit_batch_size(sample.sparkSession)
    counts = sample.mapInArrow(
        _ngram_counts, "language bigint, ngram bigint, uses bigint"
    )
    counts = scratch_table(
        counts.groupBy("language", "ngram").agg(F.expr("sum(uses) AS uses"))
    )
    slot_exprs = ", ".join(
        f"shiftright(ngram, {shift}) & {(1 << SLOT_BITS) - 1}"
        for shift in _probe_shifts()
    )
    return (
        with_group_aggregates(counts, "language", total="sum(uses)")
        .selectExpr("language", "ngram", "uses / total AS frequency")
        .where(F.col("frequency") >= MIN_FREQUENCY)
        .selectExpr("*", "max(frequency) OVER (PARTITION BY ngram) AS highest")
        .where(f"frequency * {MAX_FREQUENCY_RATIO} >= highest")
        .selectExpr("language", f"explode(array({slot_exprs})) AS slot")
        .groupBy(F.expr(f"int(shiftleft(language div 8, {SLOT_BITS}) + slot) AS place"))
        .agg(F.expr("smallint(bit_or(shiftleft(1, int(language % 8)))) AS mask"))
    )


def _prediction(docs: DataFrame, filters: LanguageFilters, text_column: str) -> Column:
    return make_arrow_udf(docs.sparkSession, filters.predict, _PREDICTION_TYPE)(
        clean_text(text_column)
    )


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the fraction of the full text's n-grams characteristic of that language.

    Ties go to the language with more training rows. Returns ``und`` with score 0 if the text is null
    or has no letters, or if the filters contain no languages. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten. Requires no shuffle.
    """
    return with_struct_fields(docs, _prediction(docs, filters, text_column))


def filter_known_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    text_column: str = "text",
    min_score: float = 0.15,
) -> DataFrame:
    """Keep the rows with a detected language scoring at least ``min_score``, leaving the columns unchanged.

    If the filters contain no languages, only rows whose text is null or has no letters are dropped.
    """
    if not filters.languages:
        return docs.where(clean_text(text_column).rlike(r"\p{L}"))
    pred_col = temp_column_name()
    is_known = (F.col(pred_col).lang_pred != UNDETERMINED) & (
        F.col(pred_col).lang_score >= min_score
    )
    return (
        docs.withColumn(pred_col, _prediction(docs, filters, text_column))
        .where(is_known)
        .drop(pred_col)
    )
