"""Train a toxicity lexicon and its weights from labelled documents.

Spark computes per-class document frequencies for every word and word prefix. From the terms that occur
almost only in toxic texts, greedy set cover selects a few that cover those texts, which excludes words
that merely appear in a heavily duplicated one. A final pass calibrates the misspelling and context weights.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.functions.values import quoted
from kinscope.llm.batches import (
    make_arrow_udf,
    in_sample,
    limit_batch_size,
    lengths_to_offsets,
    slices,
    clean_text,
)
from kinscope.llm.lexicon import MAX_TERM_LENGTH, Term, Trie
from kinscope.llm.toxicity import Hit, ToxicityModel, lexicon_words
from kinscope.operators.lookup import lookup_join
from kinscope.operators.partitioning import choose_task_count
from kinscope.storage.scratch import scratch_table, store

STEM_LENGTHS = range(4, 9)
MIN_TOXIC_TEXTS = 3
MIN_PRECISION = 0.7
# A candidate is redundant if at least this fraction of its toxic texts also contain one selected term.
COOCCURRENCE_THRESHOLD = 0.95
# Prior assumptions: abusive terms are rare among words, and nearly all texts containing one are toxic.
PRIOR_ODDS = 1e-3
ABUSIVE_PRECISION = 0.95
# If a term's fuzzy matches are abusive less often than this, they are ordinary words and are not matched.
MIN_MISSPELLED = 0.1
# Pseudo-count, in texts, given to a context's initial weight.
CONTEXT_PRIOR_TEXTS = 5

_STEM_MARK = "*"
_BACKGROUND = "background"
_EVIDENCE_TYPE = pa.list_(
    pa.struct([("weight_name", pa.string()), ("share", pa.float64())])
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    known_terms: Sequence[Term] = (),
    examples_per_class: int = 8000,
) -> ToxicityModel:
    """Fit a model on the full texts of about ``examples_per_class`` documents per class (toxic and clean).

    ``labels`` holds the id and a label, where 0 means clean. Null labels and ids are ignored. Duplicate
    ids or texts count once, as toxic if any of their labels is toxic. ``known_terms`` are added to the
    learned terms; without any labelled text they are the model's only terms.
    """
    any_toxic = F.max(F.col(quoted(label_column)).cast("boolean")).alias("toxic")
    doc_labels = (
        labels.groupBy(F.col(quoted(id_column)).alias("id")).agg(any_toxic).dropna()
    )
    doc_labels = store(doc_labels, scratch_table, toxic_rows="count_if(toxic)")
    class_sizes = (
        doc_labels.metrics["toxic_rows"],
        doc_labels.rows - doc_labels.metrics["toxic_rows"],
    )
    toxic_rate, clean_rate = (
        min(1.0, examples_per_class / max(size, 1)) for size in class_sizes
    )
    sampled_df = doc_labels.frame.where(
        in_sample(F.when(F.col("toxic"), toxic_rate).otherwise(clean_rate), "id")
    )
    texts_df = lookup_join(
        docs.select(
            F.col(quoted(id_column)).alias("id"), clean_text(text_column).alias("text")
        ),
        sampled_df,
        "id",
    )
    deduped_df = texts_df.groupBy("text").agg(F.expr("max(toxic) AS toxic"))
    deduped_df = deduped_df.repartition(
        choose_task_count(docs.sparkSession, examples_per_class / 500), "text"
    )
    examples = store(
        deduped_df, scratch_table, toxic_share="(count_if(toxic) + 1) / (count(*) + 2)"
    )
    clean_weight = toxic_rate / clean_rate
    candidates = _candidates(examples.frame, clean_weight)
    learned_terms = _greedy_cover(
        examples.frame, candidates, clean_weight, examples.metrics["toxic_share"]
    )
    return _calibrate_model(
        ToxicityModel((*known_terms, *learned_terms)), examples.frame, clean_weight
    )


def _term_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the terms and distinct (text id, term id) pairs, for whole words and then for each stem length."""
    words = lexicon_words(texts)
    word_ids, vocabulary = words.numbered()
    vocabulary = pc.utf8_lower(vocabulary)
    word_pairs = _distinct(words.text_numbers << 32 | word_ids)
    for length in (None, *STEM_LENGTHS):
        if length:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary, 0, length), "", _STEM_MARK
            )
            forms = pc.if_else(
                pc.greater_equal(pc.utf8_length(vocabulary), length), stems, None
            )
        else:
            forms = pc.if_else(
                pc.less_equal(pc.utf8_length(vocabulary), MAX_TERM_LENGTH),
                vocabulary,
                None,
            )
        terms = forms.dictionary_encode()
        term_ids = terms.indices.fill_null(-1).to_numpy()[word_pairs & 0xFFFFFFFF]
        term_pairs = _distinct((word_pairs >> 32 << 32 | term_ids)[term_ids >= 0])
        yield terms.dictionary, term_pairs >> 32, term_pairs & 0xFFFFFFFF


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def _candidates(examples: DataFrame, clean_weight: float) -> pa.Table:
    """Return each candidate ``term`` with its ``toxic`` and ``clean`` text counts.

    Whole words sort first, followed by stems from longest to shortest.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
            for terms, text_ids, term_ids in _term_occurrences(chunk["text"]):
                clean_counts, toxic_counts = (
                    np.bincount(
                        2 * term_ids + is_toxic[text_ids], minlength=2 * len(terms)
                    )
                    .reshape(-1, 2)
                    .T
                )
                yield pa.record_batch(
                    {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
                )

    limit_batch_size(examples.sparkSession)
    return (
        examples.mapInArrow(count_terms, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.expr("sum(toxic) AS toxic"), F.expr("sum(clean) AS clean"))
        .where(
            f"toxic >= {MIN_TOXIC_TEXTS} AND toxic >= {MIN_PRECISION}D * (toxic + clean * {clean_weight}D)"
        )
        .withColumns(
            {"is_stem": F.col("term").endswith(_STEM_MARK), "length": F.length("term")}
        )
        .toArrow()
        .sort_by(
            [("is_stem", "ascending"), ("length", "descending"), ("term", "ascending")]
        )
    )


def _greedy_cover(
    examples: DataFrame,
    candidates: pa.Table,
    clean_weight: float,
    toxic_fraction: float,
) -> Iterator[Term]:
    """Repeatedly select the highest-gain candidate, reducing the residual weight of its texts by a third.

    Only texts not covered by an earlier selection can offset a candidate's occurrences in clean texts.
    """
    candidate_terms = candidates["term"].combine_chunks()
    if not len(candidate_terms):
        return

    def find_candidate_ids(texts: pa.Array) -> pa.Array:
        keys = np.concatenate(
            [
                rows << 32
                | pc.index_in(terms, candidate_terms)
                .fill_null(-1)
                .to_numpy()[term_indices]
                for terms, rows, term_indices in _term_occurrences(texts)
            ]
        )
        keys = np.sort(keys[keys >= 0])
        offsets = lengths_to_offsets(np.bincount(keys >> 32, minlength=len(texts)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), keys.astype(np.int32))

    candidates_udf = make_arrow_udf(
        examples.sparkSession, find_candidate_ids, pa.list_(pa.int32())
    )
    occurrences = (
        examples.where("toxic")
        .select(candidates_udf("text"))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    text_ids = occurrences.value_parent_indices().to_numpy()
    term_ids = occurrences.flatten().to_numpy()
    spellings = np.strings.rstrip(np.array(candidate_terms.to_pylist()), _STEM_MARK)
    clean_counts = candidates["clean"].to_numpy()
    residuals = np.ones(len(occurrences))
    while True:
        gains = (
            np.bincount(term_ids, residuals[text_ids], len(candidate_terms))
            - clean_counts * clean_weight
        )
        gains[
            np.bincount(term_ids, residuals[text_ids] == 1, len(candidate_terms))
            < clean_counts * clean_weight
        ] = 0
        if gains[best := gains.round(9).argmax()] < 1:
            return
        covered_ids = text_ids[term_ids == best]
        spelling = str(spellings[best])
        strength = _term_strength(
            len(covered_ids), int(clean_counts[best]), clean_weight, toxic_fraction
        )
        yield Term(spelling, candidate_terms[best].as_py() != spelling, strength)
        residuals[covered_ids] *= 2 / 3
        is_prefix_match = np.strings.startswith(
            spellings, spelling
        ) | np.strings.startswith(spelling, spellings)
        is_covered = np.isin(text_ids, covered_ids)
        is_redundant = np.bincount(
            term_ids, is_covered
        ) >= COOCCURRENCE_THRESHOLD * np.bincount(term_ids)
        keep_mask = ~(is_prefix_match[term_ids] & is_covered | is_redundant[term_ids])
        text_ids = text_ids[keep_mask]
        term_ids = term_ids[keep_mask]


def _term_strength(
    toxic_count: int, clean_count: int, clean_weight: float, toxic_fraction: float
) -> float:
    """Return a term's precision times the posterior probability that it is abusive, not in toxic texts by chance."""
    log_odds = (
        math.log(PRIOR_ODDS)
        + toxic_count * math.log(ABUSIVE_PRECISION / toxic_fraction)
        + clean_count * math.log((1 - ABUSIVE_PRECISION) / (1 - toxic_fraction))
    )
    return (
        toxic_count
        / (toxic_count + clean_count * clean_weight + 0.5)
        * (1 + math.tanh(log_odds / 2))
        / 2
    )


def _calibrate_model(
    model: ToxicityModel, examples: DataFrame, clean_weight: float
) -> ToxicityModel:
    """Calibrate the model's weights against the labels, using the initial weights as priors.

    A text with an exact term match is evidence for its highest-weighted context. Any other text is
    evidence for the background score and for the misspelling weights of its fuzzy matches.
    """
    trie = Trie(model.terms)

    def get_text_evidence(hits: list[Hit]) -> list[tuple[str, float]]:
        if evidence := model.evidence(hit for hit in hits if not hit.edits):
            context = max(evidence, key=model.context_weights.get)
            return [(context, evidence[context])]
        return [(name, 1.0) for name in {_BACKGROUND, *(str(hit.term) for hit in hits)}]

    def get_batch_evidence(texts: pa.Array) -> pa.Array:
        return pa.array(map(get_text_evidence, model.hits(texts, trie)), _EVIDENCE_TYPE)

    totals_df = (
        examples.withColumn(
            "vouchers",
            make_arrow_udf(examples.sparkSession, get_batch_evidence, _EVIDENCE_TYPE)(
                "text"
            ),
        )
        .selectExpr("toxic", "inline(vouchers)")
        .groupBy("weight_name")
        .agg(
            F.expr("sum(if(toxic, share, 0))"),
            F.expr(f"sum(share * if(toxic, 1, {clean_weight}D))"),
        )
    )
    weighted_counts = {
        name: (toxic_count, total_count)
        for name, toxic_count, total_count in totals_df.collect()
    }

    def estimate_weight(name: str, prior: float, pseudo_count: int = 1) -> float:
        toxic_count, total_count = weighted_counts.get(name, (0, 0))
        return (toxic_count + prior * pseudo_count) / (total_count + pseudo_count)

    fuzzy_weights = [
        estimate_weight(str(term_id), term.misspelled)
        for term_id, term in enumerate(model.terms)
    ]
    return replace(
        model,
        terms=tuple(
            term._replace(misspelled=weight * (weight >= MIN_MISSPELLED))
            for term, weight in zip(model.terms, fuzzy_weights)
        ),
        context_weights={
            name: estimate_weight(name, weight, CONTEXT_PRIOR_TEXTS)
            for name, weight in model.context_weights.items()
        },
        background=estimate_weight(_BACKGROUND, 0.0),
    )
