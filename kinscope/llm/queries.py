"""Report queries that each apply one operator to a full corpus table.

Every query takes a SparkSession and the data directory. Large results, such as spans and token
ids, are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.llm.batches import make_arrow_udf
from kinscope.llm.bpe import Vocabulary, decode_tokens, encode_texts
from kinscope.llm.decontamination import find_contamination
from kinscope.llm.language import fit_language_filters, identify_language
from kinscope.llm.licenses import CORE_PHRASES, scan_licenses
from kinscope.llm.multi_index import nearest_neighbours
from kinscope.llm.near_duplicates import near_duplicate_groups
from kinscope.llm.secrets import PATTERN_KINDS, find_secrets
from kinscope.llm.tables import read_corpus_table
from kinscope.llm.templates import extract_main_text
from kinscope.llm.toxicity import score_toxicity
from kinscope.llm.toxicity_training import fit_toxicity
from kinscope.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from kinscope.operators.partitioning import spread

# The (verdict, host, path) rules applied by url_verdicts.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def _is_held_out(folds: int, fold: int) -> Column:
    """Flag documents in the fold held out from training. The flag is null if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 4-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.8
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest of known-pattern matches, plus all spans."""
    scanned_df = find_secrets(_read_documents(spark, data_dir), Vocabulary.load())
    counts = [
        F.expr(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PATTERN_KINDS
    ]
    pattern_spans = F.filter("secrets", lambda span: span.kind.isin(*PATTERN_KINDS))
    return scanned_df.select(
        "doc_id",
        *counts,
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's core license notices, all detected licenses, and a permissiveness ``score``."""
    core_notices = F.filter("notices", lambda notice: notice.phrase.isin(*CORE_PHRASES))
    return (
        scan_licenses(_read_documents(spark, data_dir))
        .withColumn("core", core_notices)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(core)) AS n_base",
            "array_min(core.word) AS first_word",
            "array_max(core.word) AS last_word",
            "array_join(sort_array(array_distinct(core.label)), ',') AS base_labels",
            "array_join(licenses, ',') AS labels",
            "freedom AS score",
        )
    )


def _ids_sha256(ids: pa.ListArray) -> pa.Array:
    values = ids.values.to_numpy().astype("<u4")
    digests = [
        hashlib.sha256(values[start:end]).hexdigest()
        for start, end in pairwise(ids.offsets.to_numpy())
    ]
    return pa.array(digests, pa.string())


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load()
    decoded_df = decode_tokens(
        encode_texts(_read_documents(spark, data_dir), vocabulary), vocabulary
    )
    return decoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        make_arrow_udf(spark, _ids_sha256, pa.string())("token_ids").alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES``. Pages matching no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, build_rule_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 20, find the 20 nearest of all embeddings by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), count=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and report the matching items."""
    matches_df = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids = F.expr(
        "sort_array(array_distinct(cast(matches.item_id AS array<string>)))"
    )
    return matches_df.withColumn("items", item_ids).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4, fold=2)
    predictions_df = identify_language(
        docs, fit_language_filters(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", F.col("lang_score").alias("score")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on four fifths of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=5, fold=0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out,
        F.col("toxicity").alias("score"),
        F.expr("int(toxicity >= 0.5) AS predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length."""
    pages = spread(read_corpus_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
