"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, redaction, tokenization.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUT

``TABLES`` is a directory containing ``documents.parquet`` and ``benchmark.parquet``. Each stage takes
a session, the previous stage's output, and that directory. Its result is checkpointed as Parquet
under ``spark.checkpoint.dir``, so executor loss never recomputes a completed stage.

Every stage accepts an empty DataFrame and passes through unmodified columns, including extra ones.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.llm.batches import temp_column_name
from kinscope.llm.bpe import Vocabulary, encode_texts
from kinscope.llm.decontamination import drop_contaminated
from kinscope.llm.language import fit_language_filters, filter_known_languages
from kinscope.llm.near_duplicates import drop_near_duplicates
from kinscope.llm.secrets import redact_secrets
from kinscope.llm.tables import read_corpus_table
from kinscope.operators.partitioning import spread
from kinscope.session import build_session
from kinscope.storage.scratch import create_scratch_folder, scratch_scope


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that match none of the languages learned from the ``lang`` column.

    Null texts and texts with no letters are dropped. A null ``lang`` does not exclude a row and stays null.
    """
    return filter_known_languages(docs, fit_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (5-word shingles, similarity threshold 0.8).

    Duplicate rows are reduced to one. Rows with no id or no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=10
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for the modified texts.

    No rows are dropped. Rows without secrets are unchanged, including null texts and duplicates.
    """
    original_text_col = temp_column_name()
    redacted_df = redact_secrets(
        docs.withColumn(original_text_col, F.col("text")), Vocabulary.load()
    )
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids`` and ``n_tokens``, and verify that the ids decode back to the text.

    No rows are dropped. Null and empty texts have no tokens.
    """
    encoded_df = encode_texts(docs, Vocabulary.load(), verify=True)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", filter_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, releasing each stage's scratch data when it finishes."""
    docs = spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")
    for name, stage in STAGES:
        checkpoint_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            result_df = stage(spark, docs, data_dir)
            result_df.write.parquet(checkpoint_dir, mode="append")
        docs = spark.read.schema(result_df.schema).parquet(checkpoint_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
