"""Test each pipeline stage on the previous stage's output. The credential in the test data is fake."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kinscope.llm.tables import SCHEMAS, read_corpus_table
from kinscope.storage.scratch import scratch_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import prose, table, add_extra_columns

_RNG = random.Random(14)
ARTICLE, QUESTION, OTHER, LONG_TEXT = (
    prose(_RNG, num_words, "abcdefgh") for num_words in (200, 12, 30, 50_000)
)
TEXTS = [
    (1, ARTICLE),
    (1, ARTICLE),
    (2, f"{ARTICLE} added"),
    (3, f"{OTHER} {QUESTION.upper()}"),
    (4, f"{OTHER} password: hunter2hunter2"),
    (5, None),
    (6, ""),
    (7, "совсем другой язык"),
    (8, LONG_TEXT),
    (None, "a bad cafe"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rank_file) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        (doc_id, text, "xx" if doc_id == 8 else None, None, text and len(text) or None)
        for doc_id, text in TEXTS
    ]
    for name, rows in (("documents", docs), ("benchmark", [(1, QUESTION), (2, None)])):
        pq.write_table(
            table(spark, rows, SCHEMAS[name]).toArrow(), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_returns_expected_rows_and_preserves_extra_columns(spark, folder):
    extra_columns = (
        "lang_pred",
        "kept",
        "component_id",
        "matches",
        "secrets",
        "token_ids",
        "n_tokens",
    )
    docs = input_df = add_extra_columns(
        read_corpus_table(spark, folder, "documents"), *extra_columns
    )
    ids_by_stage = [
        [1, 1, 2, 3, 4, 8, None],
        [1, 3, 4, 8, None],
        [1, 4, 8, None],
        [1, 4, 8, None],
        [1, 4, 8, None],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, ids_by_stage, strict=True
    ):
        assert docs.dtypes == input_df.dtypes, name
        docs = scratch_table(stage(spark, docs, folder))
        assert_same_rows(
            docs.select("doc_id", "kept").collect(),
            [(doc_id, "extra") for doc_id in expected_ids],
        )


def test_output_decodes_to_redacted_text(spark, folder, vocabulary):
    rows = corpus_pipeline.run(spark, folder).collect()
    expected = {
        1: ARTICLE,
        4: f"{OTHER} password: [SECRET]",
        8: LONG_TEXT,
        None: "a bad cafe",
    }
    decoded = (
        vocabulary.decode(pa.array([row.token_ids for row in rows]))
        .cast(pa.string())
        .to_pylist()
    )
    assert_same_rows(zip((row.doc_id for row in rows), decoded), expected.items())
    assert all(
        (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        for row in rows
    )


def test_each_stage_handles_empty_table(spark, folder):
    docs = read_corpus_table(spark, folder, "documents").limit(0)
    assert [
        stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
