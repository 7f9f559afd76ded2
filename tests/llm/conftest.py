"""Fixtures for the corpus operators."""

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from kinscope.llm.bpe import DEFAULT_RANK_FILE, Vocabulary
from tests.llm.corpora import documents


@pytest.fixture(scope="session")
def rank_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the rank files")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)


@pytest.fixture(scope="session")
def vocabulary(rank_file: str) -> Vocabulary:
    return Vocabulary.load(rank_file)


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
