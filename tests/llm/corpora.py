"""Helpers for building small synthetic text corpora."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Covers null, empty, blank and non-alphabetic text, a null ID, a duplicate row, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "?! 42 ..."),
    (None, "a row without an id"),
    (9005, "a repeated row"),
    (9005, "a repeated row"),
    (9006, "Ünïcödé\x00 ÉCOLE 漢字 😀 İK\u212a\u00a0end"),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame, adding string ``extra_columns`` to test for column name collisions."""
    return add_extra_columns(
        table(spark, rows, "doc_id bigint, text string"), *extra_columns
    )


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in names})


def tokenize_words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def prose(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )
