"""Tests for scalar functions: value lengths, file names, hashing and formatting."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from kinscope.functions.scores import min_score_for_threshold
from kinscope.functions.text import file_name, has_word, string_hash, tokens
from kinscope.functions.values import format_double, value_length
from kinscope.sinks.pairs import format_pair_line


def _evaluate_expression(spark, build_expr, data_type: str, values) -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [
        row[0]
        for row in df.select(
            build_expr(F.col("value"), df.schema["value"].dataType)
        ).collect()
    ]


def _assert_string_results(spark, func, expected: dict) -> None:
    assert _evaluate_expression(
        spark, lambda value, _: func(value), "string", expected
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("data_type", "values", "lengths"),
    [
        ("string", ["a😀b", " é ", "", None], [4, 3, 0, 0]),
        ("array<string>", [["ab", None, "cde"], [], None], [5, 0, 0]),
        ("array<int>", [[-12, None, 7]], [4]),
        ("boolean", [True, False], [4, 5]),
        ("timestamp", [datetime(2025, 4, 1, tzinfo=UTC), None], [28, 0]),
    ],
)
def test_value_length_counts_utf16_code_units_of_string_representation(
    spark, data_type, values, lengths
):
    assert _evaluate_expression(spark, value_length, data_type, values) == lengths


def test_format_double_uses_shortest_representation(spark):
    expected = {
        3.0: "3.0",
        0.001: "0.001",
        1e-4: "1.0E-4",
        1.25e7: "1.25E7",
        2e23: "2.0E23",
        -math.inf: "-Infinity",
    }
    assert _evaluate_expression(
        spark, lambda value, _: format_double(value), "double", expected
    ) == list(expected.values())


def test_file_name_ignores_trailing_slashes(spark):
    _assert_string_results(
        spark,
        file_name,
        {"a/b/c.txt": "c.txt", "a/b//": "b", "abc": "abc", "/": "", "x?to=/y ": "y "},
    )


def test_tokens_are_lowercase_alphanumeric_sequences(spark):
    _assert_string_results(
        spark,
        tokens,
        {"It's a_B, Ünï 42": ["it", "s", "a", "b", "ünï", "42"], "?!": [], None: None},
    )


def test_has_word_matches_whole_tokens_only(spark):
    _assert_string_results(
        spark,
        lambda text: has_word(text, "Flash"),
        {"FLASH,": True, "flash9": False, None: False},
    )


def test_string_hash_overflows_as_signed_int32(spark):
    _assert_string_results(
        spark,
        string_hash,
        {"": 0, "Aa": 2112, "BB": 2112, "😀": 1772899, "polygenelubricants": -(2**31)},
    )


def test_format_pair_line_rounds_half_up_without_quoting(spark):
    pairs_df = spark.createDataFrame(
        [("a,b", "c", 0.9000005), ("a", "b", 1 - 1e-16)], ["id_a", "id_b", "score"]
    )
    assert [row.line for row in pairs_df.select(format_pair_line()).collect()] == [
        "a,b,c,0.900001",
        "a,b,1.000000",
    ]


def test_min_score_is_lowest_score_that_rounds_to_threshold():
    assert 0.8999999994 < min_score_for_threshold(0.9) <= 0.8999999995
    assert min_score_for_threshold(-math.inf) == -math.inf
