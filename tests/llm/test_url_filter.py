"""Tests for Bloom filter cascades and URL rules, compared with exact membership checks."""

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kinscope.llm import queries, queries_sql, url_filter
from kinscope.llm.bloom_cascade import build_cascade
from kinscope.llm.tables import SCHEMAS
from kinscope.llm.url_filter import (
    filter_allowed_pages,
    apply_url_rules,
    build_rule_table,
)
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.llm.corpora import table, add_extra_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://net",
    "http://NET/",
    "://planet/",
    "http://a.EXAMPLE.net/en/?q=/de/",
    "http://notexample.net/en/",
    "http://example.net/EN/",
    "http://example.net:80/",
    "http://É.org/fr/#x\n/y",
    "http://example.com?next=http://example.com/de/",
    "http://" + "a." * 50_000 + "example.com/de/" + "x" * 100_000,
]


def test_cascade_membership_is_exact_within_universe(spark):
    universe_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    members_df = universe_df.where("id % 100 = 7")
    cascade = build_cascade(members_df, universe_df, 1 << 20)
    assert (
        len(cascade.levels) >= 3
        and sum(64 * len(level.words) for level in cascade.levels) < 16 * 2000
    )
    assert universe_df.where(
        cascade.contains(F.col("key")) != F.expr("id % 100 = 7")
    ).isEmpty()
    assert build_cascade(members_df, universe_df, 1000) is None


def test_sample_verdicts_match_sql_without_join_or_python_udf(spark, sample_tables):
    verdicts_df = queries.url_verdicts(spark, sample_tables)
    assert_same_table(
        verdicts_df.toArrow(), run_sql(queries_sql.URL_VERDICTS, sample_tables)
    )
    assert not re.search(
        "Join|Exchange|Python|Arrow",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_edge_case_and_duplicate_urls_match_sql(spark, tmp_path):
    rows = [(i or None, url, None) for i, url in enumerate(EDGE_CASE_URLS)] * 2
    pq.write_table(
        table(spark, rows, SCHEMAS["pages"]).toArrow(), tmp_path / "pages.parquet"
    )
    assert_same_table(
        queries.url_verdicts(spark, tmp_path).toArrow(),
        run_sql(queries_sql.URL_VERDICTS, tmp_path),
    )


def test_handles_conflicting_and_invalid_rules_across_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "MAX_CASCADE_BITS", 320)
    rules = [("allow", "a.b", "/"), ("block", "B", "/xy"), ("allow", "c", None)]
    rules += [("allow", "d", "/"), ("block", "d", "/")]
    rules += [
        ("allow", None, "/"),
        ("allow", "", "/"),
        ("maybe", "e", "/"),
        ("allow", "e", "x"),
    ]
    rules += [("allow", f"h{i}", "/") for i in range(30)]
    expected = {
        "x://a.b/xy": ("b/xy", "block"),
        "x://a.b/x": ("a.b/", "allow"),
        "x://c": ("c", "allow"),
        "x://d/": ("d/", "block"),
        "x://e/x": (None, "block"),
        "x://w.h17/": ("h17/", "allow"),
    }
    pages_df = add_extra_columns(
        table(spark, zip(expected), "url string"), "host", "rule", "verdict", "key"
    )
    verdicts_df = apply_url_rules(
        pages_df, build_rule_table(spark, rules), default="block"
    ).select("url", "rule", "verdict", "key")
    assert_same_rows(
        verdicts_df.collect(),
        [(url, *outcome, "extra") for url, outcome in expected.items()],
    )


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = table(spark, zip(EDGE_CASE_URLS), "url string")
    assert filter_allowed_pages(pages_df, build_rule_table(spark, [])).count() == len(
        EDGE_CASE_URLS
    )
    assert (
        apply_url_rules(
            pages_df.limit(0), build_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
