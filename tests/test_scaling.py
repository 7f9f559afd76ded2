"""Tests for scalability safeguards: scan pruning, broadcast size checks and shared scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrame

from kinscope.operators import lookup as lookups
from kinscope.operators.partitioning import with_row_numbers, spread
from kinscope.operators.ranking import collect_top_n
from kinscope.operators.vectorizers import field_lengths, term_counts
from kinscope.queries import pairs, scans
from kinscope.sources.collection import Collection, read_index
from kinscope.storage.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_folder,
    store,
)


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample_tables, plan_of
):
    plan = plan_of(
        field_lengths(read_index(spark, sample_tables).select("host:a.example"))
    )
    assert "EqualTo(host,a.example)" in plan and "body" not in plan
    assert "GreaterThanOrEqual(indexed_at" in plan_of(
        scans.select_documents_by_fields(spark, sample_tables)
    )


@pytest.mark.parametrize(
    "analysis",
    [pairs.tf_similar_pairs, pairs.cross_selection_pairs, pairs.embedding_pairs],
)
def test_materialized_vectors_are_joined_with_one_shuffle_and_no_cross_join(
    spark, awkward_tables, plan_of, analysis
):
    plan = plan_of(analysis(spark, awkward_tables))
    assert plan.count(") Exchange") == 1
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


def test_multi_file_input_is_tokenized_without_shuffle(spark, tmp_path, plan_of):
    cores = spark.sparkContext.defaultParallelism
    spark.range(cores, numPartitions=cores).selectExpr(
        "id", "'a b a' AS body"
    ).write.parquet(f"{tmp_path}/texts")
    documents_df = spark.read.parquet(f"{tmp_path}/texts")
    assert spread(documents_df, "id") is documents_df
    assert "Exchange" not in plan_of(term_counts(Collection(documents_df)))


def test_row_numbering_avoids_single_partition(spark, plan_of):
    numbered_df = with_row_numbers(
        spark.range(500).selectExpr("499 - id AS key"), ["key"], "number"
    )
    assert "SinglePartition" not in plan_of(numbered_df)
    assert numbered_df.where("key = number").count() == 500


def test_top_n_is_exact_with_many_ties(spark):
    df = spark.range(5000).selectExpr("id", "greatest(id, 4990) AS n")
    assert collect_top_n(df, "n", 20)["n"].to_pylist() == [
        *range(4999, 4990, -1),
        *[4990] * 11,
    ]


def test_broadcast_requires_measured_size_within_limit(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_MAX_BYTES", 10_000)
    cases = {
        "'short'": True,
        "repeat('x', 2000)": False,
        "struct(array_repeat(0D, 200))": False,
        "map(1, 2)": False,
    }
    for expr, expected in cases.items():
        assert (
            lookups.fits_broadcast(
                store(spark.range(10).selectExpr("id", f"{expr} AS content"))
            )
            == expected
        )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        files = [
            Path(urlsplit(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(
            file.is_relative_to(urlsplit(get_checkpoint_folder(spark)).path)
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def _mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_folder(
            _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(_mock_cluster_session({}))
