"""Tests for crash recovery and idempotency: interrupted or repeated jobs produce the same tables."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kinscope.operators.packing import to_packed_vectors
from kinscope.operators.vectorizers import field_lengths
from kinscope.plans.maintenance import FieldDictionary, IndexReplica, PairTable
from kinscope.plans.resumable import ResumableRun
from kinscope.queries import updates_sql
from kinscope.sources.collection import read_index
from kinscope.sources.tables import SCHEMAS, read_table
from kinscope.storage.files import SharedPath
from kinscope.storage.scratch import get_checkpoint_folder
from kinscope.storage.tables import PartTable
from kinscope.streaming.feed import read_feed
from kinscope.streaming.index import UnlistedFieldCounts, VectorUpserts
from kinscope.streaming.matching import StreamingIndexMatcher, WindowedPairMatcher
from kinscope.streaming.responses import ResponseIngest
from tests.brute_force import index_of
from tests.comparison import assert_same_rows, assert_same_table, run_sql


def test_resumed_run_skips_completed_units_and_ignores_partial_writes(
    spark, awkward_tables, tmp_path
):
    index = read_index(spark, awkward_tables)
    run = ResumableRun(str(tmp_path), units=3)
    assert run.advance(index, max_units=1) == 1
    with pytest.raises(RuntimeError, match="not complete"):
        run.read(spark)
    with pytest.raises(ValueError, match="was started with"):
        ResumableRun(str(tmp_path), units=3, threshold=0.5).advance(index)

    (committed_dir,) = (tmp_path / "pairs/data").iterdir()
    shutil.copytree(
        committed_dir, committed_dir.with_name("0000000001.added.crashed.unit-1")
    )
    assert run.advance(index.where("false")) == 2
    assert run.advance(index) == 0
    expected = [
        (*pair, score) for pair, score in index_of(awkward_tables).pairs.items()
    ]
    assert_same_rows(run.read(spark).collect(), expected)


def test_feed_merge_is_idempotent(spark, awkward_tables, tmp_path):
    index = read_index(spark, awkward_tables)
    feed_df = read_table(spark, awkward_tables, "index_updates")
    replica = IndexReplica(spark, f"{tmp_path}/index")
    dictionary = FieldDictionary(spark, f"{tmp_path}/dictionary")
    replica.create(index.documents)
    dictionary.create(index.fields)
    for _ in range(2):
        replica.merge(feed_df)
        dictionary.merge(feed_df)
    assert [
        len(table.history())
        for table in (replica.documents, replica.quarantine, dictionary.table)
    ] == [2, 1, 2]
    assert {(row.id, row.reason) for row in replica.quarantine.read().collect()} == {
        (None, "no_id")
    }


def test_pair_table_recovers_from_crash_between_writes(
    spark, awkward_tables, tmp_path, monkeypatch
):
    index = read_index(spark, awkward_tables)
    feed_df = read_table(spark, awkward_tables, "index_updates")
    failing_table = PairTable(str(tmp_path), index.fields)
    failing_table.create(index.documents)
    monkeypatch.setattr(failing_table.vectors, "upsert", lambda name, rows: None)
    failing_table.refresh(feed_df)

    table = PairTable(str(tmp_path), index.fields)
    table.refresh(feed_df)
    history_after_recovery = table.pairs.history()
    table.refresh(feed_df)
    assert table.pairs.history() == history_after_recovery
    expected_sql = f"SELECT id_a, id_b, score FROM ({updates_sql.PAIR_CHANGES}) WHERE status != 'removed'"
    assert_same_table(table.read().toArrow(), run_sql(expected_sql, awkward_tables))


_UPDATES = ("index_updates", "arrived_at")
_RESPONSES = ("result_pages", "fetched_at")
STREAMS = {
    "vectors": (VectorUpserts, _UPDATES, updates_sql.MERGED_VECTORS),
    "arrivals": (StreamingIndexMatcher, _UPDATES, updates_sql.ARRIVAL_MATCHES),
    "window": (
        lambda index, job_dir: WindowedPairMatcher(index.fields, job_dir),
        _UPDATES,
        updates_sql.WINDOW_PAIRS,
    ),
    "unlisted": (
        lambda index, job_dir: UnlistedFieldCounts(index.fields, job_dir),
        _UPDATES,
        updates_sql.UNLISTED_FIELDS_PER_DAY,
    ),
    "responses": (
        lambda index, job_dir: ResponseIngest(index.fields.sparkSession, job_dir),
        _RESPONSES,
        updates_sql.SCAN_INGEST_REPORT,
    ),
}


def _write_log_half(
    data_dir: str, log: tuple[str, str], input_dir: Path, half: int
) -> None:
    table_name, time_column = log
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(time_column)
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        rows[len(rows) // 2 :] if half else rows[: len(rows) // 2],
        input_dir / f"{half}.parquet",
    )


@pytest.mark.parametrize(("new_job", "log", "statement"), STREAMS.values(), ids=STREAMS)
def test_batch_written_but_not_checkpointed_is_applied_exactly_once(
    spark, awkward_tables, tmp_path, monkeypatch, new_job, log, statement
):
    index = read_index(spark, awkward_tables)
    input_dir = tmp_path / "inbox"
    failing_job = new_job(index, f"{tmp_path}/job")
    original_process = failing_job.process

    def process_and_crash(batch_df, name):
        original_process(batch_df, name)
        raise ConnectionError("lost")

    monkeypatch.setattr(failing_job, "process", process_and_crash)
    _write_log_half(awkward_tables, log, input_dir, half=0)
    with pytest.raises(StreamingQueryException, match="lost"):
        failing_job.start(
            read_feed(spark, str(input_dir), SCHEMAS[log[0]])
        ).awaitTermination()

    _write_log_half(awkward_tables, log, input_dir, half=1)
    job = new_job(index, f"{tmp_path}/job")
    job.start(read_feed(spark, str(input_dir), SCHEMAS[log[0]])).awaitTermination()
    assert_same_table(job.result().toArrow(), run_sql(statement, awkward_tables))
    if isinstance(job, WindowedPairMatcher):
        recent = job.recent.read().toArrow()
        retention_micros = (
            pc.max(recent["arrived_micros"]).as_py()
            - pc.min(recent["event_micros"]).as_py()
        )
        assert retention_micros <= 2 * 3600 * 10**6


def test_long_running_stream_cleans_up_scratch_files(spark, awkward_tables, tmp_path):
    job = WindowedPairMatcher(
        read_table(spark, awkward_tables, "index_fields"), f"{tmp_path}/job"
    )
    scratch_dir = SharedPath(spark, get_checkpoint_folder(spark))
    files_before = set(scratch_dir.names())
    _write_log_half(awkward_tables, _UPDATES, tmp_path / "inbox", half=0)
    query = job.start(
        read_feed(spark, f"{tmp_path}/inbox", SCHEMAS["index_updates"]),
        interval="1 second",
    )
    query.processAllAvailable()
    query.stop()
    assert not job.result().isEmpty()
    assert set(scratch_dir.names()) <= files_before


def test_replaced_parts_expire_unless_written_by_previous_run(spark, tmp_path):
    PartTable(spark, str(tmp_path)).replace("earlier", spark.range(1))
    table = PartTable(spark, str(tmp_path))
    for batch_id in range(5):
        table.replace(f"batch-{batch_id}", spark.range(batch_id))
        table.expire(keep=["batch-0"])
    assert [part.name for part in table.history()] == [
        "earlier",
        "batch-0",
        "batch-3",
        "batch-4",
    ]
    assert sorted(path.name for path in (tmp_path / "data").iterdir()) == list(
        map(str, table.history())
    )
    assert table.read().count() == 4


def test_streaming_matcher_prunes_buckets_and_uses_rocksdb_state_store(
    spark, awkward_tables, tmp_path
):
    index = read_index(spark, awkward_tables)
    job = StreamingIndexMatcher(index, f"{tmp_path}/job")
    candidates_df = job.candidates(
        to_packed_vectors(field_lengths(index))
        .orderBy("id")
        .limit(1)
        .withColumn("buckets", job._buckets)
    )
    assert "In(shard" in candidates_df._jdf.queryExecution().executedPlan().toString()
    assert 0 < candidates_df.count() < index.documents.count() / 2
    _write_log_half(awkward_tables, _UPDATES, tmp_path / "inbox", half=0)
    query = job.start(read_feed(spark, f"{tmp_path}/inbox", SCHEMAS["index_updates"]))
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
