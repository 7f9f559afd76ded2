"""Utilities for partitioning rows by key, by group and by global sort order."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinscope.storage.files import SharedPath
from kinscope.storage.scratch import MaterializedFrame, materialize

GroupFunction = Callable[[pa.Table, np.ndarray], Iterator[pa.Table]]

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_TASKS_PER_CORE = 4
_STORED_BYTES_PER_TASK = 32 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def choose_task_count(spark: SparkSession, target_tasks: float = 0) -> int:
    """Choose the number of tasks for a CPU-bound stage.

    Uses at least one task per core. ``target_tasks`` is capped at the session's shuffle partition
    count or, if greater, a few tasks per core to balance uneven task durations.
    """
    cores = spark.sparkContext.defaultParallelism
    max_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _TASKS_PER_CORE * cores
    )
    return max(cores, math.ceil(min(target_tasks, max_tasks)))


def _count_file_splits(file: SharedPath) -> int:
    """Estimate how many tasks can read a file in parallel."""
    n_splits = math.ceil(file.size() / _MIN_SPLIT_BYTES)
    return (
        min(n_splits, file.row_groups())
        if n_splits > 2 and str(file).endswith(".parquet")
        else n_splits
    )


def spread(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition if the input's file splits would leave at least half the cores idle. Large inputs are unchanged."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = rows.inputFiles()
    if (
        2 * len(files) > cores
        or 2
        * sum(_count_file_splits(SharedPath(spark, unquote(file))) for file in files)
        > cores
    ):
        return rows
    return rows.repartition(cores, *unique_key)


def repartition_for_explode(rows: MaterializedFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before an explode so that regrouping on them needs no further shuffle.

    Partition size is bounded regardless of the session's partition count, so each task can sort in memory.
    """
    target = rows.bytes / _STORED_BYTES_PER_TASK
    n_tasks = max(
        choose_task_count(rows.frame.sparkSession, target),
        math.ceil(target) if math.isfinite(target) else 0,
    )
    return rows.frame.repartition(n_tasks, *keys)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about ``size`` bytes for jobs that run inside the context."""
    previous_value = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, str(size))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, previous_value)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Call ``function(table, group_ids)`` on batches of complete groups.

    Unlike ``applyInArrow``, this passes thousands of small groups per call. The caller must ensure
    that each group is in a single partition and has bounded size. Keys must not be null.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, group_ids in _align_batches_to_groups(batches, keys):
            for result in function(table.combine_chunks(), group_ids):
                yield from result.to_batches()

    return rows.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Align sorted batches to group boundaries, buffering the last group in case it continues in the next batch."""
    pending_group = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        if pending_group is not None:
            table = pa.concat_tables([pending_group, table])
        is_boundary = np.zeros(len(table), dtype=bool)
        for key in keys:
            is_boundary[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
        group_ids = np.cumsum(is_boundary)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield table[:last_group_start], group_ids[:last_group_start]
        pending_group = table[last_group_start:]
    if pending_group is not None:
        yield pending_group, np.zeros(len(pending_group), dtype=np.int64)


def with_running_total(
    rows: DataFrame, order_by: Sequence[str], value_sql: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer expression ``value_sql``, ordered by ``order_by``.

    Range partitions are summed in parallel; only one total per partition is collected to the driver.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    total = F.expr(f"sum({value_sql})")
    totals = dict(partitioned.groupBy("_range").agg(total).collect())
    offsets = np.cumsum(
        [0]
        + [
            totals.get(partition_id, 0)
            for partition_id in range(max(totals, default=0))
        ]
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col, F.get(F.lit(offsets), "_range") + total.over(window)
    ).drop("_range")


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, avoiding a single-partition sort."""
    numbered = with_running_total(rows, order_by, "1", output_col)
    return numbered.withColumn(output_col, F.expr(f"{output_col} + {start - 1}"))
