"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result truncates lineage, survives executor loss, and has a measured size that can be
used to choose a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kinscope.functions.values import row_size_sql
from kinscope.storage.files import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


@dataclass(frozen=True)
class MaterializedFrame:
    """A file-backed DataFrame, with the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    bytes: float
    metrics: dict[str, Any]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, initializing it from ``spark.checkpoint.dir`` (optional only in local mode)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or str(_create_managed_folder(spark, tempfile.gettempdir(), "local"))
        )
    return sc.getCheckpointDir()


def _create_managed_folder(
    spark: SparkSession, parent_dir: str, label: str
) -> ManagedFolder:
    return ManagedFolder(spark, f"{parent_dir}/kinscope-{label}-{uuid.uuid4().hex}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application or ``scratch_scope`` exits."""
    folder = _create_managed_folder(spark, get_checkpoint_folder(spark), label)
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch data on exit, to limit the storage used by long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as temporary Parquet files.

    This has more startup overhead than a checkpoint, but is compact and supports column pruning, which
    suits large results. It also suits iterative state: Spark takes a table's size from its files,
    while a checkpoint inherits a size estimate that would compound with every iteration.
    """
    spark = frame.sparkSession
    scratch_dir = create_scratch_folder(spark, "step")
    frame.write.parquet(scratch_dir, mode="append")
    return spark.read.schema(frame.schema).parquet(scratch_dir)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to avoid recomputation in plans that read it several times.

    Uses a checkpoint, except inside a ``scratch_scope``, which can only clean up scratch tables.
    """
    if _scoped_folders.get() is not None:
        return scratch_table(frame)
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def observe_metrics(frame: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the given SQL aggregates in the same pass that computes ``frame``."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )


def store(
    frame: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: str,
) -> MaterializedFrame:
    """Materialize ``frame`` with ``materialize_fn``, collecting its size and the given SQL aggregates in one pass."""
    size_sql = f"coalesce(sum({row_size_sql(frame.schema)}), 0)"
    observed_df, observation = observe_metrics(
        frame, rows="count(*)", bytes=size_sql, **metrics
    )
    materialized_df = materialize_fn(observed_df)
    metric_values = dict(observation.get)
    return MaterializedFrame(
        materialized_df,
        metric_values.pop("rows"),
        metric_values.pop("bytes"),
        metric_values,
    )
