"""Persistent Parquet tables with idempotent writes that are safe to retry after a crash.

Each write goes to a new directory under ``data/`` and is committed only once an empty marker file
of the same name exists under ``commits/``. Uncommitted directories are ignored, and a write whose
name is already committed is skipped. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinscope.operators.ranking import top_n_per_group
from kinscope.storage.files import ManagedPath, SharedPath
from kinscope.storage.scratch import observe_metrics

# A keyed table is compacted into a single part once it exceeds this many parts.
MAX_PARTS = 64

_WHOLE, _ADDED = "whole", "added"


class Part(NamedTuple):
    """A committed write. These fields form the name of its data directory and commit marker."""

    number: str
    kind: str
    attempt: str
    name: str

    def __str__(self) -> str:
        return ".".join(self)


class PartTable:
    """A table that commits each append or overwrite atomically as a named part."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        """Without a ``schema`` the table cannot be read before its first write."""
        self._spark = spark
        self._folder = SharedPath(spark, path)
        self._schema = schema
        self._own_paths: dict[Part, tuple[ManagedPath, ManagedPath]] = {}

    def history(self) -> list[Part]:
        """Return all committed parts, oldest first, including superseded parts that have not expired."""
        return [
            Part(*marker.split(".", 3)) for marker in (self._folder / "commits").names()
        ]

    def parts(self) -> list[Part]:
        """Return the parts in the current table snapshot."""
        history = self.history()
        start = max(
            (i for i, part in enumerate(history) if part.kind == _WHOLE), default=0
        )
        return history[start:]

    def has(self, name: str) -> bool:
        return any(part.name == name for part in self.history())

    def read(self) -> DataFrame:
        return self._read(self.parts())

    def append(self, name: str, df: DataFrame) -> None:
        self._write(name, _ADDED, df)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Older files are retained for active readers."""
        self._write(name, _WHOLE, df)

    def expire(self, keep: Sequence[str] = ()) -> None:
        """Delete the parts written by this instance that predate its last two overwrites.

        Readers of the current and previous snapshots are unaffected. Expired names no longer count as
        committed, so list in ``keep`` any that may be written again. Parts from earlier runs are retained.
        """
        overwrites = [part for part in self._own_paths if part.kind == _WHOLE]
        for part in list(self._own_paths):
            if len(overwrites) > 1 and part < overwrites[-2] and part.name not in keep:
                for path in self._own_paths.pop(part):
                    path.discard()

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*(f"{self._folder}/data/{part}" for part in parts))

    def _write(
        self, name: str, kind: str, df: DataFrame, commit_empty: bool = True
    ) -> None:
        history = self.history()
        if any(part.name == name for part in history):
            return
        part = Part(
            f"{int(history[-1].number) + 1 if history else 0:010d}",
            kind,
            uuid.uuid4().hex,
            name,
        )
        marker, data = (
            ManagedPath(self._spark, f"{self._folder}/{subdir}/{part}")
            for subdir in ("commits", "data")
        )
        observed_df, observation = observe_metrics(df, rows="count(*)")
        observed_df.write.parquet(str(data))
        if commit_empty or observation.get["rows"]:
            marker.write_text("")
            self._own_paths[part] = marker, data
        else:
            data.discard()


class KeyedTable(PartTable):
    """A merge-on-read table that keeps the latest row per key, ordered by the ``version`` columns.

    Writes append only the new rows; reads deduplicate by key. Rows with equal versions are
    treated as duplicates, with the base (first) part taking precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._version = list(version)

    def read(self) -> DataFrame:
        """Return the latest row per key. Base rows are ranked only if their key appears in a later part."""
        parts = self.parts()
        base = self._read(parts[:1])
        deltas = self._read(parts[1:])
        if len(parts) < 2:
            return base
        matched = base.join(deltas, self._keys, "semi").selectExpr("*", "0 AS _later")
        latest = self._newest(
            matched.unionByName(deltas.selectExpr("*", "1 AS _later")), "_later"
        )
        return (
            base.join(deltas, self._keys, "anti")
            .unionByName(latest.drop("_later"))
            .select(*base.columns)
        )

    def newer(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key in ``df`` where the key is new or the version exceeds the stored one."""
        stored = self._read(self.parts()).alias("stored")
        conditions = [f"stored.{key} = offered.{key}" for key in self._keys]
        if self._version:
            versions = (
                ", ".join(f"{alias}.{column}" for column in self._version)
                for alias in ("stored", "offered")
            )
            conditions.append("struct({}) >= struct({})".format(*versions))
        return (
            self._newest(df)
            .alias("offered")
            .join(stored, F.expr(" AND ".join(conditions)), "anti")
        )

    def merge(self, df: DataFrame) -> None:
        """Write only rows with a new key or a higher version. Skip the commit if there are none."""
        self._write(
            f"merge-{uuid.uuid4().hex}", _ADDED, self.newer(df), commit_empty=False
        )
        self._compact()

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert ``df`` without reading existing rows, so the write cost depends only on the input."""
        self.append(name, self._newest(df))
        self._compact()

    def _newest(self, df: DataFrame, *tie_breakers: str) -> DataFrame:
        order_by = [*map(F.desc, self._version), *tie_breakers] or self._keys
        return top_n_per_group(df, self._keys, order_by)

    def _compact(self) -> None:
        parts = self.parts()
        if len(parts) > MAX_PARTS:
            self.replace(f"compacted-{parts[-1].number}", self.read())
