"""Scan a paginated source, fetching pages in parallel."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from kinscope.operators.partitioning import choose_task_count
from kinscope.sources.selection import MATCH_ALL
from kinscope.storage.scratch import observe_metrics, create_scratch_folder

DEFAULT_PAGE_ROWS = 1000
PAGES_PER_TASK = 100

_SCAN_COLUMNS = ("row_offset", "page_start", "num_found")


class ScanError(RuntimeError):
    """Raised when a source's responses are inconsistent with the result set it reported."""


class Page(NamedTuple):
    """One page of consecutive documents, with the total size of the result set."""

    documents: pa.Table
    num_found: int


class PageSource(Protocol):
    """A service that returns a query's documents in a stable order. Must be picklable.

    A source that may grow during a scan also implements ``pinned(query)``, which returns a source
    serving a point-in-time view of the result set. An append-only source can omit it when read
    with ``scan_growing_pages``. A source that can list its fields implements ``known_fields()``,
    which returns their names, or None to use all fields.
    """

    schema: StructType

    def fetch(
        self, query: str, start: int, num_rows: int, columns: Sequence[str]
    ) -> Page:
        """Fetch up to ``num_rows`` documents from offset ``start``, with at least the given columns."""


def scan_pages(
    spark: SparkSession,
    source: PageSource,
    query: str = MATCH_ALL,
    *,
    start: int = 0,
    page_rows: int = DEFAULT_PAGE_ROWS,
    limit: int | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read documents from offset ``start``, adding ``row_offset``, ``page_start`` and ``num_found``.

    The source is pinned if supported, and a zero-row request gets the total. Each task fetches its own
    pages, so task retries are safe. Partial pages are completed with follow-up requests. A failed request,
    a changed total or a page that cannot be completed fails the scan, so rows are never silently dropped.
    """
    if start < 0 or page_rows < 1 or (limit or 0) < 0:
        raise ValueError(
            "start and limit must not be negative, and page_rows must be positive"
        )
    if hasattr(source, "pinned"):
        source = source.pinned(query)
    column_names = list(columns or source.schema.names)
    total = source.fetch(query, start, 0, column_names).num_found
    end = max(start, total if limit is None else min(total, start + limit))
    return _fetch_pages(
        spark, source, query, column_names, range(start, end, page_rows), total
    )


def scan_growing_pages(
    spark: SparkSession,
    source: PageSource,
    query: str = MATCH_ALL,
    *,
    page_rows: int = DEFAULT_PAGE_ROWS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read all documents from a growing, append-only source, adding ``row_offset`` and the final ``num_found``.

    The scan is incremental. Each pass fetches, in parallel, the offsets up to the highest total reported so
    far and is written out before the next begins, so executor loss never refetches a completed pass. The scan
    stops at the first pass that sees no growth; for a source that never stops growing, pin it and use ``scan_pages``.

    Partial pages and failed requests are handled as in ``scan_pages``. A total below that of an earlier
    pass fails the scan, because deletes shift offsets.
    """
    if page_rows < 1:
        raise ValueError("page_rows must be positive")
    column_names = list(columns or source.schema.names)
    scratch_dir = create_scratch_folder(spark, "scan")
    offset = 0
    total = source.fetch(query, 0, 0, column_names).num_found
    while offset < total:
        batch = _fetch_pages(
            spark,
            source,
            query,
            column_names,
            range(offset, total, page_rows),
            total,
            may_grow=True,
        )
        batch, observation = observe_metrics(batch, total="max(num_found)")
        batch.write.parquet(scratch_dir, mode="append")
        offset, total = total, observation.get["total"]
    schema = StructType(
        [
            *(source.schema[name] for name in column_names),
            StructField("row_offset", LongType()),
        ]
    )
    return (
        spark.read.schema(schema)
        .parquet(scratch_dir)
        .selectExpr("*", f"{total}L AS num_found")
    )


def _fetch_pages(
    spark: SparkSession,
    source: PageSource,
    query: str,
    column_names: list[str],
    page_starts: range,
    total: int,
    may_grow: bool = False,
) -> DataFrame:
    """Fetch the offset range spanned by ``page_starts``, validating each page against the reported ``total``."""
    fields = [source.schema[name] for name in column_names]
    arrow_schema = to_arrow_schema(StructType(fields))

    def read_page(page_start: int) -> Iterator[pa.RecordBatch]:
        offset = page_start
        page_end = min(page_start + page_starts.step, page_starts.stop)
        while offset < page_end:
            page = source.fetch(query, offset, page_end - offset, column_names)
            if page.num_found < total or (page.num_found > total and not may_grow):
                raise ScanError(
                    f"the total changed from {total} to {page.num_found} during the scan"
                )
            if not len(page.documents):
                raise ScanError(f"no documents at offset {offset} of {total}")
            table = (
                page.documents.select(column_names)
                .slice(0, page_end - offset)
                .cast(arrow_schema)
            )
            offsets = offset + np.arange(len(table))
            for name, values in zip(
                _SCAN_COLUMNS, np.broadcast_arrays(offsets, page_start, page.num_found)
            ):
                table = table.append_column(name, pa.array(values.copy()))
            yield from table.to_batches()
            offset += len(table)

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_start in batch["id"].to_pylist():
                yield from read_page(page_start)

    num_partitions = max(
        1,
        min(len(page_starts), choose_task_count(spark)),
        len(page_starts) // PAGES_PER_TASK,
    )
    schema = StructType(
        fields + [StructField(name, LongType()) for name in _SCAN_COLUMNS]
    )
    return spark.range(
        page_starts.start, page_starts.stop, page_starts.step, num_partitions
    ).mapInArrow(read_pages, schema)
