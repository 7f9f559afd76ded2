"""A file-backed paginated source: a sorted snapshot of a result set that needs no server."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kinscope.sources.paged import Page
from kinscope.sources.selection import MATCH_ALL, select_documents

# Small row groups allow reading a page without scanning the whole file.
_PARQUET_OPTIONS = {"parquet.block.row.count.limit": "2000"}


@dataclass(frozen=True)
class Snapshot:
    """The result of one ``query`` as sorted Parquet ``files``, with per-file row counts in ``sizes``."""

    query: str
    schema: StructType
    files: tuple[str, ...]
    sizes: tuple[int, ...]

    def fetch(
        self, query: str, start: int, num_rows: int, columns: Sequence[str]
    ) -> Page:
        if query != self.query:
            raise ValueError(f"this snapshot answers {self.query!r}, not {query!r}")
        tables = []
        for file_index, file_offset, rows_to_read in _find_overlapping_ranges(
            self.sizes, start, num_rows
        ):
            filesystem, path = pyarrow.fs.FileSystem.from_uri(self.files[file_index])
            with pq.ParquetFile(
                path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
            ) as file:
                row_group_sizes = [
                    file.metadata.row_group(group).num_rows
                    for group in range(file.num_row_groups)
                ]
                for group, offset, length in _find_overlapping_ranges(
                    row_group_sizes, file_offset, rows_to_read
                ):
                    tables.append(
                        file.read_row_group(group, columns, use_threads=False).slice(
                            offset, length
                        )
                    )
        return Page(
            pa.concat_tables(tables) if tables else pa.table({}), sum(self.sizes)
        )


def _find_overlapping_ranges(
    chunk_sizes: Sequence[int], start: int, num_rows: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (chunk index, offset within chunk, row count) for each consecutive chunk that overlaps a row range."""
    chunk_ends = np.cumsum(chunk_sizes, dtype=np.int64)
    chunk_starts = chunk_ends - np.asarray(chunk_sizes, dtype=np.int64)
    overlap_starts = np.maximum(chunk_starts, start)
    overlap_ends = np.minimum(chunk_ends, start + num_rows)
    for i in np.flatnonzero(overlap_starts < overlap_ends):
        yield int(i), int(overlap_starts[i] - chunk_starts[i]), int(
            overlap_ends[i] - overlap_starts[i]
        )


def write_snapshot(
    documents: DataFrame, output_dir: str, query: str = MATCH_ALL, sort_key: str = "id"
) -> Snapshot:
    """Write matching documents to Parquet, sorted by a unique column. Only per-file metadata is collected."""
    select_documents(documents, query).orderBy(sort_key).write.options(
        **_PARQUET_OPTIONS
    ).parquet(output_dir)
    snapshot_df = documents.sparkSession.read.schema(documents.schema).parquet(
        output_dir
    )
    file_stats = snapshot_df.groupBy("_metadata.file_path").agg(
        {sort_key: "min", "*": "count"}
    )
    manifest = sorted(
        file_stats.select(f"min({sort_key})", "file_path", "count(1)").collect()
    )
    return Snapshot(
        query,
        snapshot_df.schema,
        tuple(row[1] for row in manifest),
        tuple(row[2] for row in manifest),
    )
