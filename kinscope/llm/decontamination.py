"""Benchmark decontamination: detect and remove training documents that contain benchmark text.

The corpus is split at document boundaries into shards of about 1 MB. Each task builds a shard's
suffix array and binary-searches it for every suffix of every benchmark item. This finds the longest
verbatim match for each suffix and all of its occurrences. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.functions.values import quoted
from kinscope.kernels.matrices import concat_ranges
from kinscope.llm.batches import (
    make_arrow_udf,
    limit_batch_size,
    lengths_to_offsets,
    slices,
    temp_column_name,
    clean_text,
)
from kinscope.llm.suffix_array import iter_match_ranges, suffix_array
from kinscope.llm.words import split_words
from kinscope.operators.lookup import lookup_join
from kinscope.operators.partitioning import with_running_total
from kinscope.storage.scratch import scratch_table

# The benchmark is shipped in the task closure. Larger benchmarks are split into blocks, one corpus pass each.
BLOCK_BYTES = 8 * 1024 * 1024

_OCCURRENCES_PER_BATCH = 1 << 20
_NO_WORD = -1


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items encoded as one sequence of word ids, each item terminated by ``_NO_WORD``."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Items":
        tokenized = split_words(table["text"].combine_chunks())
        word_ids, vocabulary = tokenized.numbered()
        words = np.insert(word_ids, tokenized.bounds[1:], _NO_WORD)
        return cls(
            table["item_id"].combine_chunks(),
            vocabulary,
            words,
            lengths_to_offsets(tokenized.counts + 1),
        )


def _locate_positions(
    offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each global position to a text index and an offset within that text."""
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    return text_indices, positions - offsets[text_indices]


class _Shard:
    """Documents encoded as one word id sequence, its suffix array, and an item block encoded with the same ids."""

    def __init__(self, texts: pa.Array, items: _Items):
        tokenized = split_words(texts)
        word_ids, vocabulary = tokenized.numbered()
        # Terminate each document with a unique sentinel so that matches cannot cross document boundaries.
        self.words = np.insert(
            word_ids, tokenized.bounds[1:], len(vocabulary) + np.arange(len(texts))
        )
        self.offsets = lengths_to_offsets(tokenized.counts + 1)
        self.order = suffix_array(self.words)
        self.items = items
        word_id_map = (
            pc.index_in(items.vocabulary, vocabulary).fill_null(_NO_WORD).to_numpy()
        )
        self.query = np.append(word_id_map, _NO_WORD)[items.words]

    def search(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        return iter_match_ranges(
            self.words, self.order, self.query, np.flatnonzero(self.query != _NO_WORD)
        )

    def maximal_matches(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard position, query position and length of each maximal match spanning a full window."""
        item_sizes = np.diff(self.items.offsets)
        window_sizes = np.repeat(np.minimum(item_sizes - 1, window), item_sizes)
        match_starts = [np.empty((2, 0), np.int64)]
        match_ends = [np.empty((2, 0), np.int64)]
        for length, starts, low, high in self.search():
            full_windows = np.flatnonzero(window_sizes[starts] == length)
            batch_ids = (
                np.cumsum(high[full_windows] - low[full_windows])
                // _OCCURRENCES_PER_BATCH
            )
            for batch in np.split(full_windows, np.flatnonzero(np.diff(batch_ids)) + 1):
                counts = high[batch] - low[batch]
                hits = np.stack(
                    [
                        self.order[concat_ranges(low[batch], counts)],
                        np.repeat(starts[batch], counts),
                    ]
                )
                match_starts.append(
                    hits[:, self.words[hits[0] - 1] != self.query[hits[1] - 1]]
                )
                hits += length
                match_ends.append(hits[:, self.words[hits[0]] != self.query[hits[1]]])
            if length == window:
                break
        # Match starts and ends alternate along each query-shard alignment, so sorting pairs them up.
        start, end = (np.hstack(points) for points in (match_starts, match_ends))
        start, end = (
            points[:, np.lexsort((points[0], points[0] - points[1]))]
            for points in (start, end)
        )
        sort_order = np.lexsort(start[::-1])
        return (
            start[0, sort_order],
            start[1, sort_order],
            (end[0] - start[0])[sort_order],
        )


def _item_blocks(benchmark: DataFrame) -> Iterator[_Items]:
    """Split the benchmark into blocks of up to ``BLOCK_BYTES`` plus one item. Empty input yields one empty block."""
    items = benchmark.select("item_id", clean_text("text").alias("text")).distinct()
    size_expr = "octet_length(text) + 16"
    num_blocks = math.ceil(
        items.selectExpr(f"zeroifnull(sum({size_expr}))").first()[0] / BLOCK_BYTES
    )
    if num_blocks <= 1:
        yield _Items.of(items.toArrow().sort_by("item_id"))
        return
    sized_df = scratch_table(
        with_running_total(items, ["item_id", "text"], size_expr, "bytes_so_far")
    )
    for block in range(num_blocks):
        yield _Items.of(
            sized_df.where(f"(bytes_so_far - 1) div {BLOCK_BYTES} = {block}")
            .toArrow()
            .sort_by("item_id")
        )


def _scan(spark: SparkSession, items: _Items, window: int, text: Column) -> Column:
    """Return a struct column with the text's ``n_words`` and its ``matches`` against one block of items."""
    span_fields = [(name, pa.int64()) for name in ("start", "length", "item_start")]
    match_type = pa.struct([*span_fields, ("item_id", items.ids.type)])
    result_type = pa.struct(
        [("n_words", pa.int64()), ("matches", pa.list_(match_type))]
    )

    def verbatim_matches(texts: pa.Array) -> pa.Array:
        shard = _Shard(texts, items)
        shard_positions, query_positions, lengths = shard.maximal_matches(window)
        doc_idx, starts = _locate_positions(shard.offsets, shard_positions)
        item_idx, item_starts = _locate_positions(items.offsets, query_positions)
        hits = pa.StructArray.from_arrays(
            [starts, lengths, item_starts, items.ids.take(item_idx)], fields=match_type
        )
        doc_hits = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(texts) + 1)).astype(np.int32), hits
        )
        return pa.StructArray.from_arrays(
            [np.diff(shard.offsets) - 1, doc_hits], fields=result_type
        )

    return make_arrow_udf(spark, verbatim_matches, result_type)(text)


def _with_scan(
    docs: DataFrame, benchmark: DataFrame, text_column: str, window: int, name: str
) -> DataFrame:
    """Add the ``_scan`` struct for the full benchmark. The sparse hits from blocks after the first are joined in."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    text = clean_text(text_column)
    scans = (_scan(spark, items, window, text) for items in _item_blocks(benchmark))
    scanned_df = docs.withColumn(name, next(scans))
    key_col = temp_column_name()
    hits_col = temp_column_name()
    hit_dfs = [
        scratch_table(
            docs.select(F.md5(text).alias(key_col), scan.matches.alias(hits_col))
            .where(F.size(hits_col) > 0)
            .distinct()
        )
        for scan in scans
    ]
    if not hit_dfs:
        return scanned_df
    hits_df = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy(key_col)
        .agg(F.flatten(F.collect_list(hits_col)).alias(hits_col))
    )
    matches = F.sort_array(
        F.concat(F.col(name).matches, F.coalesce(hits_col, F.array()))
    )
    joined_df = lookup_join(
        scanned_df.withColumn(key_col, F.md5(text)), hits_df, key_col, "left"
    )
    return joined_df.withColumn(name, F.col(name).withField("matches", matches)).drop(
        key_col, hits_col
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def add_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc.end, match.start + match.length)
        return F.struct(
            (acc.words + end - F.greatest(acc.end, match.start)).alias("words"),
            end.alias("end"),
        )

    return F.aggregate(
        matches,
        F.expr("struct(0L AS words, 0L AS end)"),
        add_match,
        lambda acc: acc.words,
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 10
) -> DataFrame:
    """Add the verbatim matches between each full text and the ``benchmark`` items (``item_id``, ``text``).

    Text is split into words on non-alphanumeric ASCII characters, and A-Z is lowercased.
    A match must span at least ``window`` words, or the entire item if the item is shorter.

    - ``n_words``: the number of words in the text.
    - ``matches``: ``start``, ``length``, ``item_start`` (in words, zero-based) and ``item_id`` of every
      maximal match, sorted by start. Includes all tied and overlapping matches.
    - ``n_hit``: the number of words covered by at least one match.

    Texts and items that are null or have no words never match. Items are deduplicated, and those
    without an id are reported with a null id. All rows are preserved, including duplicates, and
    existing columns with these names are overwritten.
    """
    name = temp_column_name()
    scan = F.col(name)
    columns = {
        "n_words": scan.n_words,
        "matches": scan.matches,
        "n_hit": _count_covered_words(scan.matches),
    }
    return (
        _with_scan(docs, benchmark, text_column, window, name)
        .withColumns(columns)
        .drop(name)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 10
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, leaving the columns unchanged."""
    name = temp_column_name()
    return (
        _with_scan(docs, benchmark, text_column, window, name)
        .where(F.size(F.col(name).matches) == 0)
        .drop(name)
    )


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the longest verbatim match for each item that shares at least one word with the corpus.

    Returns ``item_id``, ``length``, ``doc_id``, ``start`` and ``item_start``. Ties are broken by the
    last three columns, in ascending order. Use the lengths to tune the window size.
    """
    limit_batch_size(docs.sparkSession)
    texts_df = docs.select(
        F.col(quoted(id_column)).alias("doc_id"), clean_text(text_column).alias("text")
    )
    id_types = dict(benchmark.dtypes)["item_id"], dict(texts_df.dtypes)["doc_id"]
    schema = (
        "item_id {}, length bigint, doc_id {}, start bigint, item_start bigint".format(
            *id_types
        )
    )
    best_match = F.expr(
        "min(struct(-length AS shortness, doc_id, start, item_start)) AS best"
    )

    def select_longest(matches: DataFrame) -> DataFrame:
        return (
            matches.groupBy("item_id")
            .agg(best_match)
            .selectExpr("item_id", "-best.shortness AS length", "best.*")
        )

    def search_block(items: _Items) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _longest_in_shard(chunk, items)
                for batch in batches
                for chunk in slices(batch)
            )

        return scratch_table(select_longest(texts_df.mapInArrow(search_shards, schema)))

    return select_longest(
        reduce(DataFrame.union, map(search_block, _item_blocks(benchmark)))
    ).drop("shortness")


def _longest_in_shard(batch: pa.RecordBatch, items: _Items) -> pa.RecordBatch:
    shard = _Shard(batch["text"], items)
    lengths, range_starts, counts = np.zeros((3, len(items.words)), np.int64)
    for length, starts, low, high in shard.search():
        lengths[starts], range_starts[starts], counts[starts] = length, low, high - low
    item_idx, item_starts = _locate_positions(
        items.offsets, np.arange(len(items.words))
    )
    max_lengths = np.zeros(len(items.ids), np.int64)
    np.maximum.at(max_lengths, item_idx, lengths)
    counts[lengths < max_lengths[item_idx]] = 0
    doc_idx, starts = _locate_positions(
        shard.offsets, shard.order[concat_ranges(range_starts, counts)]
    )
    suffixes = np.repeat(np.arange(len(counts)), counts)
    return pa.record_batch(
        {
            "item_id": items.ids.take(item_idx[suffixes]),
            "length": lengths[suffixes],
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": starts,
            "item_start": item_starts[suffixes],
        }
    )
