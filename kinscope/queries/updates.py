"""Queries that process incremental index updates in batch and streaming modes."""

from pyspark.sql import DataFrame, SparkSession

from kinscope.plans.maintenance import FieldDictionary, IndexReplica, PairTable
from kinscope.sources.collection import read_index
from kinscope.sources.tables import read_table
from kinscope.storage.scratch import create_scratch_folder
from kinscope.streaming.index import UnlistedFieldCounts, VectorUpserts
from kinscope.streaming.matching import StreamingIndexMatcher, WindowedPairMatcher
from kinscope.streaming.responses import ResponseIngest


def feature_dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the field dictionary, merge in new fields from the change feed, and return the result."""
    dictionary = FieldDictionary(spark, create_scratch_folder(spark, "dictionary"))
    dictionary.create(read_table(spark, data_dir, "index_fields"))
    dictionary.merge(read_table(spark, data_dir, "index_updates"))
    return dictionary.table.read()


def index_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into an index replica and label each current document as kept, replaced or inserted."""
    snapshot = read_table(spark, data_dir, "index_docs")
    replica = IndexReplica(spark, create_scratch_folder(spark, "index"))
    replica.create(snapshot)
    replica.merge(read_table(spark, data_dir, "index_updates"))
    return (
        replica.read()
        .join(snapshot.selectExpr("id", "doc_version AS first_version"), "id", "left")
        .selectExpr(
            "id",
            "doc_version",
            "host",
            "content_type",
            "coalesce(array_size(map_keys(doc_fields)), 0) AS n_fields",
            "nvl2(first_version, if(doc_version = first_version, 'kept', 'replaced'), 'inserted') AS origin",
        )
    )


def pair_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the pair table, refresh it from the change feed, and label each pair as added, removed or kept."""
    index = read_index(spark, data_dir)
    table = PairTable(create_scratch_folder(spark, "pairs"), index.fields)
    table.create(index.documents)
    old_pairs = table.read().withColumnRenamed("score", "old_score")
    table.refresh(read_table(spark, data_dir, "index_updates"))
    status = "nvl2(score, nvl2(old_score, 'kept', 'added'), 'removed') AS status"
    return old_pairs.join(table.read(), ["id_a", "id_b"], "full").selectExpr(
        "id_a", "id_b", status, "score"
    )


def stream_vector_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed as streaming upserts and return the resulting vector table."""
    job = VectorUpserts(
        read_index(spark, data_dir), create_scratch_folder(spark, "stream")
    )
    return job.replay(read_table(spark, data_dir, "index_updates"), "arrived_at")


def stream_arrival_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar indexed documents for each add event in the stream."""
    job = StreamingIndexMatcher(
        read_index(spark, data_dir), create_scratch_folder(spark, "stream")
    )
    return job.replay(read_table(spark, data_dir, "index_updates"), "arrived_at")


def stream_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar document pairs in the stream whose add events are at most one hour apart."""
    job = WindowedPairMatcher(
        read_table(spark, data_dir, "index_fields"),
        create_scratch_folder(spark, "stream"),
    )
    return job.replay(read_table(spark, data_dir, "index_updates"), "arrived_at")


def stream_unlisted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of streamed fields not listed by any shard, which indicate a stale field list."""
    job = UnlistedFieldCounts(
        read_table(spark, data_dir, "index_fields"),
        create_scratch_folder(spark, "stream"),
    )
    return job.replay(read_table(spark, data_dir, "index_updates"), "arrived_at")


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the response log into tables and return ingestion statistics per scan."""
    job = ResponseIngest(spark, create_scratch_folder(spark, "stream"))
    return job.replay(read_table(spark, data_dir, "result_pages"), "fetched_at")
