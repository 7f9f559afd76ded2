"""Streaming jobs that find matches for documents as they are added."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinscope.kernels.reducers import AllMatches
from kinscope.operators.filing import most_frequent_dimensions, stable_buckets
from kinscope.operators.lookup import lookup_join
from kinscope.operators.packing import to_packed_vectors, materialize_vectors
from kinscope.operators.ranking import top_n_per_group
from kinscope.operators.sparse_join import similar_pairs
from kinscope.operators.tiles import join_buckets
from kinscope.operators.vectorizers import field_lengths
from kinscope.plans.similarity import DEFAULT_THRESHOLD
from kinscope.sources.changes import select_additions
from kinscope.sources.collection import Collection
from kinscope.storage.scratch import materialize, scratch_scope, store
from kinscope.storage.tables import KeyedTable, PartTable
from kinscope.streaming.feed import SNAPSHOT, FeedJob

_VECTORS = "id string, dims array<string>, weights array<double>"

# The index is sorted by bucket, and a bucket's leading bits identify its shard. Above this many
# shards, a batch reads nearly every file anyway, so filtering by shard does not help.
MAX_NAMED_SHARDS = 10_000
_SHARD = "shiftright(bucket, 43) AS shard"
# Vectors too long to be bucketed are stored in a sentinel bucket that every batch reads.
_UNBUCKETED = 2**63 - 1


class StreamingIndexMatcher(FeedJob):
    """Matches each added document against similar documents in a static index.

    The index is vectorized, bucketed and sorted by bucket once. Each micro-batch then reads only the
    buckets of its own documents and joins them as stored. Duplicates can arrive arbitrarily late, so
    the deduplication state retains every version number.
    """

    _MATCHES = "doc_version bigint, id string, match_id string, score double"

    def __init__(
        self, index: Collection, folder: str, threshold: float = DEFAULT_THRESHOLD
    ):
        super().__init__(index.documents.sparkSession, folder)
        self._fields = index.fields
        self._threshold = threshold
        self.matches = PartTable(self.spark, f"{folder}/matches", self._MATCHES)
        dimension_counts = PartTable(
            self.spark, f"{folder}/order", "hash bigint, count bigint"
        )
        postings_schema = (
            f"{_VECTORS}, buckets array<bigint>, bucket bigint, shard bigint"
        )
        self._index = PartTable(self.spark, f"{folder}/index", postings_schema)
        with scratch_scope():
            if needs_snapshot := not self._index.has(SNAPSHOT):
                vectors = materialize_vectors(field_lengths(index))
                dimension_counts.append(SNAPSHOT, most_frequent_dimensions(vectors))
            self._buckets = stable_buckets(dimension_counts.read(), threshold)
            if needs_snapshot:
                # Deduplicate rows that differ only in an additional key column, so they produce one match.
                vectors = (
                    vectors
                    if index.keys == ("id",)
                    else vectors.select("id", "dims", "weights").distinct()
                )
                bucketed = materialize(
                    vectors.withColumn("buckets", F.array_distinct(self._buckets))
                )
                bucketed = bucketed.selectExpr(
                    "*", f"explode(coalesce(buckets, array({_UNBUCKETED}))) AS bucket"
                )
                self._index.append(
                    SNAPSHOT, bucketed.selectExpr("*", _SHARD).orderBy("bucket", "id")
                )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return (
            select_additions(feed)
            .select("doc_version", "id", "doc_fields")
            .dropDuplicates(["doc_version"])
        )

    def process(self, batch: DataFrame, name: str) -> None:
        # State is updated only when the batch is evaluated, so always materialize it in full.
        new_docs = Collection(materialize(batch), self._fields, ("doc_version", "id"))
        bucketed = materialize(
            to_packed_vectors(field_lengths(new_docs)).withColumn(
                "buckets", self._buckets
            )
        )
        reducer = AllMatches(("id", "doc_version"))
        matches = join_buckets(
            bucketed, self.candidates(bucketed), reducer, threshold=self._threshold
        )
        self.matches.append(
            name,
            matches.selectExpr(
                "doc_version_a AS doc_version",
                "id_a AS id",
                "id_b AS match_id",
                "score",
            ),
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def candidates(self, bucketed: DataFrame) -> DataFrame:
        """Return index vectors once per bucket shared with ``bucketed``, or all if any input row is unbucketed."""
        buckets = bucketed.selectExpr(
            f"explode_outer(buckets || array({_UNBUCKETED})) AS bucket"
        ).distinct()
        probe_buckets = store(buckets, needs_all="bool_or(bucket IS NULL)")
        postings = self._index.read()
        if not probe_buckets.metrics["needs_all"]:
            if 0 < probe_buckets.rows <= MAX_NAMED_SHARDS:
                shards = {
                    str(row.shard)
                    for row in probe_buckets.frame.selectExpr(_SHARD).collect()
                }
                postings = postings.where(f"shard IN ({', '.join(shards)})")
            postings = lookup_join(postings, probe_buckets, "bucket", "semi")
        return postings.drop("shard")


class WindowedPairMatcher(FeedJob):
    """Finds similar documents that were added at most ``window`` apart.

    The feed is ordered by ``arrived_at``, and only additions that arrive within ``max_delay`` of
    their ``event_time`` are used. Once the feed advances more than ``window + max_delay`` past a
    document's event time, it can no longer match and is evicted from the ``recent`` table.
    """

    _PAIRS = (
        "version_a bigint, version_b bigint, id_a string, id_b string, score double"
    )
    _RECENT = (
        f"doc_version bigint, event_micros bigint, arrived_micros bigint, {_VECTORS}"
    )

    def __init__(
        self,
        fields: DataFrame,
        folder: str,
        threshold: float = DEFAULT_THRESHOLD,
        window: timedelta = timedelta(hours=1),
        max_delay: timedelta = timedelta(hours=1),
    ):
        super().__init__(fields.sparkSession, folder)
        self._fields = fields
        self._threshold = threshold
        self._window, self._max_delay = (
            duration // timedelta(microseconds=1) for duration in (window, max_delay)
        )
        self.pairs = KeyedTable(
            self.spark, f"{folder}/pairs", self._PAIRS, ["version_a", "version_b"]
        )
        self.recent = PartTable(self.spark, f"{folder}/recent", self._RECENT)

    def prepare(self, feed: DataFrame) -> DataFrame:
        additions = select_additions(feed).selectExpr(
            "doc_version",
            "id",
            "unix_micros(event_time) AS event_micros",
            "unix_micros(arrived_at) AS arrived_micros",
            "doc_fields",
        )
        return additions.where(
            f"arrived_micros - event_micros BETWEEN 0 AND {self._max_delay}"
        )

    def process(self, batch: DataFrame, name: str) -> None:
        if self.recent.has(name):
            return
        keys = ("doc_version", "event_micros", "arrived_micros", "id")
        new_docs = Collection(
            top_n_per_group(batch, ["doc_version"], ["id"]), self._fields, keys
        )
        existing = self.recent.read().selectExpr("*", "false AS is_new")
        combined = existing.unionByName(
            to_packed_vectors(field_lengths(new_docs)).selectExpr("*", "true AS is_new")
        )
        vectors = store(
            top_n_per_group(combined, ["doc_version"], ["is_new"]),
            now="coalesce(max(arrived_micros), 0)",
        )
        self.pairs.upsert(name, self._new_pairs(vectors.frame))
        eviction_cutoff = vectors.metrics["now"] - self._max_delay - self._window
        self.recent.replace(
            name,
            vectors.frame.where(f"event_micros >= {eviction_cutoff}").drop("is_new"),
        )

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _new_pairs(self, vectors: DataFrame) -> DataFrame:
        """Compare each new document with all documents in the same or an adjacent time slot."""
        candidates = vectors.withColumn(
            "slot", F.expr(f"event_micros DIV {self._window}")
        )
        probes = candidates.where("is_new").withColumn(
            "slot", F.expr("explode(sequence(slot - 1, slot + 1))")
        )
        passthrough_cols = ["doc_version", "event_micros", "is_new"]
        in_order = "doc_version_a < doc_version_b"
        return (
            similar_pairs(
                probes,
                self._threshold,
                others=candidates,
                within=["slot"],
                carry=passthrough_cols,
            )
            .where(
                f"abs(event_micros_a - event_micros_b) <= {self._window} AND ({in_order} OR NOT is_new_b)"
            )
            .selectExpr(
                "least(doc_version_a, doc_version_b) AS version_a",
                "greatest(doc_version_a, doc_version_b) AS version_b",
                f"if({in_order}, id_a, id_b) AS id_a",
                f"if({in_order}, id_b, id_a) AS id_b",
                "score",
            )
        )
