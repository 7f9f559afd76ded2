"""Base class and source for streaming jobs that read a Parquet directory as a restartable stream."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kinscope.storage.files import SharedPath
from kinscope.storage.scratch import create_scratch_folder, scratch_scope
from kinscope.storage.tables import PartTable

# Name of a table's initial part. Jobs attempt this write again on every startup.
SNAPSHOT = "snapshot"


def read_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``input_dir`` recursively as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


class FeedJob(ABC):
    """A streaming job that stores its checkpoint and tables under one ``folder``.

    On restart, Spark replays the unfinished micro-batch under the same name. Tables skip names
    that are already committed, which gives exactly-once semantics.
    """

    output_mode = "append"
    # The tables that ``process`` overwrites or compacts.
    tables: Sequence[PartTable] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to ``process``."""
        return feed

    @abstractmethod
    def process(self, batch: DataFrame, name: str) -> None:
        """Process one micro-batch and commit its output under ``name``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's results so far."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, running until all available data is processed.

        With an ``interval`` the query runs until it is stopped. After each micro-batch it cleans up
        scratch space and expires obsolete parts of the job's tables.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch, f"batch-{batch_id}")
            for table in self.tables:
                table.expire(keep=[SNAPSHOT])

        writer = (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def replay(
        self, log: DataFrame, time_column: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay a recorded feed through a new job in time order and return the result.

        The log is split into batches of similar size. The query stops after each batch and resumes from
        its checkpoint for the next, as it would under a scheduler.
        """
        replay_dir = SharedPath(self.spark, create_scratch_folder(self.spark, "replay"))
        staging_dir = replay_dir / "waiting"
        input_dir = replay_dir / "inbox"
        time_micros = F.unix_micros(time_column)
        quantiles = [i / num_batches for i in range(1, num_batches + 1)]
        upper_bounds = log.agg(F.percentile_approx(time_micros, quantiles)).first()[
            0
        ] or [0]
        batch_index = F.size(
            F.filter(F.lit(upper_bounds), lambda bound: bound < time_micros)
        )
        log.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            str(staging_dir)
        )
        for i in range(num_batches):
            partition_dir = staging_dir / f"delivery={i}"
            if partition_dir.exists():
                partition_dir.move_to(input_dir / str(i))
                self.start(
                    read_feed(self.spark, str(input_dir), log.schema)
                ).awaitTermination()
        return self.result()
