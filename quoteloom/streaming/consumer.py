"""Streaming source and base class for feed consumers.

Ticks may arrive days late and must still be processed, so no watermark can be used to evict state.
State is kept in time-partitioned tables instead of the state store, and the cost of a batch depends
on the partitions it affects. Batch processing is idempotent in every consumer, so Spark's replay
after a restart produces exactly-once results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteloom import filesystem
from quoteloom.runtime import short_lived_scratch
from quoteloom.sources.partitioned import MAX_SMALL_FILES, PartitionedTable
from quoteloom.sources.tables import FEED_SCHEMA

FILES_PER_BATCH = 10_000


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet feed from ``path``, either a directory of incoming files or one file."""
    pattern = filesystem.escape_glob(str(path))
    if filesystem.is_file(spark, str(path)):
        # The file source only accepts a single file if it is given as a glob pattern.
        parent, slash, name = pattern.rpartition("/")
        pattern = f"{parent}{slash}{{{name}}}"
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default the source ignores files that are a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


class Consumer(ABC):
    """Maintains one table under ``folder``. Restarting there resumes from the checkpoint."""

    output_mode = "append"
    batches_per_compaction = 100
    max_small_files = MAX_SMALL_FILES

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. The result is passed to ``process`` in micro-batches."""
        return feed_df

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last batch."""

    def logs(self) -> Sequence[PartitionedTable]:
        """Return the tables that accumulate files with each batch and need periodic compaction."""
        return ()

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query with ``every`` as the trigger interval, e.g. ``"1 minute"``.

        Without an interval, the query processes all available data and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                self.process(batch_df)
                if (batch_id + 1) % self.batches_per_compaction == 0:
                    for log_table in self.logs():
                        log_table.compact(self.max_small_files)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(feed_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(feed_df).awaitTermination()
        return self.read()
