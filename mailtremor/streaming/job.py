"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mailtremor.session import STREAMING_OPTIONS, temporary_options
from mailtremor.sources.scratch import Workspace

_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that writes its checkpoints and results to the `store` directory.

    Spark logs each micro-batch's offsets before running it, and every job writes its output
    idempotently by batch ID. A job restarted on the same directory therefore resumes where the last
    run stopped, even mid-batch, with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark = spark
        self.store = store

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest committed micro-batch."""

    def start(
        self, stream: DataFrame, *, partitions: int | None = None, **trigger: bool | str
    ) -> list[StreamingQuery]:
        """Start the job's queries, passing `trigger` to `DataStreamWriter.trigger`.

        On the first run, `partitions` sets the number of state partitions, defaulting to the session's
        shuffle partition count. That number is fixed for the lifetime of the checkpoint. State is
        stored in RocksDB unless the session configures another state store provider.
        """
        writers, trigger = self.writers(stream), trigger or {
            "processingTime": "0 seconds"
        }
        original_partitions = self.spark.conf.get(_PARTITIONS_CONFIG_KEY)
        # Each query copies the session config at startup, so the override can be reverted afterwards.
        self.spark.conf.set(_PARTITIONS_CONFIG_KEY, partitions or original_partitions)
        try:
            with temporary_options(self.spark, STREAMING_OPTIONS):
                return [
                    writer.option(
                        "checkpointLocation", f"{self.store}/checkpoints/{name}"
                    )
                    .trigger(**trigger)
                    .start()
                    for name, writer in writers.items()
                ]
        finally:
            self.spark.conf.set(_PARTITIONS_CONFIG_KEY, original_partitions)

    def catch_up(self, stream: DataFrame, *, partitions: int | None = None) -> None:
        """Process all available data in micro-batches, then stop."""
        queries = self.start(stream, partitions=partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def build_update_writer(
    df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode writer that passes each micro-batch and its ID to `batch_handler`."""

    def process_batch_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        workspace = Workspace(batch_df.sparkSession)
        batch_handler(batch_df, batch_id)
        workspace.keep_only()

    return df.writeStream.outputMode("update").foreachBatch(process_batch_and_clean_up)
