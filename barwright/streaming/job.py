"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barwright.locations import Location
from barwright.scaling.scratch import scratch_scope
from barwright.session import default_settings

# State is never evicted without a watermark, so keep it on disk in RocksDB instead of on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def foreach_batch_writer(
    stream: DataFrame, write_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a sink that writes each micro-batch, then frees its scratch space so the stream can run indefinitely."""

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            write_batch(batch)

    return stream.writeStream.foreachBatch(process_batch)


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under one root folder.

    A job started on an existing root resumes from its checkpoint. Spark then replays the in-flight
    micro-batch, so batch writes must be idempotent.
    """

    def __init__(self, root: Location):
        self.root = root

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of the micro-batches processed so far."""

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the job, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer(*streams).option(
            "checkpointLocation", (self.root / "checkpoint").path
        )
        with default_settings(self.root.spark, _ROCKSDB_STATE_CONFIG):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()
