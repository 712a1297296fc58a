"""Base class and helpers for streaming jobs: checkpointing, off-heap state and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from specyard.session import is_local_mode, shuffle_partitions, count_task_slots

# Data can arrive arbitrarily late, so state cannot be evicted by a watermark. Store it on disk with RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job with its checkpoint and outputs under ``location``. Restarts resume from that checkpoint."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.progress = f"{location}/progress"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful transformations."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark can replay the last batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``. Without one, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        settings = dict(STATE_SETTINGS)
        if is_local_mode(self.spark):
            # State partitions are never coalesced, and the default of 200 state stores would overload one machine.
            settings["spark.sql.shuffle.partitions"] = str(count_task_slots(self.spark))
        with _with_default_settings(self.spark, settings):
            return writer.foreachBatch(self.write_batch).start(
                checkpointLocation=self.progress
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the output table."""
        self.start(stream).awaitTermination()
        return self.read()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query retains the settings it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to multiple sinks. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, however late its duplicates arrive. ``key`` must not be null.

    Streaming deduplication shuffles all duplicates of a key to one task. To avoid skew, this first deduplicates on
    the key salted by input partition, so a hot key sends at most one row per salt value to the final stage.
    """
    salt = F.spark_partition_id() % (8 * shuffle_partitions(stream.sparkSession))
    return (
        stream.withColumn("_origin", salt)
        .dropDuplicates([key, "_origin"])
        .drop("_origin")
        .dropDuplicates([key])
    )
