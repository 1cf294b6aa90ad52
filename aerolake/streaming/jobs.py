"""Shared trigger, checkpoint and output handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerolake.operators.frames import cached
from aerolake.session import fallback_settings
from aerolake.sinks.batch_log import BatchLog

DEFAULT_INTERVAL = "30 seconds"

# Per-airport state outgrows the executor heap, so use RocksDB unless the session config overrides it.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_path``.

    The query triggers a micro-batch every ``interval`` until stopped. If None, it processes the available data and stops.
    """
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint, state and output in one folder and resume from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's folder. Safe to call while the job is running."""

    def start(
        self, *streams: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the job."""
        with fallback_settings(self.spark, _ROCKSDB_STATE_SETTINGS):
            return start_query(
                self.writer(*streams), f"{self.folder}/progress", interval
            )

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(*streams, interval=None).awaitTermination()
        return self.result()


def apply_watermark(
    stream: DataFrame, event_time: str, lateness: str | None
) -> DataFrame:
    """Add a watermark so Spark can evict state and drop rows more than ``lateness`` late. None disables it."""
    return stream.withWatermark(event_time, lateness) if lateness else stream


def track_keys(
    stream: DataFrame, keys: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys`` and add ``is_new``, which flags keys first seen in the current micro-batch.

    Unlike streaming ``dropDuplicates``, this does a partial aggregation before the shuffle, so hot keys stay cheap.
    Batches are identified by batch id, which is stable across retries.
    """
    with_batch_id = stream.withColumn(
        "_batch_id", arrow_udf(_batch_id, "bigint")(lit(True))
    )
    return with_batch_id.groupBy(*keys).agg(
        *aggregates, first_seen_in_batch(lit(True)).alias("is_new")
    )


def first_seen_in_batch(condition: Column) -> Column:
    """Build an aggregate for :func:`track_keys` that is true if the key first met ``condition`` in this micro-batch."""
    return F.min(when(condition, col("_batch_id"))) == F.max("_batch_id")


def _batch_id(rows: pa.Array) -> pa.Array:
    """Read the current micro-batch id from the task's local properties, since no SQL function exposes it."""
    return pa.repeat(
        int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
    )


def log_updates(
    aggregated: DataFrame,
    batch_log: BatchLog,
    summarise: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Append each micro-batch's updated aggregate rows, or a summary of them, to ``batch_log``."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if batch_log.holds(batch_id):
            _advance_state(updates)
        else:
            batch_log.add(batch_id, summarise(updates) if summarise else updates)

    return aggregated.writeStream.outputMode("update").foreachBatch(write_batch)


def foreach_update_batch(
    aggregated: DataFrame, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch's updated rows to ``batch_handler``, which may read them repeatedly or not at all."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            _advance_state(updates)
            batch_handler(updates, batch_id)

    return aggregated.writeStream.outputMode("update").foreachBatch(process_batch)


def _advance_state(updates: DataFrame) -> None:
    """Force full evaluation of a micro-batch, which Spark requires to commit its state."""
    updates.write.format("noop").mode("append").save()
