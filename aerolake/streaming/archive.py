"""Archive raw topic messages beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructType

from aerolake.functions.payloads import byte_length
from aerolake.functions.times import utc_date
from aerolake.plans.ingest import MESSAGE_OFFSET_COLUMNS
from aerolake.schemas import AIRPORT_SCHEMA, MESSAGE_SCHEMA, build_struct
from aerolake.session import new_scratch_path
from aerolake.sinks.bucketed_table import BucketedTable
from aerolake.sources.tables import stream_parquet, stream_table
from aerolake.streaming.jobs import StreamJob
from aerolake.streaming.loader import Loader

_ARCHIVE_SCHEMA = StructType([*MESSAGE_SCHEMA, *build_struct(msg_date=DateType())])


class TopicArchive(StreamJob):
    """Archive of raw messages, partitioned by UTC date. Spark's file sink provides exactly-once writes."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        with_date = messages.withColumn("msg_date", utc_date("msg_time"))
        return (
            with_date.writeStream.format("parquet")
            .partitionBy("msg_date")
            .option("path", f"{self.folder}/messages")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(_ARCHIVE_SCHEMA).parquet(
            f"{self.folder}/messages"
        )

    def inventory(self) -> DataFrame:
        """Return the message count, payload size and offset range per date and topic partition."""
        return (
            self.result()
            .groupBy("msg_date", "msg_partition")
            .agg(
                count("*").alias("messages"),
                F.sum(byte_length("msg_value")).alias("payload_bytes"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )

    def stream(self) -> DataFrame:
        """Replay the archived messages as a stream that jobs can read in place of the topic."""
        return stream_parquet(
            self.spark, f"{self.folder}/messages", _ARCHIVE_SCHEMA
        ).select(*MESSAGE_SCHEMA.names)


def _archive_topic(spark: SparkSession, data_dir: str) -> TopicArchive:
    archive = TopicArchive(spark, new_scratch_path(spark, "archive"))
    archive.drain(stream_table(spark, data_dir, "airport_messages", in_any_order=True))
    return archive


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offsets and return each archived message with its payload's SHA-256."""
    archived = _archive_topic(spark, data_dir).result()
    return archived.selectExpr(
        *MESSAGE_OFFSET_COLUMNS,
        "topic",
        "msg_key",
        "msg_time",
        "sha2(msg_value, 256) AS payload_sha256",
    )


def stream_archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic partitioned by date and return the archive's summary statistics."""
    return _archive_topic(spark, data_dir).inventory()


def restore_from_archive(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Archive the topic, then rebuild the airport table by replaying only the archive, in log order."""
    folder = new_scratch_path(spark, "restore")
    target = BucketedTable(spark, f"{folder}/airports", AIRPORT_SCHEMA, "airport_id")
    Loader(target, f"{folder}/progress", batch_bytes=batch_bytes).drain(
        _archive_topic(spark, data_dir).stream()
    )
    return target.read()
