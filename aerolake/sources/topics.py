"""Kafka and file-based implementations of the message topic between the collector and the loader.

Both read messages as ``schemas.MESSAGE_SCHEMA`` rows and publish rows with ``key``, ``value`` and ``topic``,
optionally with the ``timestamp`` and ``request_id`` of the originating API response.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aerolake.operators.frames import ROW_INDEX_IN_PARTITION, empty_frame
from aerolake.schemas import MESSAGE_SCHEMA
from aerolake.session import SMALL_ROW_GROUPS
from aerolake.sinks.folders import Folder
from aerolake.sources.tables import stream_parquet

DEFAULT_TOPIC = "airports"
# The broker's maximum message size: 50 MiB.
MAX_MESSAGE_BYTES = 52_428_800

_KAFKA_SCHEME = "kafka://"


class Topic(ABC):
    """A message log that supports batch reads, streaming reads and publishing."""

    def __init__(
        self,
        spark: SparkSession,
        name: str | None,
        max_message_bytes: int = MAX_MESSAGE_BYTES,
    ):
        self.spark = spark
        self.name = name
        self.max_message_bytes = max_message_bytes

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all retained messages."""

    @abstractmethod
    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream from the earliest offsets, with at most ``batch_size`` messages (or files) per trigger.

        This limit does not respect log order, so order-sensitive jobs must limit their own batches.
        """

    def publish(self, messages_df: DataFrame) -> None:
        """Publish rows with ``key`` and ``value`` columns. A value exceeding the size limit fails the job."""
        columns = set(messages_df.columns)
        error_sql = f"'a message of ' || octet_length(value) || ' bytes exceeds {self.max_message_bytes}'"
        self._send(
            messages_df.selectExpr(
                "string(key) AS key",
                f"if(octet_length(value) > {self.max_message_bytes}, raise_error({error_sql}), binary(value)) AS value",
                (
                    "timestamp"
                    if "timestamp" in columns
                    else "current_timestamp() AS timestamp"
                ),
                (
                    "request_id"
                    if "request_id" in columns
                    else "bigint(NULL) AS request_id"
                ),
            ).withColumn("topic", lit(self.name or DEFAULT_TOPIC))
        )

    @abstractmethod
    def _send(self, df: DataFrame) -> None:
        """Write rows with ``key``, ``value``, ``timestamp``, ``request_id`` and ``topic`` columns."""


class FolderTopic(Topic):
    """A topic backed by Parquet files, for one publisher at a time. Without a name, it reads all topics in them."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        max_message_bytes: int = MAX_MESSAGE_BYTES,
    ):
        super().__init__(spark, name, max_message_bytes)
        self.path = path

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.path).exists():
            return empty_frame(self.spark, MESSAGE_SCHEMA)
        return self._own(self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def stream(self, batch_size: int | None = None) -> DataFrame:
        return self._own(
            stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, batch_size)
        )

    def _own(self, df: DataFrame) -> DataFrame:
        return (df.filter(col("topic") == self.name) if self.name else df).selectExpr(
            *MESSAGE_SCHEMA.names
        )

    def _send(self, df: DataFrame) -> None:
        next_offset = (
            self.read().selectExpr("coalesce(max(msg_offset) + 1, 0)").first()[0]
        )
        # Each task writes one topic partition.
        df.selectExpr(
            f"{next_offset}L + {ROW_INDEX_IN_PARTITION} AS msg_offset",
            "spark_partition_id() AS msg_partition",
            "topic",
            "key AS msg_key",
            "timestamp AS msg_time",
            "request_id",
            "value AS msg_value",
        ).write.mode("append").options(**SMALL_ROW_GROUPS).parquet(self.path)


class KafkaTopic(Topic):
    """A topic on a Kafka cluster. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, name)
        self._connection = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read_options(self, batch_size: int | None = None) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            # Parsing is the bottleneck, so parallelism must not be capped at the topic's partition count.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **({"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}),
            **self._connection,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.max.request.size": str(self.max_message_bytes),
            "kafka.buffer.memory": str(2 * self.max_message_bytes),
            **self._connection,
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(batch_size))
            .load()
        )

    def _send(self, df: DataFrame) -> None:
        to_kafka_records(df).write.format("kafka").options(
            **self.write_options()
        ).save()


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Convert rows to the Kafka sink schema. It has no request ID or timestamp column, so those go in headers."""
    headers = encode_headers_sql(
        {"request_id": "request_id", "epoch_micros": "unix_micros(timestamp)"}
    )
    return df.selectExpr("key", "value", "topic", headers)


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``schemas.MESSAGE_SCHEMA``. Other producers may omit the headers."""
    return df.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        "topic",
        "string(key) AS msg_key",
        f"coalesce(timestamp_micros({decode_header_sql('epoch_micros')}), timestamp) AS msg_time",
        f"{decode_header_sql('request_id')} AS request_id",
        "value AS msg_value",
    )


def encode_headers_sql(header_exprs: Mapping[str, str]) -> str:
    """Return SQL that builds the Kafka ``headers`` column from a mapping of names to integer SQL expressions."""
    headers = (
        f"struct('{name}' AS key, binary(string({expr})) AS value)"
        for name, expr in header_exprs.items()
    )
    return f"array({', '.join(headers)}) AS headers"


def decode_header_sql(name: str) -> str:
    """Return SQL that decodes a Kafka header as a bigint, or null if it is missing or invalid."""
    return f"try_cast(string(get(filter(headers, header -> header.key = '{name}'), 0).value) AS bigint)"


def open_topic(
    spark: SparkSession,
    address: str,
    name: str = DEFAULT_TOPIC,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open topic ``name`` at ``address``, either ``kafka://host:port[,host:port]`` or a directory path."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopic(spark, address.removeprefix(_KAFKA_SCHEME), name, options)
    return FolderTopic(spark, address, name)
