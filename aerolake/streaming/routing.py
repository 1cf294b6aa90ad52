"""Split page messages into individual documents and route them to per-category topics."""

import re
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays, try_element_at, when
from pyspark.sql.streaming import DataStreamWriter

from aerolake.functions.json_text import split_json_object
from aerolake.functions.labels import CATEGORY_CODES, UNKNOWN, category_label
from aerolake.operators.json_objects import parse_objects
from aerolake.plans.ingest import MESSAGE_OFFSET_COLUMNS
from aerolake.schemas import INT, LOG_ORDER, TEXT, build_struct
from aerolake.session import prefer_small_batches, new_scratch_path
from aerolake.sources.tables import stream_table
from aerolake.sources.topics import (
    DEFAULT_TOPIC,
    KafkaTopic,
    decode_header_sql,
    encode_headers_sql,
)
from aerolake.streaming.jobs import StreamJob

REJECTED = "rejected"
ROUTES = (*CATEGORY_CODES, UNKNOWN, REJECTED)

_RECORD_SCHEMA = "key string, value binary, headers array<struct<key: string, value: binary>>, topic string"


def route_documents(messages: DataFrame) -> DataFrame:
    """Return one row per JSON object in a page's items, with its ``key``, ``route`` and verbatim text as ``value``.

    A message that is not a valid page is sent unchanged to the dead-letter route ``rejected``, with a null key and
    ``item_pos`` -1.
    """
    prefer_small_batches(messages.sparkSession)
    pages_df = messages.select(
        *MESSAGE_OFFSET_COLUMNS,
        "msg_value",
        split_json_object(col("msg_value"), (), "items").alias("page"),
    )
    is_page = "page.is_complete AND page.items IS NOT NULL"
    items_df = pages_df.selectExpr(
        *MESSAGE_OFFSET_COLUMNS,
        f"{is_page} AS is_page",
        f"if({is_page}, NULL, msg_value) AS refused",
        f"if({is_page}, page.items, NULL) AS items",
    ).selectExpr(
        *MESSAGE_OFFSET_COLUMNS,
        "is_page",
        "refused",
        "posexplode_outer(items) AS (item_pos, item)",
    )
    routable_df = items_df.filter("NOT is_page OR startswith(item, '{')")
    return parse_objects(
        routable_df, col("item"), build_struct(_id=TEXT, type=INT), "doc"
    ).select(
        *MESSAGE_OFFSET_COLUMNS,
        expr("coalesce(item_pos, -1) AS item_pos"),
        when(col("is_page"), category_label("doc.type"))
        .otherwise(REJECTED)
        .alias("route"),
        col("doc._id").alias("key"),
        expr("coalesce(binary(item), refused) AS value"),
    )


class DocumentRouter(StreamJob):
    """Publishes each document to its route's topic, with its source topic position in the headers.

    ``topics`` maps routes to topic names, such as ``airports.heliport``. If ``broker`` is set, messages are written
    to its Kafka cluster with at-least-once delivery. Otherwise each topic is a directory, written exactly once
    per message.
    """

    def __init__(
        self, spark: SparkSession, folder: str, broker: KafkaTopic | None = None
    ):
        super().__init__(spark, folder)
        self.broker = broker
        self.topics = {
            route: f"{broker.name if broker else DEFAULT_TOPIC}.{_slugify(route)}"
            for route in ROUTES
        }

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        headers = encode_headers_sql({name: name for name in LOG_ORDER})
        topic = _map_column_values("route", self.topics).alias("topic")
        stream_writer = (
            route_documents(messages)
            .select("key", "value", expr(headers), topic)
            .writeStream
        )
        if self.broker:
            return stream_writer.format("kafka").options(**self.broker.write_options())
        return (
            stream_writer.format("parquet")
            .partitionBy("topic")
            .option("path", f"{self.folder}/topics")
        )

    def result(self) -> DataFrame:
        if self.broker:
            options = self.broker.read_options() | {
                "subscribe": ",".join(self.topics.values())
            }
            records_df = self.spark.read.format("kafka").options(**options).load()
        else:
            records_df = self.spark.read.schema(_RECORD_SCHEMA).parquet(
                f"{self.folder}/topics"
            )
        route_by_topic = {topic: route for route, topic in self.topics.items()}
        return records_df.withColumn(
            "route", _map_column_values("topic", route_by_topic)
        ).selectExpr(
            f"int({decode_header_sql('msg_partition')}) AS msg_partition",
            f"{decode_header_sql('msg_offset')} AS msg_offset",
            f"int({decode_header_sql('item_pos')}) AS item_pos",
            "route",
            "string(key) AS airport_id",
            f"if(route = '{REJECTED}', NULL, string(value)) AS document",
        )


def _slugify(label: str) -> str:
    """Convert a label to a slug that is valid in a topic name."""
    ascii_label = (
        unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode()
    )
    return "-".join(re.findall("[a-z0-9]+", ascii_label.lower()))


def _map_column_values(column: str, mapping: dict[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), col(column)
    )


def stream_route_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each document to its category topic and return the messages read back from those topics."""
    job = DocumentRouter(spark, new_scratch_path(spark, "routes"))
    return job.drain(
        stream_table(spark, data_dir, "airport_messages", in_any_order=True)
    )
