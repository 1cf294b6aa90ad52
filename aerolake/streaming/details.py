"""Load airports along with the runways and radio frequencies that the flattened rows omit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode
from pyspark.sql.streaming import DataStreamWriter

from aerolake.operators.frames import union_all
from aerolake.operators.json_objects import get_typed_field
from aerolake.plans.ingest import (
    MESSAGE_OFFSET_COLUMNS,
    get_source_fields,
    flat_columns,
    parse_messages,
    unnest_items,
)
from aerolake.schemas import (
    AIRPORT_SCHEMA,
    AIRPORT_COLUMNS,
    DOUBLE,
    INT,
    LOG_ORDER,
    TEXT,
    build_struct,
)
from aerolake.session import new_scratch_path
from aerolake.sinks.bucketed_table import BucketedTable
from aerolake.sinks.insert_if_absent import insert_if_absent
from aerolake.sources.tables import stream_table
from aerolake.streaming.jobs import StreamJob
from aerolake.streaming.ordered_batches import foreach_ordered_batch

_ELEMENT_KEY = ["airport_id", "element_pos"]
RUNWAY_SCHEMA = build_struct(
    airport_id=TEXT, element_pos=INT, designator=TEXT, meters=INT
)
FREQUENCY_SCHEMA = build_struct(airport_id=TEXT, element_pos=INT, name=TEXT, mhz=DOUBLE)


class DetailLoader(StreamJob):
    """Load airport, runway and frequency tables from each airport's first document with an id and an ICAO code.

    Each batch writes the child tables before the airport table, and inserts only missing rows. A stored airport
    therefore always has all its child rows, and retrying a partially written batch completes it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, batch_bytes: int | None = None
    ):
        super().__init__(spark, folder)
        self.batch_bytes = batch_bytes
        self.airports = BucketedTable(
            spark, f"{folder}/airports", AIRPORT_SCHEMA, "airport_id"
        )
        self.runways = BucketedTable(
            spark, f"{folder}/runways", RUNWAY_SCHEMA, "airport_id"
        )
        self.frequencies = BucketedTable(
            spark, f"{folder}/frequencies", FREQUENCY_SCHEMA, "airport_id"
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        payloads = messages.select(*MESSAGE_OFFSET_COLUMNS, "msg_value")
        return foreach_ordered_batch(
            payloads,
            MESSAGE_OFFSET_COLUMNS,
            f"{self.folder}/batches",
            self._apply,
            self.batch_bytes,
        )

    def result(self) -> DataFrame:
        runways = self.runways.read().selectExpr(
            *_ELEMENT_KEY, "'runway' AS kind", "designator AS label", "meters"
        )
        frequencies = self.frequencies.read().selectExpr(
            *_ELEMENT_KEY, "'frequency' AS kind", "name AS label", "mhz"
        )
        return union_all([runways, frequencies]).select(
            "airport_id", "kind", "element_pos", "label", "meters", "mhz"
        )

    def _apply(self, messages: DataFrame, batch_id: int) -> None:
        pages = parse_messages(
            messages, {*get_source_fields(AIRPORT_COLUMNS), "frequencies"}
        )
        airports_df = unnest_items(pages, MESSAGE_OFFSET_COLUMNS).select(
            *LOG_ORDER, *flat_columns(), "doc.runways", "doc.frequencies"
        )
        valid_df = airports_df.filter("airport_id IS NOT NULL AND icao IS NOT NULL")
        insert_if_absent(
            valid_df,
            self.airports,
            ["airport_id"],
            LOG_ORDER,
            before_write=self._write_details,
        )

    def _write_details(self, new_airports: DataFrame) -> None:
        for array_col, table in {
            "runways": self.runways,
            "frequencies": self.frequencies,
        }.items():
            elements = new_airports.select(
                "airport_id", posexplode(array_col).alias("element_pos", "element")
            )
            value_cols = (
                get_typed_field("element", field)
                for field in table.schema
                if field.name not in _ELEMENT_KEY
            )
            insert_if_absent(
                elements.select(*_ELEMENT_KEY, *value_cols),
                table,
                _ELEMENT_KEY,
                _ELEMENT_KEY,
            )


def stream_load_details(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Load the topic into consistent airport, runway and frequency tables, and return the runways and frequencies."""
    job = DetailLoader(spark, new_scratch_path(spark, "details"), batch_bytes)
    return job.drain(stream_table(spark, data_dir, "airport_messages"))
