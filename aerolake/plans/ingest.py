"""Parse raw messages into flat airport rows. Every step supports batch and streaming input and avoids a shuffle."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructType, VariantType

from aerolake.functions.payloads import byte_length, decode_utf8
from aerolake.operators.json_objects import parse_objects
from aerolake.schemas import (
    AIRPORT_COLUMNS,
    DOCUMENT_SCHEMA,
    INT,
    LOG_ORDER,
    PAGING_COLUMNS,
    build_struct,
)
from aerolake.sources.tables import read_table

MESSAGE_OFFSET_COLUMNS = ("msg_partition", "msg_offset")

# Maps each flat column to its source expression over the ``doc`` struct.
FLAT_COLUMN_SOURCES = {
    "airport_id": "doc._id",
    "name": "doc.name",
    "icao": "doc.icaoCode",
    "iata": "doc.iataCode",
    "country": "doc.country",
    "longitude": "get(doc.geometry.coordinates, 0)",
    "latitude": "get(doc.geometry.coordinates, 1)",
    "airport_type": "doc.type",
    "elevation_meters": "doc.elevation.value",
    "mag_declination": "doc.magneticDeclination",
    "ppr": "doc.ppr",
    "is_private": "doc.private",
    "skydive_activity": "doc.skydiveActivity",
    "winch_only": "doc.winchOnly",
    "runway_count": "coalesce(array_size(doc.runways), {without_runways})",
    "created_at": "doc.createdAt",
    "updated_at": "doc.updatedAt",
    "created_by": "doc.createdBy",
    "updated_by": "doc.updatedBy",
    "geoid_height": "doc.elevationGeoid.geoidHeight",
    "hae": "doc.elevationGeoid.hae",
}


def flat_columns(
    columns: Sequence[str] = AIRPORT_COLUMNS, without_runways: int | None = -1
) -> list[Column]:
    """Return expressions that flatten ``doc``. ``without_runways`` is the runway count when the array is missing."""
    sentinel = "NULL" if without_runways is None else without_runways
    return [
        expr(f"{FLAT_COLUMN_SOURCES[name].format(without_runways=sentinel)} AS {name}")
        for name in columns
    ]


def get_source_fields(columns: Sequence[str]) -> set[str]:
    """Return the top-level document fields needed to derive the given flat columns."""
    return {re.search(r"doc\.(\w+)", FLAT_COLUMN_SOURCES[name])[1] for name in columns}


def page_schema(fields: Collection[str]) -> StructType:
    """Build a page schema with documents pruned to ``fields``, so that the parser skips the rest.

    ``runways`` and the undeclared ``frequencies`` are variant arrays, so elements of any JSON type are counted.
    """
    array_types = dict.fromkeys(("runways", "frequencies"), ArrayType(VariantType()))
    field_types = {
        field.name: field.dataType for field in DOCUMENT_SCHEMA
    } | array_types
    document_schema = build_struct(
        **{name: data_type for name, data_type in field_types.items() if name in fields}
    )
    return build_struct(
        **dict.fromkeys(PAGING_COLUMNS, INT), items=ArrayType(document_schema)
    )


def parse_pages(
    df: DataFrame, json_text: Column, fields: Collection[str] = ()
) -> DataFrame:
    """Parse ``json_text`` and add ``is_object``, the four paging columns and ``items``."""
    paging_exprs = (f"_page.{key} AS {name}" for key, name in PAGING_COLUMNS.items())
    parsed = parse_objects(df, json_text, page_schema(fields), "_page")
    return parsed.selectExpr(
        *df.columns, "_page IS NOT NULL AS is_object", *paging_exprs, "_page.items"
    )


def parse_messages(messages: DataFrame, fields: Collection[str] = ()) -> DataFrame:
    """Add each message's parsed page, ``payload_bytes`` and ``status`` (ok, no_items, corrupt or empty)."""
    with_payload_size = messages.withColumn("payload_bytes", byte_length("msg_value"))
    status = """CASE WHEN payload_bytes = 0 THEN 'empty' WHEN NOT is_object THEN 'corrupt'
                     WHEN items IS NULL THEN 'no_items' ELSE 'ok' END"""
    return parse_pages(with_payload_size, decode_utf8("msg_value"), fields).withColumn(
        "status", expr(status)
    )


def unnest_items(pages: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Explode ``items`` into a zero-based ``item_pos`` and ``doc``, passing through the ``carry`` columns."""
    return pages.selectExpr(*carry, "posexplode(items) AS (item_pos, doc)")


def flatten_items(
    messages: DataFrame,
    columns: Sequence[str] = AIRPORT_COLUMNS,
    carry: Sequence[str] = MESSAGE_OFFSET_COLUMNS,
) -> DataFrame:
    """Flatten each document in the messages into a row of ``carry``, ``item_pos`` and ``columns``."""
    documents = unnest_items(
        parse_messages(messages, get_source_fields(columns)), carry
    )
    return documents.select(*carry, "item_pos", *flat_columns(columns))


def extract_airport_rows(
    messages: DataFrame,
    columns: Sequence[str] = AIRPORT_COLUMNS,
    carry: Sequence[str] = MESSAGE_OFFSET_COLUMNS,
) -> DataFrame:
    """Return the flat rows to load into the table: those with a non-null ICAO code, including an empty string."""
    flattened = flatten_items(messages, list(dict.fromkeys([*columns, "icao"])), carry)
    return flattened.filter("icao IS NOT NULL").selectExpr(*carry, "item_pos", *columns)


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message's parse status, paging fields and item count to identify invalid input."""
    pages = parse_messages(read_table(spark, data_dir, "airport_messages"))
    return pages.selectExpr(
        *MESSAGE_OFFSET_COLUMNS,
        "status",
        *PAGING_COLUMNS.values(),
        "array_size(items) AS item_count",
    )


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document in the topic, unfiltered, with the schema fields that the flat row omits."""
    fields = ("_id", "icaoCode", "geometry", "elevation", "__v", "trafficType")
    pages = parse_messages(read_table(spark, data_dir, "airport_messages"), fields)
    return unnest_items(pages, MESSAGE_OFFSET_COLUMNS).selectExpr(
        *LOG_ORDER,
        "doc._id AS airport_id",
        "doc.icaoCode AS icao",
        "doc.geometry.type AS geometry_type",
        "doc.elevation.unit AS elevation_unit",
        "doc.elevation.referenceDatum AS reference_datum",
        "doc.__v AS doc_version",
        "doc.trafficType AS traffic_types",
    )


def flatten_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the topic into 21-column rows, keeping the documents that have an ICAO code."""
    return extract_airport_rows(read_table(spark, data_dir, "airport_messages"))


def require_icao(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the id and code of each delivery that passes the ICAO filter, parsing only those two fields."""
    return extract_airport_rows(
        read_table(spark, data_dir, "airport_messages"), ("airport_id", "icao")
    )


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the coordinates of every delivered document; a missing or short coordinate array yields nulls."""
    return flatten_items(
        read_table(spark, data_dir, "airport_messages"),
        ("airport_id", "longitude", "latitude"),
    )


def runway_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runways of every delivered document, using -1 when the runways array is missing."""
    return flatten_items(
        read_table(spark, data_dir, "airport_messages"), ("airport_id", "runway_count")
    )
