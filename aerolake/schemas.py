"""Schemas for API pages, documents, flattened rows and their tables. All fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()


def build_struct(**fields: DataType) -> StructType:
    """Build a StructType from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A single revision of an airport, using the web API's field names.
DOCUMENT_SCHEMA = build_struct(
    _id=TEXT,
    name=TEXT,
    type=INT,
    trafficType=ArrayType(INT),
    magneticDeclination=FLOAT,
    country=TEXT,
    geometry=build_struct(type=TEXT, coordinates=ArrayType(DOUBLE)),
    elevation=build_struct(value=FLOAT, unit=INT, referenceDatum=INT),
    ppr=FLAG,
    private=FLAG,
    skydiveActivity=FLAG,
    winchOnly=FLAG,
    runways=ArrayType(build_struct(designator=TEXT, meters=INT)),
    createdAt=TEXT,
    updatedAt=TEXT,
    createdBy=TEXT,
    updatedBy=TEXT,
    elevationGeoid=build_struct(geoidHeight=FLOAT, hae=FLOAT),
    __v=INT,
    icaoCode=TEXT,
    iataCode=TEXT,
)

# Maps the pagination keys that accompany a page's ``items`` to column names.
PAGING_COLUMNS = {
    "limit": "page_limit",
    "totalCount": "total_count",
    "totalPages": "total_pages",
    "page": "page",
}

# The airport table: one flattened row per document.
AIRPORT_SCHEMA = build_struct(
    airport_id=TEXT,
    name=TEXT,
    icao=TEXT,
    iata=TEXT,
    country=TEXT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    airport_type=INT,
    elevation_meters=FLOAT,
    mag_declination=FLOAT,
    ppr=FLAG,
    is_private=FLAG,
    skydive_activity=FLAG,
    winch_only=FLAG,
    runway_count=INT,
    created_at=TEXT,
    updated_at=TEXT,
    created_by=TEXT,
    updated_by=TEXT,
    geoid_height=FLOAT,
    hae=FLOAT,
)
AIRPORT_COLUMNS = tuple(AIRPORT_SCHEMA.names)

MESSAGE_SCHEMA = build_struct(
    msg_offset=LONG,
    msg_partition=INT,
    topic=TEXT,
    msg_key=TEXT,
    msg_time=INSTANT,
    request_id=LONG,
    msg_value=BYTES,
)
RESPONSE_SCHEMA = build_struct(
    request_id=LONG,
    poll_id=LONG,
    feed_url=TEXT,
    page_no=INT,
    fetched_at=INSTANT,
    status_code=INT,
    body=TEXT,
)
BATCH_ROW_SCHEMA = StructType(
    [*build_struct(row_id=LONG, epoch_id=LONG), *AIRPORT_SCHEMA]
)
DELIVERY_SCHEMA = build_struct(
    delivery_id=LONG, received_at=INSTANT, doc=DOCUMENT_SCHEMA
)
COUNTRY_SCHEMA = build_struct(
    country=TEXT,
    country_name=TEXT,
    world_region=TEXT,
    border=ArrayType(build_struct(longitude=DOUBLE, latitude=DOUBLE)),
)
CATEGORY_RULE_SCHEMA = build_struct(
    rule_id=LONG, scheme=TEXT, type_codes=ArrayType(INT), category=TEXT
)

# Sort columns that define the topic's document delivery order.
LOG_ORDER = ("msg_partition", "msg_offset", "item_pos")
