"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

They are not optimized and share no logic with the Spark code, so they can serve as an independent test oracle.
"""

import string

from aerolake.functions.labels import CATEGORY_CODES, OWNERSHIP_LABELS, UNKNOWN
from aerolake.schemas import AIRPORT_COLUMNS

COLUMNS = ", ".join(AIRPORT_COLUMNS)
HAS_VALID_POSITION = """coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
                              AND NOT (longitude = 0 AND latitude = 0), false)"""
OWNERSHIP = f"""CASE is_private WHEN true THEN '{OWNERSHIP_LABELS[True]}' WHEN false THEN '{OWNERSHIP_LABELS[False]}'
                                ELSE '{UNKNOWN}' END"""

_NUMBERS = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_JSON_TYPES = {
    "VARCHAR": f"'VARCHAR', {_NUMBERS}",
    "INT": "'BIGINT', 'UBIGINT'",
    "FLOAT": _NUMBERS,
    "DOUBLE": _NUMBERS,
    "BOOLEAN": "'BOOLEAN'",
}


def category(type_code: str) -> str:
    """Return SQL that maps a type code to its dashboard category label."""
    labels = {code: label for label, codes in CATEGORY_CODES.items() for code in codes}
    return f"coalesce(MAP {labels}[{type_code}], '{UNKNOWN}')"


def band(metric: str) -> str:
    """Return SQL that maps a KPI value to its colour band."""
    return f"if({metric} >= 80, 'red', 'green')"


def normalize_code_sql(code: str) -> str:
    """Return SQL that trims spaces from a code and upper-cases its ASCII letters. An empty code becomes null."""
    return f"nullif(translate(trim({code}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}'), '')"


def to_utc_sql(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses an ISO 8601 string into a UTC timestamp, or null if it is invalid."""
    pattern = r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:[0-5]\d)"
    return f"if(regexp_full_match({text}, '{pattern}'), {to_utc_sql(f'try_cast({text} AS TIMESTAMPTZ)')}, NULL)"


def json_value_sql(json: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts the value at a JSON path as ``sql_type``, or null on a type mismatch."""
    value = f"try_cast(({json} ->> '{path}') AS {sql_type})"
    return (
        f"if(json_type({json}, '{path}') IN ({_JSON_TYPES[sql_type]}), {value}, NULL)"
    )


def _parse_pages_sql(table: str, text: str) -> str:
    return f"""
        SELECT *, {json_value_sql("root", "$.limit", "INT")} AS page_limit,
               {json_value_sql("root", "$.totalCount", "INT")} AS total_count,
               {json_value_sql("root", "$.totalPages", "INT")} AS total_pages,
               {json_value_sql("root", "$.page", "INT")} AS page,
               if(json_type(root, '$.items') = 'ARRAY', json_extract(root, '$.items[*]'), NULL) AS items
        FROM (SELECT *, if(json_type(try_cast({text} AS JSON)) = 'OBJECT', {text}, NULL) AS root FROM {table})"""


MESSAGE_PAGES = _parse_pages_sql("airport_messages", "try(decode(msg_value))")

CLASSIFIED_RESPONSES = f"""
    SELECT *, coalesce(status_code = 200 AND items IS NOT NULL, false) AS usable
    FROM ({_parse_pages_sql("api_responses", "body")})"""

ITEMS = f"""
    SELECT msg_partition, msg_offset, msg_key, {to_utc_sql("msg_time")} AS msg_time,
           (generate_subscripts(items, 1) - 1)::INT AS item_pos, unnest(items) AS item
    FROM ({MESSAGE_PAGES})"""

FLAT_ITEM = f"""
    {json_value_sql("item", "$._id", "VARCHAR")} AS airport_id,
    {json_value_sql("item", "$.name", "VARCHAR")} AS name,
    {json_value_sql("item", "$.icaoCode", "VARCHAR")} AS icao,
    {json_value_sql("item", "$.iataCode", "VARCHAR")} AS iata,
    {json_value_sql("item", "$.country", "VARCHAR")} AS country,
    {json_value_sql("item", "$.geometry.coordinates[0]", "DOUBLE")} AS longitude,
    {json_value_sql("item", "$.geometry.coordinates[1]", "DOUBLE")} AS latitude,
    {json_value_sql("item", "$.type", "INT")} AS airport_type,
    {json_value_sql("item", "$.elevation.value", "FLOAT")} AS elevation_meters,
    {json_value_sql("item", "$.magneticDeclination", "FLOAT")} AS mag_declination,
    {json_value_sql("item", "$.ppr", "BOOLEAN")} AS ppr,
    {json_value_sql("item", "$.private", "BOOLEAN")} AS is_private,
    {json_value_sql("item", "$.skydiveActivity", "BOOLEAN")} AS skydive_activity,
    {json_value_sql("item", "$.winchOnly", "BOOLEAN")} AS winch_only,
    if(json_type(item, '$.runways') = 'ARRAY', json_array_length(item, '$.runways')::INT, -1) AS runway_count,
    {json_value_sql("item", "$.createdAt", "VARCHAR")} AS created_at,
    {json_value_sql("item", "$.updatedAt", "VARCHAR")} AS updated_at,
    {json_value_sql("item", "$.createdBy", "VARCHAR")} AS created_by,
    {json_value_sql("item", "$.updatedBy", "VARCHAR")} AS updated_by,
    {json_value_sql("item", "$.elevationGeoid.geoidHeight", "FLOAT")} AS geoid_height,
    {json_value_sql("item", "$.elevationGeoid.hae", "FLOAT")} AS hae"""

FLAT_ITEMS = f"SELECT * EXCLUDE (item), {FLAT_ITEM} FROM ({ITEMS})"
AIRPORT_ROWS = f"SELECT * FROM ({FLAT_ITEMS}) WHERE icao IS NOT NULL"

FLAT_DOCUMENT = """
    doc._id AS airport_id, doc.name AS name, doc.icaoCode AS icao, doc.iataCode AS iata, doc.country AS country,
    doc.geometry.coordinates[1] AS longitude, doc.geometry.coordinates[2] AS latitude, doc.type AS airport_type,
    doc.elevation.value AS elevation_meters, doc.magneticDeclination AS mag_declination, doc.ppr AS ppr,
    doc.private AS is_private, doc.skydiveActivity AS skydive_activity, doc.winchOnly AS winch_only,
    coalesce(len(doc.runways), -1)::INT AS runway_count, doc.createdAt AS created_at, doc.updatedAt AS updated_at,
    doc.createdBy AS created_by, doc.updatedBy AS updated_by, doc.elevationGeoid.geoidHeight AS geoid_height,
    doc.elevationGeoid.hae AS hae"""

# Great-circle (haversine) distance in km between rows ``a`` and ``b``.
DISTANCE_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""


def near(km: float) -> str:
    """Return a SQL predicate for rows ``a`` and ``b`` at most ``km`` apart.

    The latitude prefilter is safe because a degree of latitude spans more than 111 km.
    """
    return f"b.latitude BETWEEN a.latitude - {km / 111} AND a.latitude + {km / 111} AND {DISTANCE_KM} <= {km}"
