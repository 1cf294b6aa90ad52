"""DuckDB SQL equivalents of the queries in :mod:`aerolake.plans.ingest`."""

from aerolake.plans.shared_sql import (
    AIRPORT_ROWS,
    COLUMNS,
    FLAT_ITEMS,
    ITEMS,
    MESSAGE_PAGES,
    json_value_sql,
)

_ITEM_KEY_COLUMNS = "msg_partition, msg_offset, item_pos"

PARSE_ENVELOPES = f"""
    SELECT msg_partition, msg_offset,
           CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'empty' WHEN root IS NULL THEN 'corrupt'
                WHEN items IS NULL THEN 'no_items' ELSE 'ok' END AS status,
           page_limit, total_count, total_pages, page, len(items)::INT AS item_count
    FROM ({MESSAGE_PAGES})"""

EXPLODE_ITEMS = f"""
    SELECT {_ITEM_KEY_COLUMNS}, {json_value_sql("item", "$._id", "VARCHAR")} AS airport_id,
           {json_value_sql("item", "$.icaoCode", "VARCHAR")} AS icao,
           {json_value_sql("item", "$.geometry.type", "VARCHAR")} AS geometry_type,
           {json_value_sql("item", "$.elevation.unit", "INT")} AS elevation_unit,
           {json_value_sql("item", "$.elevation.referenceDatum", "INT")} AS reference_datum,
           {json_value_sql("item", "$.__v", "INT")} AS doc_version,
           if(json_type(item, '$.trafficType') = 'ARRAY',
              [{json_value_sql("code", "$", "INT")} FOR code IN json_extract(item, '$.trafficType[*]')], NULL) AS traffic_types
    FROM ({ITEMS})"""

FLATTEN_AIRPORTS = f"SELECT {_ITEM_KEY_COLUMNS}, {COLUMNS} FROM ({AIRPORT_ROWS})"
REQUIRE_ICAO = f"SELECT {_ITEM_KEY_COLUMNS}, airport_id, icao FROM ({AIRPORT_ROWS})"
EXTRACT_COORDINATES = (
    f"SELECT {_ITEM_KEY_COLUMNS}, airport_id, longitude, latitude FROM ({FLAT_ITEMS})"
)
RUNWAY_COUNT = (
    f"SELECT {_ITEM_KEY_COLUMNS}, airport_id, runway_count FROM ({FLAT_ITEMS})"
)
