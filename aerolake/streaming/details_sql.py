"""DuckDB reference query for :mod:`aerolake.streaming.details`."""

from aerolake.plans.shared_sql import ITEMS, json_value_sql


def _unnest_elements_sql(array_field: str) -> str:
    array_expr = f"if(json_type(item, '$.{array_field}') = 'ARRAY', json_extract(item, '$.{array_field}[*]'), NULL)"
    return f"""
        SELECT airport_id, (generate_subscripts(elements, 1) - 1)::INT AS element_pos, unnest(elements) AS element
        FROM (SELECT airport_id, {array_expr} AS elements FROM stored)"""


STREAM_LOAD_DETAILS = f"""
    WITH stored AS (
        SELECT {json_value_sql("item", "$._id", "VARCHAR")} AS airport_id, item FROM ({ITEMS})
        WHERE airport_id IS NOT NULL AND {json_value_sql("item", "$.icaoCode", "VARCHAR")} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY msg_partition, msg_offset, item_pos) = 1)
    SELECT airport_id, 'runway' AS kind, element_pos, {json_value_sql("element", "$.designator", "VARCHAR")} AS label,
           {json_value_sql("element", "$.meters", "INT")} AS meters, NULL::DOUBLE AS mhz
    FROM ({_unnest_elements_sql("runways")})
    UNION ALL
    SELECT airport_id, 'frequency', element_pos, {json_value_sql("element", "$.name", "VARCHAR")}, NULL,
           {json_value_sql("element", "$.mhz", "DOUBLE")}
    FROM ({_unnest_elements_sql("frequencies")})"""
