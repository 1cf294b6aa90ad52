"""DuckDB reference query for :mod:`aerolake.streaming.end_to_end`."""

from aerolake.plans.dashboard_sql import DASHBOARD_REFRESH
from aerolake.plans.shared_sql import FLAT_ITEM, CLASSIFIED_RESPONSES

API_TO_DASHBOARD = f"""
    WITH fetched AS (
        SELECT fetched_at, request_id, generate_subscripts(items, 1) AS place, unnest(items) AS item
        FROM ({CLASSIFIED_RESPONSES}) WHERE usable),
    airports AS MATERIALIZED (
        SELECT {FLAT_ITEM} FROM fetched WHERE icao IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY fetched_at, request_id, place) = 1)
    {DASHBOARD_REFRESH}"""
