"""DuckDB reference queries for :mod:`aerolake.streaming.live_counts`."""

from aerolake.plans.batches_sql import DATABASE_INSERT_IF_ABSENT
from aerolake.plans.shared_sql import AIRPORT_ROWS, OWNERSHIP, band, category

STREAM_LIVE_DASHBOARD = f"""
    SELECT country, {category("airport_type")} AS category, {OWNERSHIP} AS status,
           count(*) AS total, count(airport_id) AS total_airports
    FROM ({DATABASE_INSERT_IF_ABSENT}) GROUP BY ALL"""

STREAM_SIX_HOUR_COUNTRIES = f"""
    SELECT window_start, country, count(*) AS deliveries, count(DISTINCT airport_id) AS airports
    FROM (SELECT *, date_trunc('hour', msg_time) - to_hours(unnest(range(6))) AS window_start FROM ({AIRPORT_ROWS}))
    GROUP BY ALL"""

STREAM_THRESHOLD_ALERTS = f"""
    SELECT country, count(*) AS total_airports, {band("count(*)")} AS band, list(since ORDER BY since)[80] AS red_since
    FROM (SELECT country, airport_id, min(msg_time) AS since FROM ({AIRPORT_ROWS}) GROUP BY ALL)
    WHERE airport_id IS NOT NULL GROUP BY country"""
