"""DuckDB reference queries for :mod:`aerolake.plans.topic_audits`."""

from aerolake.plans.shared_sql import (
    AIRPORT_ROWS,
    FLAT_ITEMS,
    ITEMS,
    parse_timestamp_sql,
)
from aerolake.schemas import DOCUMENT_SCHEMA

PARTITION_HEALTH = """
    WITH marked AS (
        SELECT *, msg_offset - lag(msg_offset) OVER in_log > 1 AS after_gap,
               epoch_us(max(msg_time) OVER in_log) - epoch_us(msg_time) AS lateness,
               row_number() OVER (PARTITION BY msg_value, msg_time ORDER BY msg_partition, msg_offset) AS sending
        FROM airport_messages WINDOW in_log AS (PARTITION BY msg_partition ORDER BY msg_offset))
    SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(*) FILTER (after_gap) AS gaps, count(msg_value) FILTER (sending > 1) AS resent,
           count(*) FILTER (lateness > 0) AS late_messages, max(lateness) AS max_late_micros
    FROM marked GROUP BY msg_partition"""

SCHEMA_DRIFT = f"""
    WITH entries AS (
        SELECT msg_time, unnest(json_keys(item)) AS field, json_type(unnest(json_extract(item, '$.*'))) AS kind
        FROM ({ITEMS}) WHERE json_type(item) = 'OBJECT')
    SELECT field,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           field IN {tuple(DOCUMENT_SCHEMA.names)} AS declared,
           count(*) AS documents, min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM entries GROUP BY ALL"""

ICAO_COVERAGE = f"""
    WITH firsts AS (
        SELECT country, icao, count(icao) OVER (PARTITION BY airport_id) AS coded
        FROM ({FLAT_ITEMS}) WHERE airport_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY msg_partition, msg_offset, item_pos) = 1)
    SELECT country, count(*) AS airports_seen, count(*) FILTER (coded = 0) AS airports_lost,
           count(*) FILTER (coded > 0 AND icao IS NULL) AS coded_later,
           100 * airports_lost / airports_seen AS lost_percent
    FROM firsts GROUP BY country"""

TOPIC_TABLE_RECONCILIATION = f"""
    WITH delivered AS (
        SELECT airport_id, count(*) AS n, max({parse_timestamp_sql("updated_at")}) AS latest FROM ({AIRPORT_ROWS}) GROUP BY ALL),
    kept AS (SELECT airport_id, count(*) AS n, max({parse_timestamp_sql("updated_at")}) AS latest FROM airports GROUP BY ALL)
    SELECT airport_id, coalesce(d.n, 0) AS topic_rows, coalesce(k.n, 0) AS table_rows,
           d.latest AS topic_updated, k.latest AS table_updated,
           CASE WHEN k.n IS NULL THEN 'missing' WHEN d.n IS NULL THEN 'table_only'
                WHEN d.latest IS NULL OR k.latest IS NULL THEN 'undated'
                WHEN d.latest > k.latest THEN 'stale' WHEN d.latest < k.latest THEN 'ahead' ELSE 'current' END AS status
    FROM delivered d FULL JOIN kept k USING (airport_id) WHERE airport_id IS NOT NULL"""
