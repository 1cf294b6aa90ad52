"""DuckDB reference queries for the exact results of :mod:`aerolake.streaming.monitors`."""

from aerolake.plans.shared_sql import MESSAGE_PAGES, json_value_sql, to_utc_sql

_PAYLOAD_BYTES = "coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes"
_ICAO = json_value_sql("item", "$.icaoCode", "VARCHAR")

STREAM_METRICS = f"""
    SELECT time_bucket(INTERVAL 30 SECOND, {to_utc_sql("msg_time")}) AS window_start, count(*) AS messages, {_PAYLOAD_BYTES},
           count(*) FILTER (octet_length(msg_value) > 0 AND root IS NULL) AS corrupt,
           coalesce(sum(len(items)), 0)::BIGINT AS items,
           coalesce(sum(list_count([{_ICAO} FOR item IN items])), 0)::BIGINT AS kept_rows
    FROM ({MESSAGE_PAGES}) GROUP BY window_start"""

STREAM_FEED_SESSIONS = f"""
    WITH marked AS (
        SELECT *, msg_time > lag(msg_time) OVER (PARTITION BY msg_key ORDER BY msg_time) + INTERVAL 60 SECOND AS opens
        FROM airport_messages)
    SELECT msg_key, {to_utc_sql("min(msg_time)")} AS started_at, {to_utc_sql("max(msg_time)")} AS ended_at,
           count(*) AS messages, {_PAYLOAD_BYTES}
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msg_key ORDER BY msg_time) AS burst FROM marked)
    GROUP BY msg_key, burst"""

STREAM_PUBLISH_LATENCY = f"""
    SELECT r.request_id, {to_utc_sql("fetched_at")} AS fetched_at, msg_partition, msg_offset,
           epoch_us(msg_time) - epoch_us(r.fetched_at) AS latency_micros
    FROM api_responses r LEFT JOIN airport_messages m
      ON m.request_id = r.request_id AND msg_time BETWEEN r.fetched_at AND r.fetched_at + INTERVAL 1 HOUR
    WHERE status_code = 200"""
