"""DuckDB reference queries for :mod:`aerolake.streaming.archive`."""

from aerolake.plans.shared_sql import to_utc_sql
from aerolake.streaming.loader_sql import STREAM_FULL_REFRESH

MESSAGE_STREAM = f"""
    SELECT msg_partition, msg_offset, topic, msg_key, {to_utc_sql("msg_time")} AS msg_time, sha256(msg_value) AS payload_sha256
    FROM airport_messages"""

STREAM_ARCHIVE_TOPIC = f"""
    SELECT {to_utc_sql("msg_time")}::DATE AS msg_date, msg_partition, count(*) AS messages,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM airport_messages GROUP BY ALL"""

RESTORE_FROM_ARCHIVE = STREAM_FULL_REFRESH
