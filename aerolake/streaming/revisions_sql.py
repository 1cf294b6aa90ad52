"""DuckDB reference queries for :mod:`aerolake.streaming.revisions`."""

from aerolake.plans.shared_sql import AIRPORT_ROWS, COLUMNS, parse_timestamp_sql

STREAM_UPSERT_LATEST = f"""
    SELECT {COLUMNS} FROM ({AIRPORT_ROWS}) WHERE airport_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY airport_id
        ORDER BY {parse_timestamp_sql("updated_at")} DESC NULLS LAST, msg_partition DESC, msg_offset DESC, item_pos DESC) = 1"""

STREAM_REVISION_STATUS = f"""
    WITH deliveries AS (
        SELECT DISTINCT delivery_id, received_at, doc._id AS airport_id, {parse_timestamp_sql("doc.updatedAt")} AS updated
        FROM airport_documents)
    SELECT delivery_id, airport_id, updated,
           if(airport_id IS NULL OR updated IS NULL, NULL, max(updated) OVER earlier) AS newest_before,
           CASE WHEN airport_id IS NULL OR updated IS NULL THEN 'unusable' WHEN newest_before IS NULL THEN 'new'
                WHEN updated < newest_before THEN 'late' WHEN updated > newest_before THEN 'newer'
                ELSE 'repeat' END AS status
    FROM deliveries
    WINDOW earlier AS (
        PARTITION BY airport_id ORDER BY received_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
