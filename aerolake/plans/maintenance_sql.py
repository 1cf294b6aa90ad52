"""DuckDB SQL equivalents of the queries in :mod:`aerolake.plans.maintenance`."""

from aerolake.plans.polls_sql import POLLS
from aerolake.plans.shared_sql import (
    COLUMNS,
    FLAT_DOCUMENT,
    FLAT_ITEMS,
    MESSAGE_PAGES,
    parse_timestamp_sql,
)


def _recency_sql(column: str) -> str:
    return f"coalesce({parse_timestamp_sql(column)}, '-infinity'::TIMESTAMP)"


UPSERT_LATEST = f"""
    WITH candidates AS (
        SELECT {FLAT_DOCUMENT} FROM airport_documents WHERE doc._id IS NOT NULL AND doc.icaoCode IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY doc._id ORDER BY {_recency_sql("doc.updatedAt")} DESC, doc.__v DESC NULLS LAST, delivery_id DESC) = 1)
    SELECT c.*, 'updated' AS action FROM airports a JOIN candidates c ON a.airport_id = c.airport_id
    WHERE {_recency_sql("c.updated_at")} > {_recency_sql("a.updated_at")}
    UNION ALL SELECT a.*, 'kept' FROM airports a LEFT JOIN candidates c ON a.airport_id = c.airport_id
    WHERE {_recency_sql("c.updated_at")} <= {_recency_sql("a.updated_at")}
    UNION ALL SELECT *, 'inserted' FROM candidates ANTI JOIN airports USING (airport_id)"""

COMPACT_AIRPORTS = f"""
    SELECT {COLUMNS} FROM airports WHERE airport_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY {_recency_sql("updated_at")} DESC, {COLUMNS}) = 1
    UNION ALL SELECT DISTINCT {COLUMNS} FROM airports WHERE airport_id IS NULL"""

PURGE_DELISTED_AIRPORTS = f"""
    WITH {POLLS},
    latest AS (
        FROM complete QUALIFY row_number() OVER (PARTITION BY feed_url ORDER BY started_at DESC, poll_id DESC) = 1),
    delisted AS (
        SELECT airport_id, max(started_at) AS last_listed_at FROM listings JOIN complete USING (feed_url, poll_id)
        WHERE airport_id NOT IN (SELECT airport_id FROM listings JOIN latest USING (feed_url, poll_id))
        GROUP BY ALL)
    SELECT airport_id, count(*) AS rows_deleted, last_listed_at
    FROM airports JOIN delisted USING (airport_id) GROUP BY ALL"""

TOPIC_BACKFILL = f"""
    SELECT msg_partition, msg_offset, item_pos, airport_id,
           CASE WHEN icao IS NULL THEN 'no_icao'
                WHEN EXISTS (FROM airports a WHERE a.airport_id IS NOT DISTINCT FROM i.airport_id) THEN 'already_stored'
                WHEN count(icao) OVER (PARTITION BY airport_id ORDER BY msg_partition, msg_offset, item_pos) > 1
                     THEN 'duplicate'
                ELSE 'loaded' END AS outcome
    FROM ({FLAT_ITEMS}) i
    UNION ALL SELECT msg_partition, msg_offset, -1, NULL, if(root IS NULL, 'unreadable', 'no_items')
    FROM ({MESSAGE_PAGES}) WHERE coalesce(len(items), 0) = 0"""
