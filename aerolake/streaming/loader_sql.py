"""DuckDB reference queries for :mod:`aerolake.streaming.loader`."""

from aerolake.plans.shared_sql import AIRPORT_ROWS, COLUMNS

STREAM_FULL_REFRESH = f"""
    SELECT {COLUMNS} FROM ({AIRPORT_ROWS})
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY msg_partition, msg_offset, item_pos) = 1"""

_NEW_ROWS = f"""
    SELECT * FROM ({STREAM_FULL_REFRESH}) n
    WHERE NOT EXISTS (FROM airports a WHERE a.airport_id IS NOT DISTINCT FROM n.airport_id)"""

STREAM_INSERT_IF_ABSENT = f"SELECT {COLUMNS} FROM airports UNION ALL {_NEW_ROWS}"

STREAM_REPLAY_IDEMPOTENT = f"""
    SELECT unnest([1, 2]) AS pass_no, (SELECT count(*) FROM ({AIRPORT_ROWS})) AS received,
           unnest([count(*), 0]) AS inserted, (SELECT count(*) FROM airports) + count(*) AS table_rows
    FROM ({_NEW_ROWS})"""
