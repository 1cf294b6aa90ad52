"""DuckDB reference queries for :mod:`aerolake.plans.batches`."""

from aerolake.plans.shared_sql import COLUMNS

DEDUP_BY_KEY = f"""
    SELECT epoch_id, row_id, count(*) OVER (PARTITION BY epoch_id, airport_id) AS copies, {COLUMNS}
    FROM airport_batches QUALIFY row_id = min(row_id) OVER (PARTITION BY epoch_id, airport_id)"""

EXISTING_KEYS = "SELECT DISTINCT airport_id FROM airports"

NEW_ROWS_ANTI_JOIN = f"""
    SELECT row_id, epoch_id, {COLUMNS} FROM airport_batches b
    WHERE NOT EXISTS (FROM airports a WHERE a.airport_id = b.airport_id)"""

BATCH_AUDIT = """
    WITH ids AS (SELECT epoch_id, airport_id, count(*) AS copies FROM airport_batches GROUP BY ALL),
    judged AS (
        SELECT *, NOT EXISTS (FROM airports a WHERE a.airport_id IS NOT DISTINCT FROM i.airport_id)
                  AND row_number() OVER (PARTITION BY airport_id ORDER BY epoch_id) = 1 AS is_new
        FROM ids i),
    counts AS (
        SELECT epoch_id, sum(copies)::BIGINT AS received, count(*) AS unique_rows, count(*) FILTER (is_new) AS inserted
        FROM judged GROUP BY ALL)
    SELECT epoch_id, received, unique_rows,
           ((SELECT count(*) FROM airports) + sum(inserted) OVER (ORDER BY epoch_id) - inserted)::BIGINT AS existing,
           inserted
    FROM counts"""

_LAST_KNOWN = ", ".join(
    f"last({name} ORDER BY epoch_id, row_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in (
        "name",
        "iata",
        "country",
        "airport_type",
        "elevation_meters",
        "mag_declination",
        "is_private",
    )
)
LAST_NOT_NULL = f"""
    SELECT airport_id, {_LAST_KNOWN}, count(*) AS deliveries
    FROM airport_batches WHERE airport_id IS NOT NULL GROUP BY airport_id"""

DATABASE_INSERT_IF_ABSENT = f"""
    SELECT {COLUMNS} FROM airport_batches
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY epoch_id, row_id) = 1"""

JDBC_ROUNDTRIP = f"SELECT {COLUMNS} FROM airports"
