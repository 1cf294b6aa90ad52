"""DuckDB SQL equivalents of the queries in :mod:`aerolake.plans.history`."""

from aerolake.plans.shared_sql import FLAT_DOCUMENT, category, parse_timestamp_sql

_REVISIONS = f"""
    SELECT doc, {FLAT_DOCUMENT}, {parse_timestamp_sql("doc.updatedAt")} AS updated FROM airport_documents
    WHERE doc._id IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc._id, updated ORDER BY doc.__v DESC NULLS LAST, delivery_id DESC) = 1"""
_REVISION_WINDOW = "OVER (PARTITION BY airport_id ORDER BY updated)"
_TRACKED = "name, icao, country, airport_type, elevation_meters, is_private"

AIRPORT_HISTORY = f"""
    WITH changes AS (FROM ({_REVISIONS}) QUALIFY row({_TRACKED}) IS DISTINCT FROM lag(row({_TRACKED})) {_REVISION_WINDOW})
    SELECT airport_id, row_number() {_REVISION_WINDOW}::INT AS version_no, {_TRACKED},
           updated AS valid_from, lead(updated) {_REVISION_WINDOW} AS valid_to
    FROM changes"""

FIELD_CHANGE_LOG = " UNION ALL ".join(
    f"""SELECT airport_id, updated AS changed_at, '{field}' AS field,
               lag(doc.{field}::VARCHAR) {_REVISION_WINDOW} AS old_value, doc.{field}::VARCHAR AS new_value,
               updated_by AS changed_by
        FROM ({_REVISIONS}) QUALIFY row_number() {_REVISION_WINDOW} > 1 AND old_value IS DISTINCT FROM new_value"""
    for field in ("name", "icaoCode", "iataCode", "country", "type", "ppr", "private")
)

CATALOGUE_AS_OF = f"""
    WITH revisions AS ({_REVISIONS}),
    months AS (
        SELECT unnest(generate_series(date_trunc('month', min(updated)), max(updated), INTERVAL 1 MONTH))::DATE AS month
        FROM revisions),
    states AS (
        FROM months JOIN revisions ON updated < month + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY month, airport_id ORDER BY updated DESC) = 1)
    SELECT month, country, count(*) AS total_airports, count(*) FILTER (is_private) AS private_airports
    FROM states WHERE icao IS NOT NULL GROUP BY ALL"""

TRAFFIC_RUNWAY_MIX = f"""
    WITH latest AS (FROM ({_REVISIONS}) QUALIFY updated = max(updated) OVER (PARTITION BY airport_id)),
    typed AS (
        SELECT *, unnest(if(len(codes) > 0, codes, [NULL])) AS traffic_type
        FROM (SELECT *, list_distinct(doc.trafficType) AS codes FROM latest))
    SELECT traffic_type, {category("airport_type")} AS category, count(*) AS airports,
           sum(greatest(runway_count, 0))::BIGINT AS runways,
           max(list_max([runway.meters FOR runway IN doc.runways])) AS longest_runway
    FROM typed GROUP BY ALL"""

EDITING_SESSIONS = f"""
    WITH saves AS (
        SELECT DISTINCT doc.updatedBy AS editor, doc._id AS airport_id, {parse_timestamp_sql("doc.updatedAt")} AS saved
        FROM airport_documents WHERE editor IS NOT NULL AND airport_id IS NOT NULL AND saved IS NOT NULL),
    marked AS (
        SELECT *, saved > lag(saved) OVER (PARTITION BY editor ORDER BY saved) + INTERVAL 30 MINUTE AS opens FROM saves)
    SELECT editor, min(saved) AS started_at, max(saved) AS ended_at,
           count(*) AS saves, count(DISTINCT airport_id) AS airports
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY editor ORDER BY saved) AS sitting FROM marked)
    GROUP BY editor, sitting"""
