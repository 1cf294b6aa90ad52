"""DuckDB SQL equivalents of the queries in :mod:`aerolake.plans.quality`."""

from aerolake.plans.shared_sql import (
    HAS_VALID_POSITION,
    parse_timestamp_sql,
    normalize_code_sql,
)
from aerolake.schemas import AIRPORT_SCHEMA, DOUBLE, FLOAT, INT, TEXT

_SPACES = r"[\pZ\t-\r\x{85}]+"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACES}|{_SPACES}$', '', 'g')"


_CLEANED = [
    f"nullif(regexp_replace({_trim_sql('nfc_normalize(name)')}, '{_SPACES}', ' ', 'g'), '') AS name",
    "if(runway_count >= 0, runway_count, NULL) AS runway_count",
    *(
        f"{normalize_code_sql(_trim_sql(name))} AS {name}"
        for name in ("icao", "iata", "country")
    ),
    *(
        f"{parse_timestamp_sql(name)} AS {name}"
        for name in ("created_at", "updated_at")
    ),
    *(
        f"if(isfinite({f.name}), {f.name}, NULL) AS {f.name}"
        for f in AIRPORT_SCHEMA
        if f.dataType in (FLOAT, DOUBLE)
    ),
]
CLEAN_TYPED_TABLE = f"SELECT * REPLACE ({', '.join(_CLEANED)}) FROM airports"

VALIDATE_AIRPORTS = f"""
    WITH checked AS (
        SELECT row_id, airport_id, [problem FOR problem IN [
            if(coalesce(airport_id, '') = '', 'id', NULL),
            if(trim(coalesce(name, ''), ' ') = '', 'name', NULL),
            if(regexp_full_match(icao, '[A-Z0-9]{{4,8}}'), NULL, 'icao'),
            if(c.country IS NULL, 'country', NULL),
            if({HAS_VALID_POSITION}, NULL, 'position'),
            if(elevation_meters NOT BETWEEN -500 AND 9000, 'elevation', NULL),
            if({parse_timestamp_sql("updated_at")} >= {parse_timestamp_sql("created_at")}, NULL, 'time')] IF problem IS NOT NULL] AS problems
        FROM airport_batches b LEFT JOIN countries c ON b.country = c.country)
    SELECT row_id, airport_id, len(problems) = 0 AS accepted, problems FROM checked"""


def _profile_sql(name: str, is_numeric: bool, is_text: bool) -> str:
    numeric_expr = (
        f"if(isfinite({name}::DOUBLE), {name}, NULL)" if is_numeric else "NULL"
    )
    return f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
                      count(DISTINCT {name}) AS distinct_values, min({numeric_expr})::DOUBLE AS min_value,
                      max({numeric_expr})::DOUBLE AS max_value, max(length({name if is_text else "NULL"}))::INT AS max_length
               FROM airports"""


COLUMN_PROFILE = " UNION ALL ".join(
    _profile_sql(
        field.name, field.dataType in (INT, FLOAT, DOUBLE), field.dataType == TEXT
    )
    for field in AIRPORT_SCHEMA
)

CODE_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS code_kind, {normalize_code_sql(kind)} AS code, count(DISTINCT airport_id) AS airports,
               count(DISTINCT country) AS countries, min(airport_id) AS first_id, max(airport_id) AS last_id
        FROM airports WHERE airport_id IS NOT NULL AND code IS NOT NULL
        GROUP BY code HAVING count(DISTINCT airport_id) > 1"""
    for kind in ("icao", "iata")
)

ELEVATION_UNIT_CHECK = """
    SELECT DISTINCT delivery_id, doc._id AS airport_id, doc.elevation.value AS raw_value, doc.elevation.unit AS unit,
           raw_value::DOUBLE * CASE unit WHEN 0 THEN 1 WHEN 1 THEN 0.3048::DOUBLE END AS meters,
           CASE WHEN meters IS NULL THEN 'unknown_unit'
                WHEN (isfinite(doc.elevationGeoid.hae) AND isfinite(doc.elevationGeoid.geoidHeight)) IS NOT TRUE
                     THEN 'unchecked'
                WHEN abs(doc.elevationGeoid.hae::DOUBLE - doc.elevationGeoid.geoidHeight - meters) <= 1
                     THEN 'consistent'
                ELSE 'inconsistent' END AS verdict
    FROM airport_documents WHERE isfinite(doc.elevation.value)"""
