"""DuckDB SQL equivalents of the queries in :mod:`aerolake.plans.duplicates`, using all-pairs comparison."""

from aerolake.plans.duplicates import MERGED_COLUMNS
from aerolake.plans.shared_sql import (
    DISTANCE_KM,
    HAS_VALID_POSITION,
    parse_timestamp_sql,
    near,
    normalize_code_sql,
)


def _newest(column: str) -> str:
    return f"last({column} ORDER BY updated NULLS FIRST, {column}) FILTER ({column} IS NOT NULL)"


# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single-byte ones. To limit that
# cost, a prefilter drops pairs that exceed the edit distance even with everything outside printable ASCII masked.
DUPLICATE_CANDIDATES = f"""
    WITH entries AS (
        SELECT airport_id, lower(trim(name, ' ')) AS plain, string_split(plain, '') AS letters,
               regexp_replace(plain, '[^ -~]', '?', 'g') AS blurred, longitude, latitude
        FROM airports WHERE airport_id IS NOT NULL AND trim(name, ' ') != '' AND {HAS_VALID_POSITION}),
    pairs AS MATERIALIZED (
        SELECT a.airport_id, b.airport_id AS other_id, a.letters, b.letters AS other_letters,
               list_distinct(a.letters || b.letters) AS alphabet, {DISTANCE_KM} AS distance_km
        FROM entries a JOIN entries b ON {near(2)}
        WHERE a.airport_id < b.airport_id AND levenshtein(a.blurred, b.blurred) <= 2)
    SELECT airport_id, other_id,
           levenshtein(
               array_to_string([chr(list_position(alphabet, c)) FOR c IN letters], ''),
               array_to_string([chr(list_position(alphabet, c)) FOR c IN other_letters], ''))::INT AS name_edits,
           distance_km
    FROM pairs WHERE name_edits <= 2
    QUALIFY row_number() OVER (PARTITION BY airport_id, other_id ORDER BY name_edits, distance_km) = 1"""

DUPLICATE_GROUPS = f"""
    WITH RECURSIVE codes AS (
        SELECT airport_id, {normalize_code_sql("icao")} AS code FROM airports WHERE airport_id IS NOT NULL),
    pairs AS MATERIALIZED ({DUPLICATE_CANDIDATES}),
    links AS MATERIALIZED (
        SELECT airport_id, other_id FROM pairs UNION SELECT other_id, airport_id FROM pairs
        UNION SELECT a.airport_id, b.airport_id FROM codes a JOIN codes b USING (code)),
    reach(airport_id, origin) AS (
        SELECT airport_id, airport_id FROM codes
        UNION SELECT other_id, origin FROM reach JOIN links USING (airport_id) WHERE origin < other_id)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT airport_id, min(origin) AS group_id FROM reach GROUP BY ALL)"""

MERGED_AIRPORTS = f"""
    SELECT group_id, group_size, ({_newest("place")})[1] AS longitude, ({_newest("place")})[2] AS latitude,
           {", ".join(f"{_newest(name)} AS {name}" for name in MERGED_COLUMNS)}
    FROM (SELECT *, {parse_timestamp_sql("updated_at")} AS updated, if({HAS_VALID_POSITION}, [longitude, latitude], NULL) AS place
          FROM airports)
    JOIN ({DUPLICATE_GROUPS}) USING (airport_id) WHERE group_size > 1 GROUP BY group_id, group_size"""
