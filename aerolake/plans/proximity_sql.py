"""DuckDB SQL equivalents of the queries in :mod:`aerolake.plans.proximity`, using brute-force pairwise comparison."""

from aerolake.plans.shared_sql import DISTANCE_KM, HAS_VALID_POSITION, near


def _sites_sql(condition: str = "true") -> str:
    return f"""
        SELECT airport_id, longitude, latitude, elevation_meters FROM airports
        WHERE airport_id IS NOT NULL AND {HAS_VALID_POSITION} AND {condition}
        QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY longitude, latitude, elevation_meters) = 1"""


def _pairs_sql(radius_km: float) -> str:
    return f"FROM sites a JOIN sites b ON {near(radius_km)} WHERE a.airport_id != b.airport_id"


def country_lookup_sql(table: str) -> str:
    """Build a query for the ``located_country`` of each valid position in ``table``, omitting unmatched positions."""
    return f"""
        WITH edges AS (
            SELECT country AS code, unnest(border) AS p, unnest(border[2:] || border[:1]) AS q FROM countries
            WHERE len(border) >= 3 AND len([c FOR c IN border IF c.longitude + c.latitude IS NULL]) = 0),
        inside AS (
            SELECT longitude, latitude, code
            FROM (SELECT DISTINCT longitude, latitude FROM {table} WHERE {HAS_VALID_POSITION})
            JOIN edges ON latitude >= least(p.latitude, q.latitude) AND latitude < greatest(p.latitude, q.latitude)
            WHERE longitude - p.longitude
                  < (latitude - p.latitude) * (q.longitude - p.longitude) / (q.latitude - p.latitude)
            GROUP BY ALL HAVING count(*) % 2 = 1)
        SELECT longitude, latitude, min(code) AS located_country FROM inside GROUP BY ALL"""


NEAREST_AIRPORTS = f"""
    WITH sites AS ({_sites_sql()}),
    pairs AS (SELECT a.airport_id, b.airport_id AS neighbour_id, {DISTANCE_KM} AS distance_km {_pairs_sql(100)})
    SELECT airport_id, row_number() OVER (PARTITION BY airport_id ORDER BY distance_km, neighbour_id)::INT AS rank,
           neighbour_id, distance_km
    FROM pairs QUALIFY rank <= 3"""

ELEVATION_OUTLIERS = f"""
    WITH sites AS ({_sites_sql("isfinite(elevation_meters)")})
    SELECT a.airport_id, a.elevation_meters, count(*) AS neighbours, median(b.elevation_meters::DOUBLE) AS local_median
    {_pairs_sql(10)}
    GROUP BY ALL HAVING neighbours >= 3 AND abs(a.elevation_meters - local_median) > 200"""

DENSITY_CLUSTERS = f"""
    WITH RECURSIVE sites AS ({_sites_sql()}),
    pairs AS MATERIALIZED (SELECT a.airport_id, b.airport_id AS other {_pairs_sql(10)}),
    core AS (SELECT airport_id FROM pairs GROUP BY ALL HAVING count(*) >= 4),
    reach(airport_id, origin) AS (
        SELECT airport_id, airport_id FROM core
        UNION SELECT other, origin FROM reach JOIN pairs USING (airport_id)
        WHERE other IN (FROM core) AND origin < other),
    clustered AS (SELECT airport_id, min(origin) AS own FROM reach GROUP BY ALL),
    beside AS (
        SELECT p.airport_id, min(own) AS nearby FROM pairs p JOIN clustered c ON c.airport_id = other GROUP BY ALL)
    SELECT airport_id,
           CASE WHEN own IS NOT NULL THEN 'core' WHEN nearby IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
           coalesce(own, nearby) AS cluster_id
    FROM sites LEFT JOIN clustered USING (airport_id) LEFT JOIN beside USING (airport_id)"""

LEGS_TO_SERVED_AIRPORT = f"""
    WITH RECURSIVE sites AS ({_sites_sql()}),
    pairs AS MATERIALIZED (SELECT a.airport_id, b.airport_id AS other {_pairs_sql(10)}),
    reached(airport_id, legs, served_id) USING KEY (airport_id) AS (
        SELECT airport_id, 0, airport_id FROM sites SEMI JOIN (FROM airports WHERE iata != '') USING (airport_id)
        UNION ALL SELECT other, min(legs) + 1, min(served_id) FROM reached JOIN pairs USING (airport_id)
        WHERE other NOT IN (SELECT airport_id FROM recurring.reached) GROUP BY other)
    SELECT airport_id, legs, served_id FROM sites LEFT JOIN reached USING (airport_id)"""

LOCATE_COUNTRY = f"""
    SELECT airport_id, country, longitude, latitude, located_country,
           CASE WHEN NOT {HAS_VALID_POSITION} THEN 'no_position' WHEN located_country IS NULL THEN 'outside'
                WHEN country IS NULL THEN 'filled' WHEN country = located_country THEN 'match'
                ELSE 'mismatch' END AS verdict
    FROM airports LEFT JOIN ({country_lookup_sql("airports")}) USING (longitude, latitude)"""
