"""DuckDB SQL equivalents of the queries in :mod:`aerolake.plans.repairs`."""

from aerolake.plans.proximity_sql import country_lookup_sql
from aerolake.plans.shared_sql import normalize_code_sql

REPAIR_ELEVATIONS = """
    SELECT airport_id, if(abs(implied - 0.3048 * stored) <= 1, 'feet', 'missing') AS repair,
           stored::FLOAT AS old_elevation, implied::FLOAT AS elevation_meters
    FROM (SELECT airport_id, elevation_meters::DOUBLE AS stored, hae::DOUBLE - geoid_height AS implied FROM airports)
    WHERE implied BETWEEN -500 AND 9000 AND (abs(implied - stored) <= 1) IS NOT TRUE
      AND (repair = 'feet' OR (stored BETWEEN -500 AND 9000) IS NOT TRUE)"""

REPAIR_POSITIONS = f"""
    WITH swapped AS (SELECT airport_id, country, latitude AS longitude, longitude AS latitude FROM airports)
    SELECT s.* FROM swapped s
    JOIN ({country_lookup_sql("swapped")}) new ON (new.longitude, new.latitude) = (s.longitude, s.latitude)
    LEFT JOIN ({country_lookup_sql("airports")}) old ON (old.longitude, old.latitude) = (s.latitude, s.longitude)
    WHERE new.located_country = {normalize_code_sql("country")} AND old.located_country IS DISTINCT FROM new.located_country"""
