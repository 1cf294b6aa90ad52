"""DuckDB SQL equivalents of the queries in :mod:`aerolake.plans.reports`."""

from aerolake.plans.shared_sql import OWNERSHIP, category, parse_timestamp_sql

COUNTRY_PROFILE = """
    SELECT country, count(airport_id) AS total_airports,
           100 * count(*) FILTER (is_private) / nullif(count(is_private), 0) AS private_percent,
           coalesce(sum(runway_count) FILTER (runway_count > 0), 0)::BIGINT AS runways,
           min(value) AS min_elevation, avg(value) AS mean_elevation, median(value) AS median_elevation,
           max(value) AS max_elevation
    FROM (SELECT *, if(isfinite(elevation_meters), elevation_meters::DOUBLE, NULL) AS value FROM airports)
    GROUP BY country"""

DASHBOARD_CUBE = f"""
    SELECT grouping(country, category, status)::INT AS level, country, category, status, count(*) AS total,
           count(airport_id) AS total_airports, count(DISTINCT country) AS countries
    FROM (SELECT *, {category("airport_type")} AS category, {OWNERSHIP} AS status FROM airports)
    GROUP BY CUBE (country, category, status) HAVING total > 0"""

CATEGORY_BREAKDOWN_BY_RULES = """
    WITH labelled AS (
        SELECT scheme, (SELECT arg_min(r.category, rule_id) FROM category_rules r
                        WHERE r.scheme = a.scheme AND r.category IS NOT NULL
                          AND list_contains(type_codes, airport_type)) AS label
        FROM (SELECT airport_type, unnest((SELECT list(DISTINCT scheme) FROM category_rules)) AS scheme
              FROM airports) a)
    SELECT scheme, coalesce(label, 'Inconnu') AS category, count(*) AS total,
           100 * count(*) / (SELECT count(*) FROM airports) AS percent
    FROM labelled GROUP BY scheme, category"""

HIGHEST_AIRPORTS_PER_COUNTRY = """
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY height DESC, airport_id)::INT AS rank,
           airport_id, height AS elevation_meters
    FROM (SELECT country, airport_id, max(elevation_meters) AS height FROM airports
          WHERE airport_id IS NOT NULL AND isfinite(elevation_meters) GROUP BY ALL)
    QUALIFY rank <= 3"""

CATALOGUE_GROWTH = f"""
    WITH firsts AS (
        SELECT country, {parse_timestamp_sql("created_at")} AS born FROM airports WHERE airport_id IS NOT NULL AND born IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY born, country NULLS LAST) = 1)
    SELECT *, sum(created) OVER (PARTITION BY world_region ORDER BY month)::BIGINT AS running_total
    FROM (SELECT world_region, date_trunc('month', born)::DATE AS month, count(*) AS created
          FROM firsts LEFT JOIN countries USING (country) GROUP BY ALL)"""
