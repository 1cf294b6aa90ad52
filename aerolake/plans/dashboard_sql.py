"""DuckDB SQL equivalents of the queries in :mod:`aerolake.plans.dashboard`."""

from aerolake.plans.shared_sql import COLUMNS, OWNERSHIP, band, category

TOTAL_AIRPORTS = f"SELECT count(airport_id) AS total_airports, {band('total_airports')} AS band FROM airports"
COUNTRIES_COVERED = f"SELECT count(DISTINCT country) AS countries, {band('countries')} AS band FROM airports"

OWNERSHIP_BREAKDOWN = f"""
    SELECT {OWNERSHIP} AS status, count(*) AS count, {band("count(*)")} AS band FROM airports GROUP BY status"""

KPI_THRESHOLDS = f"""
    SELECT 'total_airports' AS panel, 'all' AS label, total_airports AS figure, band FROM ({TOTAL_AIRPORTS})
    UNION ALL SELECT 'countries_covered', 'all', countries, band FROM ({COUNTRIES_COVERED})
    UNION ALL SELECT 'ownership_breakdown', * FROM ({OWNERSHIP_BREAKDOWN})"""

AIRPORTS_BY_COUNTRY = (
    "SELECT country, count(airport_id) AS total_airports FROM airports GROUP BY ALL"
)

TOP_COUNTRIES = f"""
    SELECT row_number() OVER (ORDER BY total_airports DESC, country NULLS LAST)::INT AS rank, *
    FROM ({AIRPORTS_BY_COUNTRY}) QUALIFY rank <= 10"""

CATEGORY_BREAKDOWN = f"""
    SELECT *, 100 * total / (SELECT count(*) FROM airports) AS percent,
           row_number() OVER (ORDER BY total DESC, category)::INT AS rank
    FROM (SELECT {category("airport_type")} AS category, count(*) AS total FROM airports GROUP BY ALL)"""

ELEVATION_VALUES = "SELECT elevation_meters FROM airports"

ELEVATION_HISTOGRAM = """
    SELECT floor(elevation_meters::DOUBLE / 250) * 250 AS bucket_start, bucket_start + 250 AS bucket_end,
           count(*) AS count
    FROM airports WHERE isfinite(elevation_meters) GROUP BY ALL"""

MAP_POINTS = "SELECT name, longitude, latitude FROM airports"

MAP_POINTS_ELEVATION = """
    SELECT name, icao, elevation_meters, longitude, latitude,
           CASE WHEN value IS NULL THEN NULL WHEN max(value) OVER () = min(value) OVER () THEN 0
                ELSE (value - min(value) OVER ()) / (max(value) OVER () - min(value) OVER ()) END AS elevation_scaled
    FROM (SELECT *, if(isfinite(elevation_meters), elevation_meters::DOUBLE, NULL) AS value FROM airports)"""

TABLE_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY {COLUMNS})::INT AS row_no, count(*) OVER () AS table_rows, {COLUMNS}
    FROM airports QUALIFY row_no <= 5"""

DASHBOARD_REFRESH = f"""
    SELECT panel, label, figure FROM ({KPI_THRESHOLDS})
    UNION ALL SELECT 'map_points', 'all', count(*) FROM airports
    UNION ALL SELECT 'top_countries', country, total_airports FROM ({TOP_COUNTRIES})
    UNION ALL SELECT 'category_breakdown', category, total FROM ({CATEGORY_BREAKDOWN})
    UNION ALL SELECT 'elevation_histogram', bucket_start::HUGEINT::VARCHAR, count FROM ({ELEVATION_HISTOGRAM})"""
