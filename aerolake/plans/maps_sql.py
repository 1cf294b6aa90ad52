"""DuckDB SQL equivalents of the exact-result queries in :mod:`aerolake.plans.maps`."""

from aerolake.plans.shared_sql import HAS_VALID_POSITION

MAP_TILE_PYRAMID = f"""
    WITH zoomed AS (SELECT *, unnest(range(11))::INT AS zoom FROM airports WHERE {HAS_VALID_POSITION})
    SELECT zoom,
           greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (longitude + 180) / 360)))::INT AS tile_x,
           greatest(0, least(2 ** zoom - 1,
                             floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)))::INT AS tile_y,
           count(*) AS points, avg(longitude) AS mean_longitude, avg(latitude) AS mean_latitude,
           avg(elevation_meters::DOUBLE) FILTER (isfinite(elevation_meters)) AS mean_elevation
    FROM zoomed GROUP BY ALL"""
