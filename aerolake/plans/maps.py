"""Prepare map markers for browser rendering as tiles, a stratified sample and GeoJSON files."""

import logging
import math

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    from_json,
    lit,
    pmod,
    radians,
    struct,
    tan,
    to_json,
    xxhash64,
)

from aerolake.functions.numbers import clamp, finite_or_null, has_usable_position
from aerolake.session import new_scratch_path, stage
from aerolake.sinks.parquet_table import write_table
from aerolake.sources.tables import read_table

log = logging.getLogger(__name__)

_BUCKETS_PER_DRAW = 100
_FEATURE_SCHEMA = """geometry struct<coordinates: array<double>>,
              properties struct<airport_id: string, name: string, icao: string, elevation_meters: float>"""


def build_tile_pyramid(airports: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Compute the count and means of the valid positions per Web Mercator tile, at every zoom up to ``max_zoom``.

    Rows are aggregated once at the highest zoom, then rolled up to lower zooms by bit-shifting the tile coordinates.
    """
    # Web Mercator ends near 85 degrees, so clamping the latitude keeps the tangent finite without changing any tile.
    mercator_x = (col("longitude") + 180) / 360
    mercator_y = (
        1 - asinh(tan(radians(clamp(col("latitude"), -89, 89)))) / math.pi
    ) / 2
    tiles_per_axis = 2**max_zoom
    x, y = (
        clamp(floor(tiles_per_axis * coord), 0, tiles_per_axis - 1).cast("int")
        for coord in (mercator_x, mercator_y)
    )
    elevation = finite_or_null("elevation_meters")
    max_zoom_tiles = (
        airports.filter(has_usable_position())
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(
            count("*").alias("points"),
            F.sum("longitude").alias("longitude"),
            F.sum("latitude").alias("latitude"),
            F.sum(elevation).alias("elevation"),
            count(elevation).alias("elevations"),
        )
    )
    return (
        max_zoom_tiles.withColumn("zoom", explode(lit(list(range(max_zoom + 1)))))
        .groupBy(
            "zoom",
            *(
                expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(
            F.sum("points").alias("points"),
            expr("sum(longitude) / sum(points) AS mean_longitude"),
            expr("sum(latitude) / sum(points) AS mean_latitude"),
            expr("try_divide(sum(elevation), sum(elevations)) AS mean_elevation"),
        )
    )


def sample_by_cell(
    airports: DataFrame, per_cell: int = 10, cell_degrees: float = 10, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_cell`` rows with valid positions from each grid cell, adding their sampling ``weight``.

    Row indices are sampled from a deterministic order within each cell (hash bucket, then value), so the result is
    independent of partitioning. Bucket counts locate those indices, and only rows in matching buckets are shuffled.
    """
    marker_columns = ("airport_id", "name", "longitude", "latitude", "elevation_meters")
    axes = {"cell_x": "longitude", "cell_y": "latitude"}
    cell_keys = {
        name: floor(col(coord) / cell_degrees).cast("int")
        for name, coord in axes.items()
    }
    bucket_keys = cell_keys | {
        "bucket": pmod(xxhash64(*marker_columns), _BUCKETS_PER_DRAW * per_cell)
    }
    bucketed = airports.filter(has_usable_position()).withColumns(bucket_keys)

    # Floyd's algorithm for sampling without replacement: if an index is already selected, take the current upper bound.
    index_sql = f"pmod(xxhash64({seed}L, cell_x, cell_y, top), top + 1)"
    indices_sql = f"""aggregate(sequence(greatest(cell_rows - {per_cell}, 0), cell_rows - 1), cast(array() AS array<bigint>),
                           (drawn, top) -> array_append(drawn, if(array_contains(drawn, {index_sql}), top, {index_sql})))"""
    cell_window = Window.partitionBy(*cell_keys)
    row_count = F.sum("count")
    count_columns = {
        "cell_rows": row_count.over(cell_window),
        "before": row_count.over(cell_window.orderBy("bucket")) - col("count"),
    }
    sample_indices = stage(
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumns(count_columns)
        .selectExpr("*", f"posexplode({indices_sql}) AS (pick, place)")
        .filter("place - before BETWEEN 0 AND count - 1")
        .selectExpr(
            *bucket_keys, "pick + 1 AS pick_no", "cell_rows", "place - before AS place"
        )
    )
    distinct_markers = (
        bucketed.join(sample_indices, list(bucket_keys), "left_semi")
        .groupBy(*bucket_keys, *marker_columns)
        .agg(first(struct(*marker_columns)).alias("row"), count("*").alias("count"))
        .withColumn(
            "through",
            row_count.over(Window.partitionBy(*bucket_keys).orderBy(*marker_columns)),
        )
    )
    sampled = distinct_markers.join(sample_indices, list(bucket_keys)).filter(
        "place BETWEEN through - count AND through - 1"
    )
    return sampled.selectExpr(
        *cell_keys,
        "pick_no",
        "cell_rows",
        f"cell_rows / least(cell_rows, {per_cell}) weight",
        "row.*",
    )


def write_features(airports: DataFrame, path: str) -> int:
    """Write line-delimited GeoJSON to the new directory ``path`` and return the count of rows without a valid position."""
    elevation = finite_or_null("elevation_meters").alias("elevation_meters")
    feature = struct(
        lit("Feature").alias("type"),
        expr(
            "struct('Point' AS type, array(longitude, latitude) AS coordinates) AS geometry"
        ),
        struct("airport_id", "name", "icao", elevation).alias("properties"),
    )
    observation = Observation()
    observed = airports.observe(
        observation, count_if(~has_usable_position()).alias("unplaced")
    )
    observed.filter(has_usable_position()).select(to_json(feature)).write.text(path)
    log.info("rows without a usable position: %(unplaced)s", observation.get)
    return observation.get["unplaced"]


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Parse each exported GeoJSON line into columns, keeping the raw line as ``feature``."""
    lines = spark.read.text(path).withColumn(
        "parsed", from_json("value", _FEATURE_SCHEMA)
    )
    return lines.selectExpr(
        "parsed.properties.*",
        "parsed.geometry.coordinates[0] AS longitude",
        "parsed.geometry.coordinates[1] AS latitude",
        "value AS feature",
    )


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the markers as tiles, partitioned by zoom level."""
    tiles = build_tile_pyramid(read_table(spark, data_dir, "airports"))
    return write_table(
        tiles, new_scratch_path(spark, "tiles"), partition_by=["zoom"]
    ).read()


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the markers to at most ten per ten-degree cell, so that sparse areas stay visible."""
    return sample_by_cell(read_table(spark, data_dir, "airports"))


def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the markers as line-delimited GeoJSON, and read them back."""
    path = new_scratch_path(spark, "geojson")
    write_features(read_table(spark, data_dir, "airports"), path)
    return read_features(spark, path)
