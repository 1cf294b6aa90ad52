"""Cluster the world's airports into compact regions using spherical k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    count,
    expr,
    lit,
    max_by,
    posexplode,
    struct,
)

from aerolake.operators.frames import with_column_no_pushdown
from aerolake.plans.proximity import select_sites
from aerolake.session import materialize_and_count, new_scratch_path
from aerolake.sinks.parquet_table import write_table
from aerolake.sources.tables import read_table
from aerolake.spatial.sphere import AXES, cube_indexes, with_xyz

Point = tuple[float, float, float]

# About 1,900 cubic grid cells of this size intersect the unit sphere, regardless of the number of sites.
_COARSE_CELL_SIZE = 0.1
# Refinement converges when updating the centroids would reduce the cost by less than this fraction.
_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


def fit_centroids(sites_df: DataFrame, k: int = 20, seed: int = 0) -> list[Point]:
    """Return the centroids of ``k`` non-empty clusters, or one per distinct position if there are fewer.

    Most k-means iterations run on a coarse grid aggregate. A few passes over the full data then refine the
    centroids, drop empty clusters, and split the highest-cost regions until there are enough.
    """
    centroids = _fit_coarse_centroids(sites_df, k, seed)
    for _ in range(_MAX_ITERATIONS if centroids else 0):
        regions = sorted(
            _describe_regions(sites_df, centroids),
            key=lambda region: (-region.cost, region.region_no),
        )
        updated_centroids = [
            r.low if r.low == r.high else _normalize_vector(r.total, r.low)
            for r in regions
        ]
        cost_reduction = sum(
            math.hypot(*r.total) * math.dist(centroids[r.region_no], c) ** 2
            for r, c in zip(regions, updated_centroids)
        )
        extra_centroids = [
            tuple(region.farthest) for region in regions if region.low != region.high
        ][: k - len(regions)]
        if not extra_centroids and cost_reduction <= _TOLERANCE * sum(
            region.cost for region in regions
        ):
            return [
                centroids[region_no]
                for region_no in sorted(region.region_no for region in regions)
            ]
        centroids = list(
            dict.fromkeys([*map(tuple, updated_centroids), *extra_centroids])
        )
    if centroids:
        raise RuntimeError(f"the regions did not settle in {_MAX_ITERATIONS} passes")
    return []


def with_region(sites_df: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add ``region_no``, the index of the nearest centroid, and ``cost``, the squared distance to it."""
    cost_exprs = (
        " + ".join(f"pow({axis} - {coord}D, 2)" for axis, coord in zip(AXES, centroid))
        for centroid in centroids
    )
    costs_df = with_column_no_pushdown(
        sites_df,
        "costs",
        expr(f"CAST(array({', '.join(cost_exprs)}) AS array<double>)"),
    )
    return costs_df.selectExpr(
        *sites_df.columns,
        "int(array_position(costs, array_min(costs)) - 1) AS region_no",
        "array_min(costs) AS cost",
    )


def divide_into_regions(
    airports_df: DataFrame, centroids_path: str, k: int = 20
) -> DataFrame:
    """Return each site with its region and centroid, and write the centroids table to ``centroids_path``."""
    sites_df = with_xyz(select_sites(airports_df))
    centroids = fit_centroids(sites_df, k)
    lon_lat_pairs = [
        [math.degrees(math.atan2(y, x)), math.degrees(math.atan2(z, math.hypot(x, y)))]
        for x, y, z in centroids
    ]
    single_row_df = airports_df.sparkSession.range(1, numPartitions=1)
    exploded_df = single_row_df.select(
        posexplode(lit(lon_lat_pairs).cast("array<array<double>>"))
    )
    centroids_df = exploded_df.selectExpr(
        "pos AS region_no", "col[0] AS centre_longitude", "col[1] AS centre_latitude"
    )
    stored_df = write_table(centroids_df, centroids_path).read()
    return (
        with_region(sites_df, centroids)
        .join(broadcast(stored_df), "region_no")
        .select("airport_id", *stored_df.columns)
    )


def _fit_coarse_centroids(sites_df: DataFrame, k: int, seed: int) -> list[Point]:
    mean_position = array_to_vector(array(*(F.round(avg(axis), 9) for axis in AXES)))
    cells_df = sites_df.groupBy(*cube_indexes(_COARSE_CELL_SIZE)).agg(
        mean_position.alias("features"), count("*").alias("weight")
    )
    summary_df, cell_count = materialize_and_count(
        cells_df.orderBy(*cells_df.columns[:3])
    )
    if min(k, cell_count) < 2:
        return [(0.0, 0.0, 1.0)] if cell_count else []
    model = KMeans(k=min(k, cell_count), weightCol="weight", seed=seed, maxIter=15).fit(
        summary_df
    )
    return [
        _normalize_vector(centroid.tolist(), (0.0, 0.0, 1.0))
        for centroid in model.clusterCenters()
    ]


def _describe_regions(sites_df: DataFrame, centroids: list[Point]) -> list[Row]:
    """Collect summary statistics for each non-empty cluster. ``low`` equals ``high`` if all its sites coincide."""
    point = struct(*AXES)
    return (
        with_region(sites_df, centroids)
        .groupBy("region_no")
        .agg(
            F.sum("cost").alias("cost"),
            array(*(F.sum(axis) for axis in AXES)).alias("total"),
            F.min(point).alias("low"),
            F.max(point).alias("high"),
            max_by(point, struct("cost", *AXES)).alias("farthest"),
        )
        .collect()
    )


def _normalize_vector(vector: list[float], fallback: Point) -> Point:
    norm = math.hypot(*vector)
    return tuple(component / norm for component in vector) if norm else fallback


def map_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every airport to one of twenty compact regions for the map overview."""
    return divide_into_regions(
        read_table(spark, data_dir, "airports"), new_scratch_path(spark, "centres")
    )
