"""Spatial proximity queries on airports.

Co-located sites are aggregated before any search to avoid pairwise comparisons among ids at the same position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from aerolake.functions.numbers import finite_or_null, has_usable_position
from aerolake.operators.joins import null_safe_join
from aerolake.session import materialize
from aerolake.sources.tables import read_table
from aerolake.spatial.clusters import cluster_by_density
from aerolake.spatial.hops import compute_hops_to_source
from aerolake.spatial.local_medians import local_outliers
from aerolake.spatial.nearest import find_nearest_neighbours
from aerolake.spatial.polygons import locate_in_polygons
from aerolake.spatial.sphere import AXES, POSITION_COLUMNS, with_xyz


def select_sites(airports: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate to one row per id with a usable position, taking the minimum by position, then ``extra_columns``."""
    valid_airports = airports.filter(isnotnull("airport_id") & has_usable_position())
    sites = valid_airports.groupBy("airport_id").agg(
        F.min(struct(*POSITION_COLUMNS, *extra_columns)).alias("site")
    )
    return materialize(sites.select("airport_id", "site.*"))


def find_nearest_sites(
    airports: DataFrame, k: int = 3, max_km: float = 100
) -> DataFrame:
    """Return each site's ``k`` nearest neighbours within ``max_km``, breaking ties by id."""
    neighbours = find_nearest_neighbours(
        select_sites(airports).withColumnRenamed("airport_id", "node"), k, max_km
    )
    return neighbours.withColumnsRenamed(
        {"node": "airport_id", "neighbour": "neighbour_id"}
    )


def find_elevation_outliers(
    airports: DataFrame,
    radius_km: float = 10,
    tolerance_meters: float = 200,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return sites more than ``tolerance_meters`` from the median elevation of their neighbours within ``radius_km``."""
    sites = select_sites(
        airports.filter(isnotnull(finite_or_null("elevation_meters"))),
        "elevation_meters",
    )
    elevations = with_xyz(sites).selectExpr(
        "airport_id AS node", "double(elevation_meters) AS value", *AXES
    )
    return local_outliers(
        elevations, radius_km, tolerance_meters, min_neighbours
    ).selectExpr(
        "node AS airport_id",
        "float(value) AS elevation_meters",
        "neighbours",
        "local_median",
    )


def cluster_sites(
    airports: DataFrame, radius_km: float = 10, min_neighbours: int = 4
) -> DataFrame:
    """Assign each site a DBSCAN ``role`` (core, border or noise) and a cluster, identified by its minimum core id."""
    sites = select_sites(airports)
    weighted_points = sites.groupBy(*POSITION_COLUMNS).agg(
        F.min("airport_id").alias("name"), count("*").alias("weight")
    )
    assignments = cluster_by_density(
        with_xyz(weighted_points), radius_km, min_neighbours + 1
    )
    return null_safe_join(sites, assignments, POSITION_COLUMNS).selectExpr(
        "airport_id", "role", "cluster AS cluster_id"
    )


def count_legs_to_served_site(airports: DataFrame, max_leg_km: float = 10) -> DataFrame:
    """Find the fewest legs of up to ``max_leg_km`` from each site to one with an IATA code, breaking ties by lowest id."""
    served_ids = (
        airports.filter("iata != ''")
        .selectExpr("airport_id", "true AS served")
        .distinct()
    )
    sites = materialize(select_sites(airports).join(served_ids, "airport_id", "left"))
    # Co-located served and unserved sites are separate nodes, because the unserved ones are one leg away.
    points = sites.groupBy(*POSITION_COLUMNS, "served").agg(
        expr("min(if(served, airport_id, NULL)) AS source")
    )
    nodes = materialize(
        with_xyz(points).withColumn("node", monotonically_increasing_id())
    )
    routes = compute_hops_to_source(nodes.drop(*POSITION_COLUMNS, "served"), max_leg_km)
    unserved_routes = (
        nodes.filter("served IS NULL")
        .select(*POSITION_COLUMNS, "node")
        .join(routes, "node")
    )
    return null_safe_join(sites, unserved_routes, POSITION_COLUMNS, "left").selectExpr(
        "airport_id",
        "if(served, 0, hops) AS legs",
        "if(served, airport_id, source) AS served_id",
    )


def check_countries(airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Find each row's country by point-in-polygon lookup and add a ``verdict`` on its stored country code."""
    positions = airports.select("airport_id", "country", *POSITION_COLUMNS)
    verdict = (
        when(~has_usable_position(), "no_position")
        .when(isnull("located_country"), "outside")
        .when(isnull("country"), "filled")
        .when(col("country") == col("located_country"), "match")
        .otherwise("mismatch")
    )
    geocoded = locate_in_polygons(
        positions, countries.selectExpr("country AS name", "border"), "located_country"
    )
    return geocoded.withColumn("verdict", verdict)


def nearest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's three nearest alternates within 100 km."""
    return find_nearest_sites(read_table(spark, data_dir, "airports"))


def elevation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag airports far above or below their neighbours, for example because feet were stored as metres."""
    return find_elevation_outliers(read_table(spark, data_dir, "airports"))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports by spatial density and label isolated ones as noise."""
    return cluster_sites(read_table(spark, data_dir, "airports"))


def legs_to_served_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each airport's remoteness as the number of short hops to an airport with an IATA code."""
    return count_legs_to_served_site(read_table(spark, data_dir, "airports"))


def locate_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each airport to fill in missing country codes and flag incorrect ones."""
    return check_countries(
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "countries"),
    )
