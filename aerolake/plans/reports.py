"""Analytical reports on the airports table that supplement the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lit,
    min_by,
    stack,
)

from aerolake.functions.labels import UNKNOWN, category_label, ownership_label
from aerolake.functions.numbers import finite_or_null
from aerolake.functions.times import instant_of, utc_month
from aerolake.operators.joins import null_safe_join
from aerolake.operators.keyed import first_per_key, nulls_last, top_per_key
from aerolake.operators.medians import exact_median
from aerolake.session import new_scratch_path
from aerolake.sinks.parquet_table import write_table
from aerolake.sources.tables import read_table

DIMENSIONS = ("country", "category", "status")


def profile_countries(airports: DataFrame) -> DataFrame:
    """Compute each country's airport count, private share, runway count and exact statistics of finite elevations."""
    with_elevation = airports.withColumn(
        "elevation", finite_or_null("elevation_meters").cast("double")
    )
    metrics = with_elevation.groupBy("country").agg(
        count("airport_id").alias("total_airports"),
        expr(
            "try_divide(100D * count_if(is_private), count(is_private)) AS private_percent"
        ),
        expr("sum(greatest(runway_count, 0)) AS runways"),
        F.min("elevation").alias("min_elevation"),
        avg("elevation").alias("mean_elevation"),
        F.max("elevation").alias("max_elevation"),
    )
    medians = exact_median(with_elevation, ["country"], "elevation", "median_elevation")
    elevation_columns = (
        f"{name}_elevation" for name in ("min", "mean", "median", "max")
    )
    profile = null_safe_join(metrics, medians, ["country"], "left")
    return profile.select(
        "country", "total_airports", "private_percent", "runways", *elevation_columns
    )


def count_by_dimensions(airports: DataFrame) -> DataFrame:
    """Count all rows and rows with a non-null id, grouped by country, category and ownership status."""
    labels = (
        category_label("airport_type").alias("category"),
        ownership_label("is_private").alias("status"),
    )
    groups = airports.groupBy("country", *labels)
    return groups.agg(
        count("*").alias("total"), count("airport_id").alias("total_airports")
    )


def build_count_cube(airports: DataFrame) -> DataFrame:
    """Compute counts for every subset of the dimensions; ``level`` is a bitmask of the rolled-up dimensions.

    The cube is built from pre-aggregated counts to avoid expanding every input row into eight grouping sets.
    """
    return (
        count_by_dimensions(airports)
        .withColumn("counted_country", col("country"))
        .cube(*DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("total").alias("total"),
            F.sum("total_airports").alias("total_airports"),
            count_distinct("counted_country").alias("countries"),
        )
        .select("level", *DIMENSIONS, "total", "total_airports", "countries")
    )


def count_categories_by_rules(airports: DataFrame, rules: DataFrame) -> DataFrame:
    """Count rows per category for each scheme in ``rules``; each type code uses its lowest-id rule with a category.

    Each scheme starts with all rows counted as unknown, and every matched code shifts its count to a category.
    This aggregates the table once by type code and avoids a cross join with the schemes.
    """
    counts_by_type = airports.groupBy("airport_type").agg(count("*").alias("rows"))
    total_rows = counts_by_type.agg(F.sum("rows")).scalar()
    exploded_rules = rules.filter("category IS NOT NULL").withColumn(
        "airport_type", explode("type_codes")
    )
    category_lookup = exploded_rules.groupBy("scheme", "airport_type").agg(
        min_by("category", "rule_id").alias("label")
    )
    count_deltas = counts_by_type.join(category_lookup, "airport_type").select(
        "scheme",
        stack(lit(2), "label", "rows", lit(UNKNOWN), -col("rows")).alias(
            "category", "total"
        ),
    )
    initial_counts = (
        rules.select("scheme").distinct().select("scheme", lit(UNKNOWN), total_rows)
    )
    totals = (
        count_deltas.union(initial_counts)
        .groupBy("scheme", "category")
        .agg(F.sum("total").alias("total"))
    )
    return totals.filter("total > 0").withColumn(
        "percent", 100 * col("total") / total_rows
    )


def find_highest_per_country(airports: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` airports per country, ranked by each id's maximum finite elevation in that country."""
    max_elevations = (
        airports.filter(
            isnotnull("airport_id") & isnotnull(finite_or_null("elevation_meters"))
        )
        .groupBy("country", "airport_id")
        .agg(F.max("elevation_meters").alias("elevation_meters"))
    )
    top_airports = top_per_key(
        max_elevations, ["country"], [desc("elevation_meters"), "airport_id"], k
    )
    return top_airports.select("country", "rank", "airport_id", "elevation_meters")


def compute_growth_by_region(airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Count the airport ids created per world region and UTC month, with a running total for each region."""
    parsed = airports.select(
        "airport_id", "country", instant_of("created_at").alias("created_at")
    )
    valid_records = parsed.dropna(subset=["airport_id", "created_at"])
    earliest_records = first_per_key(
        valid_records, ["airport_id"], ["created_at", *nulls_last("country")]
    )
    monthly_counts = earliest_records.groupBy(
        "country", utc_month("created_at").alias("month")
    ).count()
    return (
        monthly_counts.join(
            countries.select("country", "world_region"), "country", "left"
        )
        .groupBy("world_region", "month")
        .agg(F.sum("count").alias("created"))
        .withColumn(
            "running_total",
            F.sum("created").over(Window.partitionBy("world_region").orderBy("month")),
        )
    )


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each country: airport count, private share, runway count and exact elevation statistics."""
    return profile_countries(read_table(spark, data_dir, "airports"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write precomputed counts for every combination of country, category and ownership filters."""
    return write_table(
        build_count_cube(read_table(spark, data_dir, "airports")),
        new_scratch_path(spark, "cube"),
    ).read()


def category_breakdown_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airports by category for each user-defined grouping of type codes."""
    return count_categories_by_rules(
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "category_rules"),
    )


def highest_airports_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three highest airports in every country."""
    return find_highest_per_country(read_table(spark, data_dir, "airports"))


def catalogue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly catalogue growth by world region."""
    return compute_growth_by_region(
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "countries"),
    )
