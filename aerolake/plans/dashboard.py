"""Dashboard panels, and the job that refreshes all of them from a single table snapshot.

Count panels accept an optional ``weight`` column holding the number of airports that each row represents.
"""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    row_number,
    struct,
    when,
    zeroifnull,
)

from aerolake.functions.labels import colour_band, category_label, ownership_label
from aerolake.functions.numbers import bucket_start, finite_or_null
from aerolake.operators.frames import cached, empty_frame, union_all
from aerolake.operators.keyed import top_rows
from aerolake.schemas import AIRPORT_SCHEMA
from aerolake.session import new_scratch_path
from aerolake.sinks.folders import FolderSeries
from aerolake.sinks.parquet_table import ParquetTable
from aerolake.sinks.table import Table
from aerolake.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

BUCKET_METERS = 250


def count_airports(airports: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows with a non-null ID and add the colour band."""
    total = airports.agg(_count("airport_id", weight).alias("total_airports"))
    return total.withColumn("band", colour_band("total_airports"))


def count_countries(airports: DataFrame) -> DataFrame:
    """Compute the exact distinct count of countries and add the colour band."""
    return airports.agg(count_distinct("country").alias("countries")).withColumn(
        "band", colour_band("countries")
    )


def count_by_ownership(airports: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows per ownership status present in the data and add the colour band."""
    counts = airports.groupBy(ownership_label("is_private").alias("status")).agg(
        _count("*", weight).alias("count")
    )
    return counts.withColumn("band", colour_band("count"))


def count_by_country(airports: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows with a non-null ID per raw country value. Null countries form their own group."""
    return airports.groupBy("country").agg(
        _count("airport_id", weight).alias("total_airports")
    )


def rank_countries(
    airports: DataFrame, k: int = 10, weight: str | None = None
) -> DataFrame:
    """Return the top ``k`` countries by airport count, breaking ties by country code with nulls last."""
    return top_rows(
        count_by_country(airports, weight),
        [desc("total_airports"), asc_nulls_last("country")],
        k,
    )


def share_by_category(airports: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the row count, percentage and rank per category. The windows cover at most seven rows, one per label."""
    totals = airports.groupBy(category_label("airport_type").alias("category")).agg(
        _count("*", weight).alias("total")
    )
    percent = 100 * col("total") / F.sum("total").over(Window.partitionBy())
    rank = row_number().over(Window.orderBy(desc("total"), "category"))
    return totals.withColumn("percent", percent).withColumn("rank", rank)


def elevations(airports: DataFrame) -> DataFrame:
    """Select the elevation of every row, including nulls."""
    return airports.select("elevation_meters")


def histogram(
    rows: DataFrame,
    column: str = "elevation_meters",
    width: float = BUCKET_METERS,
    weight: str | None = None,
) -> DataFrame:
    """Count finite values per bucket of the given width, aligned to 0. Empty buckets are omitted."""
    buckets = rows.groupBy(bucket_start(column, width).alias("bucket_start"))
    counts = buckets.agg(_count("*", weight).alias("count")).dropna()
    return counts.select(
        "bucket_start", (col("bucket_start") + width).alias("bucket_end"), "count"
    )


def named_points(airports: DataFrame) -> DataFrame:
    """Select the name and coordinates of every row."""
    return airports.select("name", "longitude", "latitude")


def markers(airports: DataFrame) -> DataFrame:
    """Return a map marker per row, with ``elevation_scaled`` min-max scaled to [0, 1] over the finite elevations."""
    elevation = finite_or_null("elevation_meters").cast("double")
    bounds = airports.agg(
        struct(F.min(elevation).alias("low"), F.max(elevation).alias("high"))
    ).scalar()
    marker_cols = ("name", "icao", "elevation_meters", "longitude", "latitude")
    return airports.select(
        *marker_cols, elevation.alias("value"), bounds.alias("extent")
    ).selectExpr(
        *marker_cols,
        "(value - extent.low) / if(extent.high = extent.low, 1, extent.high - extent.low) AS elevation_scaled",
    )


def preview(table: Table, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, with the total row count. A missing or empty table yields no rows."""
    row_count = table.count()
    if row_count:
        log.info("the table holds %s rows", row_count)
    else:
        log.warning("the table is %s", "empty" if table.exists() else "missing")
    columns = table.schema.names
    first_rows = top_rows(
        table.read(), [asc_nulls_last(name) for name in columns], n, rank_as="row_no"
    )
    return first_rows.selectExpr("row_no", f"{row_count}L AS table_rows", *columns)


def pre_aggregate(airports: DataFrame) -> DataFrame:
    """Group airports by the dimensions that the count panels use, with each group's row count as ``weight``."""
    has_id = when(isnotnull("airport_id"), "any").alias("airport_id")
    bucket = bucket_start("elevation_meters", BUCKET_METERS).alias("bucket")
    groups = airports.groupBy(has_id, "country", "is_private", "airport_type", bucket)
    return groups.agg(
        F.min("elevation_meters").alias("elevation_meters"), count("*").alias("weight")
    ).drop("bucket")


def _count(column: str, weight: str | None) -> Column:
    """Return a SQL ``count(column)`` aggregate, optionally weighted by the ``weight`` column."""
    if weight is None:
        return count(column)
    return zeroifnull(
        F.sum(weight if column == "*" else when(isnotnull(column), col(weight)))
    )


PANELS = {
    "total_airports": count_airports,
    "countries_covered": count_countries,
    "ownership_breakdown": count_by_ownership,
    "top_countries": rank_countries,
    "category_breakdown": share_by_category,
    "elevation_values": elevations,
    "elevation_histogram": histogram,
    "map_points": named_points,
    "map_points_elevation": markers,
}

# Panels that can be computed from the pre-aggregated table, and the keyword arguments they need.
_PRE_AGGREGATED_PANEL_ARGS = {
    "total_airports": {"weight": "weight"},
    "countries_covered": {},
    "ownership_breakdown": {"weight": "weight"},
    "top_countries": {"weight": "weight"},
    "category_breakdown": {"weight": "weight"},
    "elevation_histogram": {"weight": "weight"},
}

# SQL expressions for the label and metric that each panel contributes to the overview.
_PANEL_METRIC_EXPRS = {
    "total_airports": ("'all'", "total_airports"),
    "countries_covered": ("'all'", "countries"),
    "ownership_breakdown": ("status", "count"),
    "top_countries": ("country", "total_airports"),
    "category_breakdown": ("category", "total"),
    "elevation_histogram": ("format_string('%.0f', bucket_start)", "count"),
    "map_points": ("'all'", "count(*)"),
}


class Dashboard:
    """Versioned storage for all panel results. Each refresh is published atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = FolderSeries(spark, path)

    def refresh(self, table: Table) -> None:
        """Recompute all panels concurrently from one snapshot of ``table``.

        Count panels share a single pre-aggregation. Row-level panels read only the columns they need.
        """
        airports = table.snapshot()
        version = self._versions.next_version()

        def write_panel(name: str, aggregated: DataFrame) -> None:
            source = aggregated if name in _PRE_AGGREGATED_PANEL_ARGS else airports
            (version / name).write_parquet(
                PANELS[name](source, **_PRE_AGGREGATED_PANEL_ARGS.get(name, {}))
            )

        with cached(pre_aggregate(airports)) as aggregated, ThreadPoolExecutor(
            len(PANELS)
        ) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(write_panel), name, aggregated
                )
                for name in PANELS
            ]
        for future in futures:
            future.result()
        version.mark_complete()

    def panel(self, name: str) -> DataFrame:
        """Read the stored result of one panel."""
        return self._read(self._current(), name)

    def figures(self) -> DataFrame:
        """Return an overview of the stored metrics as ``(panel, label, figure)`` rows."""
        version_path = self._current()
        return union_all(
            self._read(version_path, name).selectExpr(
                f"'{name}' AS panel", f"{label} AS label", f"{metric} AS figure"
            )
            for name, (label, metric) in _PANEL_METRIC_EXPRS.items()
        )

    def _current(self) -> str:
        latest_version = self._versions.newest()
        if latest_version is None:
            raise LookupError(
                f"the dashboard at {self._versions.root.path} has never been refreshed"
            )
        return latest_version.path

    def _read(self, version_path: str, name: str) -> DataFrame:
        schema = PANELS[name](empty_frame(self.spark, AIRPORT_SCHEMA)).schema
        return self.spark.read.schema(schema).parquet(f"{version_path}/{name}")


def total_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI panel: the number of stored airports."""
    return count_airports(read_table(spark, data_dir, "airports"))


def countries_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI panel: the number of countries in the table."""
    return count_countries(read_table(spark, data_dir, "airports"))


def ownership_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauge panel: airport counts by ownership status (private, public or unknown)."""
    return count_by_ownership(read_table(spark, data_dir, "airports"))


def kpi_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every dashboard KPI that has a threshold, with its colour band."""
    airports = read_table(spark, data_dir, "airports")
    return union_all(
        PANELS[name](airports).selectExpr(
            f"'{name}' AS panel", f"{label} AS label", f"{metric} AS figure", "band"
        )
        for name, (label, metric) in _PANEL_METRIC_EXPRS.items()
        if name in ("total_airports", "countries_covered", "ownership_breakdown")
    )


def airports_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored airports per country."""
    return count_by_country(read_table(spark, data_dir, "airports"))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking panel: the top ten countries by airport count."""
    return rank_countries(read_table(spark, data_dir, "airports"))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donut panel: the count, percentage and rank of each category."""
    return share_by_category(read_table(spark, data_dir, "airports"))


def elevation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw elevations, for charts that do their own bucketing."""
    return elevations(read_table(spark, data_dir, "airports"))


def elevation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram panel: airport counts per 250-metre elevation bucket."""
    return histogram(read_table(spark, data_dir, "airports"))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map panel: the name and coordinates of each stored airport."""
    return named_points(read_table(spark, data_dir, "airports"))


def map_points_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map panel: a marker for each stored airport, coloured by elevation."""
    return markers(read_table(spark, data_dir, "airports"))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's row count and first five rows, as a sanity check before loading."""
    return preview(
        ParquetTable(spark, table_path(data_dir, "airports"), AIRPORT_SCHEMA)
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and store every panel, and return the stored metrics."""
    dashboard = Dashboard(spark, new_scratch_path(spark, "dashboard"))
    dashboard.refresh(
        ParquetTable(spark, table_path(data_dir, "airports"), AIRPORT_SCHEMA)
    )
    return dashboard.figures()
