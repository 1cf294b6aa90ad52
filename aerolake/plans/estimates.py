"""Approximate queries backed by sketches whose size is largely independent of data volume."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from aerolake.functions.labels import category_label
from aerolake.functions.numbers import finite_or_null
from aerolake.functions.times import utc_date
from aerolake.operators.sketches import (
    build_bloom_filter,
    hll_sketch,
    probe_bloom_filter,
)
from aerolake.session import new_scratch_path
from aerolake.sinks.parquet_table import write_table
from aerolake.sources.tables import read_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# A quantile's rank error is at most the value count divided by this accuracy.
_QUANTILE_ACCURACY = 2000


def daily_counters(deliveries: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of airport ids for each UTC day on which any were received."""
    by_day = deliveries.filter("doc._id IS NOT NULL").groupBy(
        utc_date("received_at").alias("received_date")
    )
    return by_day.agg(hll_sketch("doc._id").alias("counter"))


def estimate_rolling_distinct(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate the daily and trailing ``window_days``-day distinct counts for each day that has a sketch."""
    daily_estimate = when(col("days_later") == 0, hll_sketch_estimate("counter"))
    rolling_estimate = hll_sketch_estimate(hll_union_agg("counter"))
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("received_date", "days_later").alias("received_date"))
        .agg(
            F.max(daily_estimate).alias("approx_day"),
            rolling_estimate.alias(f"approx_{window_days}_days"),
        )
        .filter("approx_day IS NOT NULL")
    )


def estimate_elevation_quantiles(
    airports: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the finite elevations per category and overall (category ``all``)."""
    categories = explode(array(category_label("airport_type"), lit("all")))
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    summaries = (
        airports.select(
            categories.alias("category"),
            finite_or_null("elevation_meters").alias("value"),
        )
        .dropna()
        .groupBy("category")
        .agg(count("*").alias("value_count"), quantiles.alias("values"))
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "values")).alias(
        "percentile", "elevation"
    )
    return summaries.select("*", pairs).select(
        "category", "percentile", "value_count", "elevation"
    )


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.01
) -> DataFrame:
    """Return all values found in at least ``min_support`` of the non-null rows, and none below half that fraction.

    Output rows are ``(value, approx_rows, all_rows)``. A single frequent-items sketch avoids an exact count per
    value; it is sized so that its error is far below the margin on either side of the cutoff.
    """
    top_k = math.ceil(2 / min_support)
    sketch_sql = f"approx_top_k(`{column}`, {top_k}, {20 * top_k})"
    summary = df.dropna(subset=[column]).selectExpr(
        f"{sketch_sql} AS top", "count(*) AS all_rows"
    )
    candidates = summary.selectExpr("inline(top) AS (value, approx_rows)", "all_rows")
    return candidates.filter(col("approx_rows") >= 0.75 * min_support * col("all_rows"))


def approx_rolling_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day distinct counts of delivered airports from stored daily sketches."""
    sketches = daily_counters(read_table(spark, data_dir, "airport_documents"))
    return estimate_rolling_distinct(
        write_table(sketches, new_scratch_path(spark, "daily-counters")).read()
    )


def approx_elevation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate elevation percentiles for choosing chart ranges that are robust to outliers."""
    return estimate_elevation_quantiles(read_table(spark, data_dir, "airports"))


def approx_frequent_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that last updated at least 1% of the stored records."""
    editors = find_frequent_values(
        read_table(spark, data_dir, "airports"), "updated_by"
    )
    return editors.toDF("editor", "approx_rows", "edited_rows")


def approx_known_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming ids against a stored Bloom filter of existing ids; a miss guarantees the airport is new."""
    filter_blocks = build_bloom_filter(
        read_table(spark, data_dir, "airports"), "airport_id"
    )
    stored_filter = write_table(
        filter_blocks, new_scratch_path(spark, "id-filter")
    ).read()
    incoming = read_table(spark, data_dir, "airport_batches").filter(
        "airport_id IS NOT NULL"
    )
    delivery_counts = incoming.groupBy("airport_id").agg(count("*").alias("deliveries"))
    return probe_bloom_filter(
        delivery_counts, "airport_id", stored_filter, "maybe_stored"
    )
