"""Repairs that can be derived from the data itself: incorrect elevations, swapped coordinates and truncated pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, expr, lit, when

from aerolake.functions.json_text import split_json_object
from aerolake.functions.numbers import is_plausible_elevation
from aerolake.functions.payloads import json_object
from aerolake.functions.text import normal_code
from aerolake.plans.ingest import (
    MESSAGE_OFFSET_COLUMNS,
    extract_airport_rows,
    parse_messages,
)
from aerolake.plans.quality import METERS_PER_FOOT
from aerolake.session import prefer_small_batches, new_scratch_path, stage_counting
from aerolake.sinks.parquet_table import write_table
from aerolake.sinks.table import Table
from aerolake.sources.tables import read_table, create_working_copy
from aerolake.spatial.polygons import locate_in_polygons


def with_true_elevation(airports: DataFrame, tolerance_meters: float = 1) -> DataFrame:
    """Replace the elevation with ``hae - geoid_height`` where the stored value is in feet, missing or a sentinel.

    ``repair`` holds the error type, or null if the row is unchanged, and ``old_elevation`` keeps the original value.
    """
    stored = col("elevation_meters")
    implied = col("implied")
    in_meters, in_feet = (
        F.abs(implied - stored * factor) <= tolerance_meters
        for factor in (1.0, METERS_PER_FOOT)
    )
    error_type = (
        when(in_meters, None)
        .when(in_feet, "feet")
        .when(is_plausible_elevation("elevation_meters"), None)
    )
    repair = when(is_plausible_elevation("implied"), error_type.otherwise("missing"))
    return (
        airports.withColumn("implied", expr("double(hae) - geoid_height"))
        .withColumns({"repair": repair, "old_elevation": stored})
        .withColumn(
            "elevation_meters", expr("nvl2(repair, float(implied), elevation_meters)")
        )
        .drop("implied")
    )


def fix_swapped_coordinates(airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Swap longitude and latitude if only the swapped position is in the row's country; ``repair`` flags those rows."""
    borders = countries.selectExpr("country AS name", "border")
    country_code = normal_code("country")
    swapped_columns = {"longitude": col("latitude"), "latitude": col("longitude")}
    geocoded = locate_in_polygons(
        locate_in_polygons(airports, borders, "as_stored").withColumns(swapped_columns),
        borders,
        "as_swapped",
    )
    should_swap = (col("as_swapped") == country_code) & ~col("as_stored").eqNullSafe(
        country_code
    )
    coordinates = {
        name: when(should_swap, col(name)).otherwise(original)
        for name, original in swapped_columns.items()
    }
    return geocoded.withColumns(
        {**coordinates, "repair": when(should_swap, "swapped")}
    ).drop("as_stored", "as_swapped")


def apply_repairs(table: Table, repaired: DataFrame, log_path: str) -> DataFrame:
    """Overwrite ``table`` if any row has a ``repair``, then write the changed rows to an audit log and return it."""
    changed, changed_count = stage_counting(repaired.filter("repair IS NOT NULL"))
    if changed_count:
        table.replace(repaired)
    return write_table(changed, log_path).read()


def recover_truncated_pages(messages: DataFrame) -> DataFrame:
    """Return flattened rows for the complete documents in truncated pages, which the loader skips entirely."""
    prefer_small_batches(messages.sparkSession)
    corrupt_messages = parse_messages(messages).filter("status = 'corrupt'")
    items = array_join(split_json_object(col("msg_value"), (), "items")["items"], ",")
    repaired_json = json_object(items=concat(lit("["), items, lit("]")))
    return extract_airport_rows(
        corrupt_messages.select(
            *MESSAGE_OFFSET_COLUMNS, repaired_json.alias("msg_value")
        )
    )


def repair_elevations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the geoid heights to correct elevations that are in feet or missing, in a working copy of the table."""
    table = create_working_copy(spark, data_dir)
    changed = apply_repairs(
        table, with_true_elevation(table.snapshot()), new_scratch_path(spark, "repairs")
    )
    return changed.select("airport_id", "repair", "old_elevation", "elevation_meters")


def repair_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct swapped longitude and latitude values in a working copy of the table."""
    table = create_working_copy(spark, data_dir)
    countries = read_table(spark, data_dir, "countries")
    changed = apply_repairs(
        table,
        fix_swapped_coordinates(table.snapshot(), countries),
        new_scratch_path(spark, "repairs"),
    )
    return changed.select("airport_id", "country", "longitude", "latitude")


def salvage_cut_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover airports from truncated messages, up to the last complete document in each."""
    return recover_truncated_pages(read_table(spark, data_dir, "airport_messages"))
