"""Airport change history, derived from the archive of individual documents."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    lead,
    lit,
    struct,
)

from aerolake.functions.labels import category_label
from aerolake.functions.times import instant_of, utc_month
from aerolake.operators.keyed import last_per_key
from aerolake.operators.ordered import previous_value, scan_in_order, sum_before
from aerolake.operators.sessions import label_sessions
from aerolake.plans.ingest import flat_columns
from aerolake.session import materialize, new_scratch_path
from aerolake.sinks.parquet_table import write_table
from aerolake.sources.tables import read_table

# Sort key that orders an airport's documents from oldest to newest.
REVISION_ORDER = ("updated", "version", "delivery_id")

TRACKED_COLUMNS = (
    "name",
    "icao",
    "country",
    "airport_type",
    "elevation_meters",
    "is_private",
)
LOGGED_FIELDS = ("name", "icaoCode", "iataCode", "country", "type", "ppr", "private")


def select_documents_with_id(
    deliveries: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select ``airport_id``, the ``REVISION_ORDER`` columns and ``extra_columns``, dropping null airport ids."""
    return deliveries.filter("doc._id IS NOT NULL").select(
        col("doc._id").alias("airport_id"),
        instant_of("doc.updatedAt").alias("updated"),
        col("doc.__v").alias("version"),
        "delivery_id",
        *extra_columns,
    )


def _select_dated_revisions(
    deliveries: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    return select_documents_with_id(deliveries, *extra_columns).filter(
        "updated IS NOT NULL"
    )


def _with_previous_state(
    deliveries: DataFrame, state: Column, *extra_columns: Column
) -> DataFrame:
    """Deduplicate revisions by airport and timestamp, adding ``state`` and the previous state as ``before``."""
    documents = _select_dated_revisions(
        deliveries, state.alias("state"), *extra_columns
    )
    revisions = last_per_key(documents, ["airport_id", "updated"], REVISION_ORDER).drop(
        "version", "delivery_id"
    )
    return scan_in_order(
        revisions, ["airport_id"], ["updated"], before=previous_value(col("state"))
    )


def build_validity_intervals(
    deliveries: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build SCD Type 2 history, with a numbered version for each change in an airport's flat ``tracked_columns``.

    Revisions are ordered by event time, so late and duplicate deliveries are handled correctly.
    """
    revisions = _with_previous_state(deliveries, struct(*flat_columns(tracked_columns)))
    changes = revisions.filter("NOT state <=> before").drop("before")
    versions = scan_in_order(
        changes, ["airport_id"], ["updated"], earlier=sum_before(lit(1))
    )
    next_versions = versions.filter("earlier > 0").selectExpr(
        "airport_id", "earlier - 1 AS earlier", "updated AS valid_to"
    )
    return versions.join(next_versions, ["airport_id", "earlier"], "left").selectExpr(
        "airport_id",
        "int(earlier + 1) AS version_no",
        "state.*",
        "updated AS valid_from",
        "valid_to",
    )


def detect_field_changes(
    deliveries: DataFrame, fields: Sequence[str] = LOGGED_FIELDS
) -> DataFrame:
    """Return one row for each of the document ``fields`` that changed since the airport's previous revision."""
    state = struct(*(col(f"doc.{name}").cast("string").alias(name) for name in fields))
    revisions = _with_previous_state(
        deliveries, state, col("doc.updatedBy").alias("changed_by")
    )
    stack_args = ", ".join(f"'{name}', before.{name}, state.{name}" for name in fields)
    unpivoted = revisions.filter("state != before").selectExpr(
        "airport_id",
        "updated AS changed_at",
        f"stack({len(fields)}, {stack_args}) AS (field, old_value, new_value)",
        "changed_by",
    )
    return unpivoted.filter("NOT old_value <=> new_value")


def compute_month_end_counts(deliveries: DataFrame) -> DataFrame:
    """Count total and private airports per country at each month end, including only those with an ICAO code.

    Each state emits a positive delta in its first month and a negative delta when superseded, so the cost scales
    with the number of changes rather than airports times months. Window partitions hold at most one row per month.
    """
    state = expr(
        "struct(doc.country, doc.icaoCode IS NOT NULL AS counted, int(doc.private IS TRUE) AS private)"
    )
    documents = _select_dated_revisions(deliveries, state.alias("state")).withColumn(
        "month", utc_month("updated")
    )
    month_end_revisions = last_per_key(
        documents, ["airport_id", "month"], REVISION_ORDER
    )
    states = materialize(month_end_revisions.select("airport_id", "month", "state.*"))
    deltas = (
        states.withColumn(
            "ends",
            lead("month").over(Window.partitionBy("airport_id").orderBy("month")),
        )
        .filter("counted")
        .selectExpr(
            "country",
            "stack(2, month, 1, private, ends, -1, -private) AS (month, total, private)",
        )
        .filter("month IS NOT NULL")
        .groupBy("country", "month")
        .agg(F.sum("total").alias("total"), F.sum("private").alias("private"))
    )
    country_window = Window.partitionBy("country").orderBy("month")
    running_totals = deltas.select(
        "country",
        "month",
        add_months(lead("month").over(country_window), -1).alias("until"),
        F.sum("total").over(country_window).alias("total_airports"),
        F.sum("private").over(country_window).alias("private_airports"),
    )
    return (
        running_totals.filter("total_airports > 0")
        .withColumn("until", coalesce("until", states.agg(F.max("month")).scalar()))
        .withColumn(
            "later", expr("explode(sequence(0, int(months_between(until, month))))")
        )
        .select(
            add_months("month", "later").alias("month"),
            "country",
            "total_airports",
            "private_airports",
        )
    )


def summarise_traffic_and_runways(deliveries: DataFrame) -> DataFrame:
    """Aggregate latest revisions into airport count, runway count and longest runway per traffic type and category."""
    documents = _select_dated_revisions(
        deliveries,
        category_label("doc.type").alias("category"),
        expr("array_distinct(array_compact(doc.trafficType)) AS traffic_types"),
        expr("coalesce(array_size(doc.runways.meters), 0) AS runways"),
        expr("array_max(doc.runways.meters) AS longest_runway"),
    )
    return (
        last_per_key(documents, ["airport_id"], REVISION_ORDER)
        .withColumn("traffic_type", explode_outer("traffic_types"))
        .groupBy("traffic_type", "category")
        .agg(
            count("*").alias("airports"),
            F.sum("runways").alias("runways"),
            F.max("longest_runway").alias("longest_runway"),
        )
    )


def sessionize_edits(
    deliveries: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each editor's distinct edits into sessions, split by periods of inactivity longer than ``gap``."""
    documents = _select_dated_revisions(
        deliveries, col("doc.updatedBy").alias("editor")
    ).filter("editor IS NOT NULL")
    edits = materialize(documents.select("editor", "airport_id", "updated").distinct())
    return (
        label_sessions(edits, ["editor"], "updated", gap)
        .groupBy("editor", "started_at")
        .agg(
            F.max("updated").alias("ended_at"),
            count("*").alias("saves"),
            count_distinct("airport_id").alias("airports"),
        )
    )


def airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every airport's versions with their validity intervals, and read them back."""
    history = build_validity_intervals(read_table(spark, data_dir, "airport_documents"))
    return write_table(history, new_scratch_path(spark, "history")).read()


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit log of airport changes, with the editor, timestamp, and old and new values."""
    return detect_field_changes(read_table(spark, data_dir, "airport_documents"))


def catalogue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country airport counts as of each historical month end."""
    return compute_month_end_counts(read_table(spark, data_dir, "airport_documents"))


def traffic_runway_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise traffic types and runways, which are only available in the nested documents."""
    return summarise_traffic_and_runways(
        read_table(spark, data_dir, "airport_documents")
    )


def editing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each editor's edits to distinguish bulk imports from manual maintenance."""
    return sessionize_edits(read_table(spark, data_dir, "airport_documents"))
