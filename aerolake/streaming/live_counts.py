"""Exact distinct airport counts, maintained incrementally.

Each job tracks the airports it has already seen, and each micro-batch stores its count increments.
Nothing is recomputed, so the cost of a batch scales with its own size rather than with the full history.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lit, window
from pyspark.sql.streaming import DataStreamWriter

from aerolake.functions.labels import RED_THRESHOLD, colour_band
from aerolake.functions.times import MICROS_PER_SECOND, micros_between
from aerolake.operators.joins import anti_join, null_safe_join
from aerolake.operators.keyed import top_per_key
from aerolake.plans.batches import ARRIVAL_ORDER
from aerolake.plans.ingest import extract_airport_rows
from aerolake.plans.reports import DIMENSIONS, count_by_dimensions
from aerolake.schemas import INSTANT, LONG, TEXT, build_struct
from aerolake.session import new_scratch_path
from aerolake.sinks.batch_log import BatchLog
from aerolake.sinks.bucketed_table import BucketedTable
from aerolake.sinks.insert_if_absent import insert_if_absent
from aerolake.sources.tables import stream_table
from aerolake.streaming.jobs import (
    StreamJob,
    apply_watermark,
    first_seen_in_batch,
    log_updates,
    foreach_update_batch,
    track_keys,
)
from aerolake.streaming.ordered_batches import foreach_ordered_batch

log = logging.getLogger(__name__)

_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_SUMMARY_SCHEMA = build_struct(
    country=TEXT, category=TEXT, status=TEXT, total=LONG, total_airports=LONG
)
_WINDOW_COUNTS_SCHEMA = build_struct(
    window_start=INSTANT, country=TEXT, deliveries=LONG, airports=LONG
)
_COUNTRY_TOTAL_SCHEMA = build_struct(country=TEXT, total_airports=LONG)
_ARRIVAL_SCHEMA = build_struct(country=TEXT, airport_id=TEXT, since=INSTANT)
_ALERT_SCHEMA = build_struct(country=TEXT, red_since=INSTANT, batch_id=LONG)


class LiveDashboard(StreamJob):
    """Maintain dashboard counts by country, category and ownership, using the first record of each airport.

    ``order`` lists the columns of the flattened rows that define arrival order. Rows are processed in that order,
    in batches of about ``batch_bytes``. Previously seen ids are stored in a separate table for deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: Sequence[str] = ARRIVAL_ORDER,
        batch_bytes: int | None = None,
    ):
        super().__init__(spark, folder)
        self.order, self.batch_bytes = order, batch_bytes
        self._summary = BatchLog(
            spark,
            f"{folder}/summary",
            _SUMMARY_SCHEMA,
            partial(_sum_by_keys, keys=DIMENSIONS),
        )
        self._seen = BucketedTable(
            spark, f"{folder}/seen", build_struct(airport_id=TEXT), "airport_id"
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        projected = df.select(
            *self.order, "airport_id", "country", "airport_type", "is_private"
        )
        return foreach_ordered_batch(
            projected,
            self.order,
            f"{self.folder}/batches",
            self._apply,
            self.batch_bytes,
        )

    def result(self) -> DataFrame:
        return self._summary.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write counts before ids. Retries are safe: they find the same new ids or none, and the log skips duplicate batches."""

        def write_counts(new_airports: DataFrame) -> None:
            self._summary.add(batch_id, count_by_dimensions(new_airports))

        insert_if_absent(
            batch_df, self._seen, ["airport_id"], self.order, before_write=write_counts
        )


class SlidingCountryCounts(StreamJob):
    """Count deliveries and distinct airports per country over windows of ``hours`` hours that slide hourly.

    One state entry covers an airport across ``hours`` consecutive windows, so a delivery updates at most two
    entries. Windows stay open indefinitely unless ``lateness`` sets a watermark, the minimum wait for late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hours: int = 6,
        lateness: str | None = None,
    ):
        super().__init__(spark, folder)
        self.hours, self.lateness = hours, lateness
        self._counts = BatchLog(
            spark, f"{folder}/counts", _WINDOW_COUNTS_SCHEMA, self._merge
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        watermarked = apply_watermark(messages, "msg_time", self.lateness)
        # Count each delivery under both its own id and a null id, so the null id holds the group total.
        deliveries = (
            extract_airport_rows(
                watermarked, ("airport_id", "country"), carry=["msg_time"]
            )
            .withColumn(
                "run",
                window(
                    "msg_time", f"{2 * self.hours - 1} hours", f"{self.hours} hours"
                ),
            )
            .withColumn(
                "hour",
                floor(micros_between("run.start", "msg_time") / _MICROS_PER_HOUR),
            )
            .withColumn(
                "airport_id",
                expr(
                    "explode(nvl2(airport_id, array(airport_id, NULL), array(airport_id)))"
                ),
            )
        )
        aggregates, window_exprs = [], []
        for n in range(self.hours):
            in_window = col("hour").between(n, n + self.hours - 1)
            aggregates += [
                count_if(in_window).alias(f"deliveries{n}"),
                first_seen_in_batch(in_window).alias(f"is_new{n}"),
            ]
            window_start = (
                f"timestamp_micros(unix_micros(run.start) + {n * _MICROS_PER_HOUR})"
            )
            window_exprs.append(
                f"{window_start}, deliveries{n}, bigint(is_new{n} AND airport_id IS NOT NULL)"
            )
        aggregated = track_keys(
            deliveries, ["run", "country", "airport_id"], *aggregates
        )
        unpivot_expr = f"stack({self.hours}, {', '.join(window_exprs)}) AS (window_start, deliveries, airports)"
        updates = aggregated.selectExpr("country", unpivot_expr).filter(
            "deliveries > 0"
        )
        return log_updates(updates, self._counts, self._merge)

    def result(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _merge(updates: DataFrame) -> DataFrame:
        """Merge updates per window and country. ``deliveries`` is cumulative, whereas ``airports`` is an increment."""
        grouped = updates.groupBy("window_start", "country")
        return grouped.agg(
            F.max("deliveries").alias("deliveries"), F.sum("airports").alias("airports")
        )


class ThresholdAlerts(StreamJob):
    """Count distinct airports per country and raise one alert when a country first reaches the threshold.

    Only a country's earliest ``threshold`` airports determine ``red_since``, so only those are written.
    Late messages can move that timestamp earlier; the alert keeps the value known when it was raised.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = RED_THRESHOLD
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self._totals = BatchLog(
            spark,
            f"{folder}/totals",
            _COUNTRY_TOTAL_SCHEMA,
            partial(_sum_by_keys, keys=["country"]),
        )
        self._earliest = BatchLog(
            spark, f"{folder}/earliest", _ARRIVAL_SCHEMA, self._merge_earliest
        )
        self._alerts = BatchLog(spark, f"{folder}/alerts", _ALERT_SCHEMA)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        airports = extract_airport_rows(
            messages, ("airport_id", "country"), carry=["msg_time"]
        ).filter("airport_id IS NOT NULL")
        return foreach_update_batch(
            track_keys(
                airports, ["country", "airport_id"], F.min("msg_time").alias("since")
            ),
            self._apply,
        )

    def result(self) -> DataFrame:
        totals = self._totals.read().withColumn(
            "band", colour_band("total_airports", self.threshold)
        )
        return null_safe_join(totals, self._red_countries(), ["country"], "left")

    def alerts(self) -> DataFrame:
        """Return one row per country that reached the threshold, with the id of the micro-batch that raised the alert."""
        return self._alerts.read()

    def _apply(self, arrivals: DataFrame, batch_id: int) -> None:
        self._totals.add(
            batch_id,
            arrivals.groupBy("country").agg(count_if("is_new").alias("total_airports")),
        )
        self._earliest.add(batch_id, self._leading(arrivals))
        new_breaches = anti_join(
            self._red_countries(), self._alerts.read(before=batch_id), ["country"]
        )
        alerts = self._alerts.add(
            batch_id, new_breaches.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        if alert_count := alerts.count():
            log.warning(
                "batch %s: %s countries reached %s airports",
                batch_id,
                alert_count,
                self.threshold,
            )

    def _leading(self, arrivals: DataFrame) -> DataFrame:
        return top_per_key(
            arrivals, ["country"], ["since", "airport_id"], self.threshold
        )

    def _merge_earliest(self, arrivals: DataFrame) -> DataFrame:
        return self._leading(
            arrivals.groupBy("country", "airport_id").agg(F.min("since").alias("since"))
        )

    def _red_countries(self) -> DataFrame:
        earliest_by_country = self._earliest.read().groupBy("country")
        country_stats = earliest_by_country.agg(
            count("*").alias("count"), F.max("since").alias("red_since")
        )
        return country_stats.filter(col("count") == self.threshold).drop("count")


def _sum_by_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in keys)
    )


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard counts incrementally from incoming rows, without rescanning the table."""
    job = LiveDashboard(spark, new_scratch_path(spark, "live-dashboard"))
    return job.drain(stream_table(spark, data_dir, "airport_batches"))


def stream_six_hour_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and distinct airports per country over six-hour windows that slide hourly."""
    job = SlidingCountryCounts(spark, new_scratch_path(spark, "six-hours"))
    return job.drain(
        stream_table(spark, data_dir, "airport_messages", in_any_order=True)
    )


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a country reaches 80 airports, and record when it reached that threshold."""
    job = ThresholdAlerts(spark, new_scratch_path(spark, "alerts"))
    return job.drain(
        stream_table(spark, data_dir, "airport_messages", in_any_order=True)
    )
