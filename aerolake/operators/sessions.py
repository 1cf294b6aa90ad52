"""Gap-based sessionization: a session ends when inactivity exceeds the gap.

Time is divided into buckets (ticks) one gap wide. Spans that start in the same bucket always share a session, so
they are merged by a plain aggregation. Only the buckets are then sorted, and their number per key is bounded by
the time range, regardless of the row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, pmod, unix_micros, when

from aerolake.functions.times import micros_between
from aerolake.operators.joins import null_safe_join


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's spans, from ``started_at`` to ``ended_at``, into sessions and sum ``sum_cols``.

    Sessions are themselves spans, so partial results can be merged in any order.
    """
    buckets = _sessionize_time_buckets(spans, keys, gap, sum_cols)
    return (
        buckets.groupBy(*keys, "_session")
        .agg(*_span_aggregates(sum_cols))
        .drop("_session")
    )


def label_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add ``started_at``, the start time of the session that each event belongs to."""
    spans = events.selectExpr(
        *keys, f"{time_col} AS started_at", f"{time_col} AS ended_at"
    )
    sessions = _sessionize_time_buckets(spans, keys, gap, ()).selectExpr(
        *keys, "_tick", "_session AS started_at"
    )
    return null_safe_join(
        events.withColumn("_tick", _tick(time_col, gap)), sessions, [*keys, "_tick"]
    ).drop("_tick")


def _sessionize_time_buckets(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_tick")
    is_session_start = isnull("_reach") | (
        micros_between("_reach", "started_at") > _to_micros(gap)
    )
    return (
        spans.groupBy(*keys, _tick("started_at", gap).alias("_tick"))
        .agg(*_span_aggregates(sum_cols))
        .withColumn(
            "_reach",
            F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "_session", F.max(when(is_session_start, col("started_at"))).over(window)
        )
    )


def _span_aggregates(sum_cols: Sequence[str]) -> list[Column]:
    bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    return [*bounds, *(F.sum(name).alias(name) for name in sum_cols)]


def _tick(time_col: str, gap: timedelta) -> Column:
    return unix_micros(time_col) - pmod(unix_micros(time_col), _to_micros(gap))


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
