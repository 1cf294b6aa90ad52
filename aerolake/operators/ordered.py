"""Per-key prefix scans (lag and running aggregates) that distribute hot keys across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from aerolake.operators.frames import ROW_INDEX_IN_PARTITION
from aerolake.operators.joins import null_safe_join
from aerolake.operators.skew import find_hot_keys
from aerolake.session import materialize, materialize_and_count

HOT_KEY_THRESHOLD = 10_000


@dataclass(frozen=True)
class ScanAggregate:
    """An aggregate over preceding rows, with functions to merge partial results across slices (range partitions)."""

    value: Column
    over_earlier: Callable[[Column, WindowSpec], Column]
    summarise_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_value(value: Column) -> ScanAggregate:
    """Build a scan for the previous row's value, or null for a key's first row. Wrap nullable values in a struct."""
    return ScanAggregate(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def max_before(value: Column) -> ScanAggregate:
    """Build a running maximum over the preceding rows, which is null if they have no non-null value."""
    return ScanAggregate(
        value,
        lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        lambda column, _: F.max(column),
        greatest,
    )


def sum_before(value: Column) -> ScanAggregate:
    """Build a running sum over the preceding rows, which is 0 for a key's first row."""
    return ScanAggregate(
        value,
        lambda column, window: zeroifnull(
            F.sum(column).over(_preceding_rows_frame(window))
        ),
        lambda column, _: F.sum(column),
        lambda local_sum, prefix_sum: local_sum + zeroifnull(prefix_sum),
    )


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
    **aggregates: ScanAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed per key and sorted by ``order_by``, which must have no ties.

    Regular keys use a single window. Keys with more than ``hot_key_threshold`` rows are range-partitioned; each
    partition is scanned independently and then combined with the aggregate of the preceding partitions. If ``keys``
    is empty, the scan is global.
    """
    rows, row_count = materialize_and_count(rows)
    if row_count <= hot_key_threshold:
        return _scan_with_window(rows, keys, order_by, aggregates)
    if not keys:
        return _scan_by_slices(rows, keys, order_by, aggregates)
    hashed = rows.withColumn("_key", xxhash64(*keys))
    hot_keys = find_hot_keys(
        hashed.groupBy("_key").count(), col("count"), hot_key_threshold
    )
    if hot_keys is None:
        return _scan_with_window(rows, keys, order_by, aggregates)
    regular, skewed = (
        hashed.join(hot_keys, "_key", how).drop("_key")
        for how in ("left_anti", "left_semi")
    )
    return _scan_with_window(regular, keys, order_by, aggregates).unionByName(
        _scan_by_slices(skewed, keys, order_by, aggregates)
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[str | Column], number_as: str
) -> tuple[DataFrame, int]:
    """Return the rows numbered from 1 by ``order_by``, and the row count, without a window over the whole table.

    Rows are numbered within each sorted partition, then offset by the row count of the preceding partitions.
    """
    indexed = rows.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() AS _range", f"{ROW_INDEX_IN_PARTITION} AS _place"
    )
    indexed, row_count = materialize_and_count(indexed)
    # There is one count per shuffle partition, which bounds the size of both this window and the broadcast.
    offset = zeroifnull(
        F.sum("count").over(_preceding_rows_frame(Window.orderBy("_range")))
    )
    partition_offsets = (
        indexed.groupBy("_range").count().select("_range", offset.alias("_start"))
    )
    numbered = indexed.join(broadcast(partition_offsets), "_range").withColumn(
        number_as, expr("_start + _place + 1")
    )
    return numbered.select(*rows.columns, number_as), row_count


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _scan_with_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, ScanAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: agg.over_earlier(agg.value, window) for name, agg in aggregates.items()}
    )


def _scan_by_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, ScanAggregate],
) -> DataFrame:
    # Range partition boundaries are non-deterministic, so checkpoint the slices before reading them twice.
    sliced = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]
    partial_aggs = sliced.groupBy(*slice_keys).agg(
        *(
            agg.summarise_slice(agg.value, struct(*order_by)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    prefix_aggs = partial_aggs.select(
        *slice_keys,
        *(
            agg.over_earlier(col(name), slice_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
        (row_number().over(slice_window) > 1).alias("_continued"),
    )
    # Only a slice's first key can continue from an earlier slice, so at most one row per slice is broadcast.
    prefix_lookup = broadcast(prefix_aggs.filter("_continued"))
    return null_safe_join(
        _scan_with_window(sliced, slice_keys, order_by, aggregates),
        prefix_lookup,
        slice_keys,
        "left",
    ).select(
        *rows.columns,
        *(
            agg.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )
