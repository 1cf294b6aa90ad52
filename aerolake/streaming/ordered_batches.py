"""Size-bounded batching for order-sensitive streaming jobs.

Source-side rate limits select files by age or read a slice of every partition, and neither preserves row order.
Instead, the source delivers all available data, which is then range-partitioned by the sort key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, StringType

from aerolake.operators.ordered import scan_in_order, sum_before
from aerolake.session import stage_counting
from aerolake.sinks.folders import FolderSeries
from aerolake.sinks.journal import Journal
from aerolake.sources.tables import default_batch_bytes

_BYTES_PER_FIELD = 8


def foreach_ordered_batch(
    stream_df: DataFrame,
    order: Sequence[str],
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    batch_bytes: int | None = None,
) -> DataStreamWriter:
    """Call ``process_batch(df, batch_id)`` on consecutive ranges of ``order``, each about ``batch_bytes`` in size.

    Rows with equal sort keys share a batch, and batch IDs increase from 0. Progress is saved in ``checkpoint_dir``
    after every batch. A failed batch is retried with the same rows and ID, even if the batch size has changed.
    A multi-batch backlog is first staged there, partitioned by range, so that each batch reads only its own rows.
    """
    spark = stream_df.sparkSession
    journal = Journal(spark, f"{checkpoint_dir}/progress")
    backlogs = FolderSeries(spark, f"{checkpoint_dir}/backlogs")
    target_bytes = batch_bytes or default_batch_bytes(spark)

    def plan_batches(trigger_df: DataFrame, trigger_id: int) -> dict:
        if (
            trigger_df.agg(zeroifnull(F.sum(_estimate_row_bytes(trigger_df)))).first()[
                0
            ]
            <= target_bytes
        ):
            return {"ranges": 1, "backlog": None}
        ranged_df, num_ranges = _assign_ranges(trigger_df, order, target_bytes)
        backlog = backlogs.attempt("trigger", trigger_id)
        backlog.write_parquet(ranged_df, ["range_no"])
        return {"ranges": num_ranges, "backlog": backlog.name}

    def on_trigger(trigger_df: DataFrame, trigger_id: int) -> None:
        state = journal.read()
        if state.get("trigger") != trigger_id:
            state = {
                "trigger": trigger_id,
                "next_batch": state.get("next_batch", 0),
                "done": 0,
                **plan_batches(trigger_df, trigger_id),
            }
            journal.write(state)
        for range_no in range(state["done"], state["ranges"]):
            path = f"{backlogs.root.path}/{state['backlog']}/range_no={range_no}"
            process_batch(
                (
                    spark.read.schema(trigger_df.schema).parquet(path)
                    if state["backlog"]
                    else trigger_df
                ),
                state["next_batch"],
            )
            state |= {"next_batch": state["next_batch"] + 1, "done": range_no + 1}
            journal.write(state)

    return stream_df.writeStream.foreachBatch(on_trigger)


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_width_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    )
    fixed_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    return sum(
        (zeroifnull(octet_length(name)) for name in variable_width_cols), fixed_bytes
    )


def _assign_ranges(
    df: DataFrame, order: Sequence[str], target_bytes: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``range_no``, and the range count. Sorts only keys and sizes, not full rows."""
    sizes_df = df.groupBy(*order).agg(F.sum(_estimate_row_bytes(df)).alias("_bytes"))
    cumulative_df = scan_in_order(
        sizes_df, [], order, _before=sum_before(col("_bytes"))
    )
    sort_key = struct(*order)
    bounds_df, num_ranges = stage_counting(
        cumulative_df.groupBy(floor(col("_before") / target_bytes)).agg(
            F.min(sort_key).alias("first")
        )
    )
    with_bounds_df = df.withColumn(
        "_firsts", bounds_df.agg(collect_list("first")).scalar()
    )
    range_no = (
        size(F.filter("_firsts", lambda lower_bound: lower_bound <= sort_key)) - 1
    )
    return with_bounds_df.select(*df.columns, range_no.alias("range_no")), num_ranges
