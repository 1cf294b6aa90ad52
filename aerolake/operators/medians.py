"""Exact medians computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from aerolake.operators.joins import null_safe_join
from aerolake.operators.ordered import scan_in_order, sum_before


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, median_as: str
) -> DataFrame:
    """Compute the median of the non-null values per key, averaging the middle two for an even count.

    Counts each distinct value first, then locates the median from the cumulative counts.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    cumulative = scan_in_order(
        value_counts, keys, [value_col], _below=sum_before(col("_copies"))
    )
    totals = cumulative.groupBy(*keys).agg(F.sum("_copies").alias("_total"))
    median_rows = null_safe_join(cumulative, totals, keys).filter(
        "2 * _below <= _total AND _total <= 2 * (_below + _copies)"
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias(median_as))
