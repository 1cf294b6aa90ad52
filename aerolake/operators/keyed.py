"""Per-key deduplication and top-k selection. Map-side reduction before the shuffle keeps hot keys cheap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

SortOrder = Sequence[str | Column]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, count_as: str | None = None
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null keys form their own group, and nulls sort first.

    If ``count_as`` is set, add a column of that name with the number of input rows for the key.
    """
    return _select_row_per_key(df, keys, order_by, min_by, count_as)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, count_as: str | None = None
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``. See :func:`first_per_key`."""
    return _select_row_per_key(df, keys, order_by, max_by, count_as)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_as: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1.

    Spark plans this filter as a window group limit before and after the shuffle, so a task sends up to ``k`` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_as, rank).filter(col(rank_as) <= k)


def top_rows(
    df: DataFrame, order_by: SortOrder, k: int, rank_as: str = "rank"
) -> DataFrame:
    """Return the global top ``k`` rows without a full sort, with a 1-based rank as the first column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias(rank_as), "*")


def last_non_null(column: str, order_by: SortOrder) -> Column:
    """Return an aggregate for the last non-null value of ``column``, sorted by ``order_by``."""
    return max_by(column, when(col(column).isNotNull(), struct(*order_by)))


def nulls_last(*columns: str) -> list[Column]:
    """Build an ascending, nulls-last sort order on ``columns`` for :func:`first_per_key`."""
    return [sort_key for name in columns for sort_key in (isnull(name), col(name))]


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable,
    count_as: str | None,
) -> DataFrame:
    count_cols = [count_as] if count_as else []
    selected_row = agg_func(struct("*"), struct(*order_by)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(selected_row, *(count("*").alias(name) for name in count_cols))
        .select("_row.*", *count_cols)
    )
