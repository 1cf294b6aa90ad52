"""Utilities for reshaping and caching DataFrames."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer
from pyspark.sql.types import StructType

# SQL expression for a row's zero-based index within its partition: the low 33 bits of the generated ID.
ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"

_RANGE_CHUNK = 10_000


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_other_prefix(df: DataFrame) -> DataFrame:
    """Prefix every column name with ``other_``, for the right side of a pairwise join."""
    return df.toDF(*(f"other_{name}" for name in df.columns))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, no matter how many downstream filters reference it.

    Predicate pushdown inlines a projected expression into each filter, but does not inline generator output.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 1 in ``index_col``.

    Large ranges are split into chunks and rebalanced first, so no single task has to generate all the copies.
    """
    chunk_start = F.expr(f"explode(sequence(1L, bigint({count_col}), {_RANGE_CHUNK}L))")
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {_RANGE_CHUNK - 1}, {count_col})))"
    )
    chunks_df = (
        df.filter(col(count_col) > 0)
        .withColumn("_first", chunk_start)
        .hint("rebalance")
    )
    return chunks_df.withColumn(index_col, copy_index).drop("_first")


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
