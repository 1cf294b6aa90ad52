"""Tests that file and database sinks behave consistently and that failed or retried writes are safe."""

import math

import pytest
from pyspark.sql import functions as F

from aerolake.operators.frames import union_all
from aerolake.schemas import DOUBLE, FLAG, FLOAT, INT, LONG, TEXT, build_struct
from aerolake.sinks.bucketed_table import BucketedTable
from aerolake.sinks.parquet_table import ParquetTable
from tests.support.compare import values
from tests.support.rows import add_parquet_file, make_df

SCHEMA = build_struct(name=TEXT, height=FLOAT, longitude=DOUBLE, runways=INT, ppr=FLAG)
COUNTS_SCHEMA = build_struct(name=TEXT, total=LONG)


def make_df_from_names(spark, *names):
    return make_df(spark, [{"name": name} for name in names], SCHEMA)


def inject_task_failure(df):
    """Extend the DataFrame so that its last task fails, possibly after the other tasks have finished."""
    tasks_df = df.sparkSession.range(4, numPartitions=4)
    return union_all(
        [
            df,
            tasks_df.selectExpr(
                "if(id = 3, raise_error('lost task'), 'other') AS name"
            ),
        ]
    )


def test_small_appends_to_a_bucket_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("aerolake.sinks.bucketed_table._MAX_PARTS_PER_BUCKET", 2)
    table = BucketedTable(spark, str(tmp_path), SCHEMA, "name")
    for name in "abcd":
        table.append(make_df_from_names(spark, name))
    assert (values(table.read(), "name"), len(table.locations())) == (list("abcd"), 2)
    with pytest.raises(ValueError, match="laid out by name"):
        BucketedTable(spark, str(tmp_path), SCHEMA, "runways").read()


def test_replace_retains_superseded_versions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    for name in "abc":
        table.replace(make_df_from_names(spark, name))
    assert [
        values(spark.read.parquet(path), "name") for path in table.superseded()
    ] == [["b"], ["a"]]


def test_externally_written_files_are_not_overwritten(spark, tmp_path):
    add_parquet_file(tmp_path, [{"name": "theirs"}], SCHEMA)
    table = ParquetTable(spark, str(tmp_path), SCHEMA)
    table.append(make_df_from_names(spark, "ours"))
    with pytest.raises(ValueError, match="not a versioned table"):
        table.reset()
    assert values(table.read(), "name") == ["ours", "theirs"]


def sum_totals_by_name(counts):
    return counts.groupBy("name").agg(F.sum("total").alias("total"))
