"""Tests for jobs that write data, covering side outputs, reruns, and the state after a failure."""

from unittest.mock import Mock

import pytest

from aerolake.plans import dashboard, quality
from aerolake.schemas import AIRPORT_SCHEMA, MESSAGE_SCHEMA
from aerolake.sinks.parquet_table import ParquetTable, write_table
from aerolake.sources.tables import read_table, create_working_copy
from aerolake.streaming.loader_sql import STREAM_INSERT_IF_ABSENT
from tests.support.compare import assert_same_rows, values
from tests.support.rows import make_df


@pytest.fixture
def original(spark, odd_dir):
    return read_table(spark, odd_dir, "airports")


@pytest.fixture
def table(spark, odd_dir):
    return create_working_copy(spark, odd_dir)


@pytest.fixture
def side_table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "side"), AIRPORT_SCHEMA)


def test_each_validated_row_is_either_accepted_or_quarantined(
    spark, given_dir, tmp_path
):
    input_df = read_table(spark, given_dir, "airport_batches")
    path = quality.validate_and_quarantine(
        input_df, read_table(spark, given_dir, "countries"), str(tmp_path)
    ).location()
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{path}/outcome={name}")
        for name in ("accepted", "quarantined")
    )
    assert not any(values(accepted_df, "problems")) and all(
        values(quarantined_df, "problems")
    )
    assert_same_rows(accepted_df.union(quarantined_df).drop("problems"), input_df)


def test_dashboard_refresh_is_atomic(spark, table, original, tmp_path, monkeypatch):
    airport_dashboard = dashboard.Dashboard(spark, str(tmp_path))
    airport_dashboard.refresh(table)
    table.replace(make_df(spark, [{"airport_id": "a"}], AIRPORT_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(
            dashboard.PANELS, "top_countries", Mock(side_effect=OSError("disk full"))
        )
        airport_dashboard.refresh(table)
    assert_same_rows(
        airport_dashboard.panel("elevation_values"), original.select("elevation_meters")
    )
    airport_dashboard.refresh(table)
    assert values(airport_dashboard.panel("elevation_values")) == [None]
    assert values(airport_dashboard.panel("total_airports")) == [(1, "green")]


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir", "given_dir"])
def test_refreshed_panels_match_individually_computed_panels(
    spark, folder, request, tmp_path
):
    airports_df = read_table(spark, request.getfixturevalue(folder), "airports")
    airport_dashboard = dashboard.Dashboard(spark, f"{tmp_path}/board")
    airport_dashboard.refresh(write_table(airports_df, f"{tmp_path}/airports"))
    for name, build_panel in dashboard.PANELS.items():
        assert_same_rows(airport_dashboard.panel(name), build_panel(airports_df))


def test_preview_distinguishes_missing_table_from_empty_table(side_table, caplog):
    assert dashboard.preview(side_table).isEmpty()
    side_table.reset()
    assert dashboard.preview(side_table).isEmpty()
    assert caplog.messages == ["the table is missing", "the table is empty"]
