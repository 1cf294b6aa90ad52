"""Tests for the physical plan properties that keep the main jobs efficient on large tables."""

import re

import pytest

from aerolake.catalog import discover_jobs
from tests.support.compare import get_physical_plan


@pytest.fixture
def plan(spark, given_dir, configure):
    """Return a function that gets a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "10000")
    return lambda job_name: get_physical_plan(
        discover_jobs()[job_name](spark, given_dir)
    )


@pytest.mark.parametrize(
    "name", ["parse_envelopes", "explode_items", "flatten_airports", "require_icao"]
)
def test_messages_are_parsed_once_without_python_udfs_or_shuffles(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json(") == 1
    assert not re.search("Exchange|Python", plan_text)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("total_airports", "airport_id:string"),
        ("top_countries", "airport_id:string,country:string"),
        ("ownership_breakdown", "is_private:boolean"),
        ("category_breakdown", "airport_type:int"),
        ("elevation_histogram", "elevation_meters:float"),
        ("flatten_airports", "msg_offset:bigint,msg_partition:int,msg_value:binary"),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan(name)


def test_unused_nested_fields_are_pruned(plan):
    assert "runways:array<struct<meters:int>>" in plan("traffic_runway_mix")


def test_top_n_limits_are_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("top_countries")
    assert re.search(
        r"WindowGroupLimit .* 3, Partial", plan("highest_airports_per_country")
    )


@pytest.mark.parametrize(
    "name", ["map_points_elevation", "category_breakdown_by_rules"]
)
def test_plan_has_no_broadcast_or_cartesian_join(plan, name):
    assert not re.search("Broadcast|Cartesian", plan(name))
