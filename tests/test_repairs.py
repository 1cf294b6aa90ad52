"""Tests that repairs only change provably incorrect values. The truncated pages are synthetic."""

import json

from aerolake.plans.repairs import (
    apply_repairs,
    recover_truncated_pages,
    with_true_elevation,
    fix_swapped_coordinates,
)
from aerolake.schemas import AIRPORT_SCHEMA, MESSAGE_SCHEMA
from aerolake.sinks.parquet_table import write_table
from aerolake.sources.tables import read_table
from tests.support.compare import assert_same_rows, values
from tests.support.rows import document, make_df, message

HEIGHTS = {"geoid_height": 10, "hae": 315}
# Pairs of (stored row, expected corrections).
FAULTS = [
    ({"elevation_meters": 305.5, **HEIGHTS}, {}),
    ({"elevation_meters": 700, **HEIGHTS}, {}),
    ({"elevation_meters": 1000, **HEIGHTS}, {"elevation_meters": 305}),
    ({"elevation_meters": -9999, **HEIGHTS}, {"elevation_meters": 305}),
    ({"elevation_meters": None, "geoid_height": 10, "hae": -9989}, {}),
    ({"country": "BB", "longitude": 35, "latitude": 5}, {}),
    (
        {"country": " bb", "longitude": 5, "latitude": 35},
        {"longitude": 35, "latitude": 5},
    ),
    (
        {"country": "CC", "longitude": 10, "latitude": 179.95},
        {"longitude": 179.95, "latitude": 10},
    ),
    ({"country": "AA", "longitude": 10.5, "latitude": 11}, {}),
    ({"country": "AA", "longitude": 5, "latitude": 35}, {}),
    ({"country": None, "longitude": 5, "latitude": None}, {}),
]


def test_repairs_are_persisted_and_idempotent(spark, odd_dir, tmp_path):
    table = write_table(
        make_df(spark, [row for row, _ in FAULTS], AIRPORT_SCHEMA),
        f"{tmp_path}/airports",
    )
    countries = read_table(spark, odd_dir, "countries")
    for expected_repairs in (2, 0):
        for repair in (
            with_true_elevation,
            lambda df: fix_swapped_coordinates(df, countries),
        ):
            assert (
                apply_repairs(
                    table, repair(table.snapshot()), f"{tmp_path}/log"
                ).count()
                == expected_repairs
            )
    assert_same_rows(
        table.read(),
        make_df(
            spark, [row | correction for row, correction in FAULTS], AIRPORT_SCHEMA
        ),
    )


def test_recovers_only_complete_documents_from_page_truncated_at_any_byte(spark):
    documents = [
        document("a", name='"},{"_id":"é]}'),
        None,
        document("空", runways=[{}, {"meters": 5}]),
        document("c"),
    ]
    payload, end_offsets = b' {"page": 1, "items": [', []
    for item in documents:
        payload += (b" ,\n" if end_offsets else b"") + json.dumps(
            item, ensure_ascii=False
        ).encode()
        end_offsets.append(len(payload))
    payload += b"]}"
    truncated_messages = [message(size, payload[:size]) for size in range(len(payload))]
    ignored_messages = [
        message(-1, body)
        for body in (payload, None, b"[" + payload, b"<html>", payload[:-9] + b"\xff ")
    ]

    expected = [
        (size, item_pos, item["_id"])
        for size in range(len(payload))
        for item_pos, (item, end_offset) in enumerate(zip(documents, end_offsets))
        if item and end_offset <= size
    ]
    recovered_df = recover_truncated_pages(
        make_df(spark, truncated_messages + ignored_messages, MESSAGE_SCHEMA)
    )
    assert values(recovered_df, "msg_offset", "item_pos", "airport_id") == expected
