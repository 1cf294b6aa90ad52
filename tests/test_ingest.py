"""Tests for parsing message payloads into flattened rows. The malformed payloads are synthetic."""

from datetime import UTC, datetime

import pytest

from aerolake.functions.text import normal_code, tidy_code, tidy_name
from aerolake.functions.times import instant_of
from aerolake.plans.ingest import extract_airport_rows, flat_columns, parse_messages
from aerolake.schemas import (
    AIRPORT_SCHEMA,
    DELIVERY_SCHEMA,
    DOCUMENT_SCHEMA,
    MESSAGE_SCHEMA,
    TEXT,
    build_struct,
)
from tests.support.compare import values
from tests.support.rows import document, make_df, message, page

# Pairs of (input document fields, expected values in the flattened row).
DOCUMENTS = [
    ({"geometry": {"coordinates": [2.5, 49]}}, {"longitude": 2.5, "latitude": 49}),
    ({"geometry": {"coordinates": [2.5]}}, {"longitude": 2.5, "latitude": None}),
    ({"geometry": {"coordinates": ["2.5", 49]}}, {"longitude": None, "latitude": 49}),
    ({"runways": [{"z": 1}, {}, None, 7]}, {"runway_count": 4}),
    ({"runways": []}, {"runway_count": 0}),
    ({"runways": "two"}, {"runway_count": -1}),
    ({}, {"runway_count": -1, "longitude": None, "hae": None}),
    ({"elevation": {"value": 100, "unit": 1}}, {"elevation_meters": 100}),
    ({"icaoCode": ""}, {"icao": ""}),
    ({"_id": None}, {"airport_id": None}),
    ({"_id": 12}, {"airport_id": "12"}),
    ({"name": {"en": "Alpha"}, "country": "AA"}, {"name": None, "country": "AA"}),
    (
        {"name": "[old] Alpha", "country": "true"},
        {"name": "[old] Alpha", "country": "true"},
    ),
    (
        {"type": "2", "private": "yes", "ppr": True},
        {"airport_type": None, "is_private": None, "ppr": True},
    ),
    (
        {"Name": "Alpha", "updatedAt": "31/01/2024"},
        {"name": None, "updated_at": "31/01/2024"},
    ),
]

PAYLOADS_WITHOUT_ROWS = [
    (None, "empty"),
    ("", "empty"),
    (" ", "corrupt"),
    (b"\xff\xfe", "corrupt"),
    ("<html></html>", "corrupt"),
    (page(document("a"), document("b"))[:-9], "corrupt"),
    (f"[{page(document('a'))}]", "corrupt"),
    ('{"_id": "a", "icaoCode": "X"}', "no_items"),
    ('{"Items": [{"_id": "a", "icaoCode": "X"}]}', "no_items"),
    ('{"items": {"_id": "a", "icaoCode": "X"}}', "no_items"),
    (page(), "ok"),
    (page(None), "ok"),
    (page({"_id": "a"}), "ok"),
]

VALID_TIMESTAMPS = [
    "2024-02-29T23:59:59Z",
    "2024-01-31T10:00:00.5Z",
    "2024-01-31T10:00:00.012Z",
    "2024-01-01T00:00:00.000001+05:45",
    "1969-12-31T23:59:59.999999-00:30",
    "1500-03-01T12:00:00+18:00",
    "2000-02-29T00:00:00-18:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "31/01/2024",
    "2024-01-31",
    "2024-01-31 10:00:00Z",
    "2024-01-31T10:00:00",
    "2024-01-31T10:00:00Z\n",
    "2024-01-31T10:00:00.Z",
    "2024-01-31T10:00:00.1234567Z",
    "2024-01-31T10:00:00+0100",
    "2024-01-31T10:00:00+01:60",
    "2024-01-31T10:00:00+25:00",
    "2024-02-30T10:00:00Z",
    "1900-02-29T10:00:00Z",
    "2024-13-01T10:00:00Z",
    "2024-01-00T10:00:00Z",
    "2024-01-31T24:00:00Z",
    "2024-01-31T10:60:00Z",
    "2024-01-31T10:00:60Z",
]


def apply_to_texts(spark, column_func, texts):
    df = make_df(spark, ({"text": text} for text in texts), build_struct(text=TEXT))
    return df.select(column_func("text")).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_field_does_not_affect_other_fields(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    messages = [
        message(n, page(document("a") | fields))
        for n, (fields, _) in enumerate(DOCUMENTS)
    ]
    rows = (
        extract_airport_rows(make_df(spark, messages, MESSAGE_SCHEMA))
        .orderBy("msg_offset")
        .collect()
    )
    for row, (_, expected) in zip(rows, DOCUMENTS, strict=True):
        assert {name: row[name] for name in expected} == expected


def test_invalid_payloads_get_parse_status_and_produce_no_rows(spark):
    payloads, statuses = zip(*PAYLOADS_WITHOUT_ROWS)
    messages_df = make_df(
        spark,
        [message(n, payload) for n, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    assert values(parse_messages(messages_df), "msg_offset", "status") == list(
        enumerate(statuses)
    )
    assert extract_airport_rows(messages_df).isEmpty()


@pytest.mark.parametrize(
    "fields", [(), ("name",), ("runways", "geometry"), DOCUMENT_SCHEMA.names], ids=len
)
def test_duplicate_json_keys_do_not_drop_page_items(spark, fields):
    edge_cases = [
        '"name":"[x]"',
        '"type":"3"',
        '"geometry":{"coordinates":["1",2]}',
        '"runways":[{"a":1,"a":2}]',
    ]
    payloads = (
        f'{{"items":[{{{member}}},{{"extra":{{"k":1,"k":2}}}}]}}'
        for member in edge_cases
    )
    pages_df = parse_messages(
        make_df(
            spark, [message(n, text) for n, text in enumerate(payloads)], MESSAGE_SCHEMA
        ),
        fields,
    )
    assert values(pages_df.selectExpr("status", "size(items) AS item_count")) == [
        ("ok", 2)
    ] * len(edge_cases)


def test_flattened_rows_match_airport_schema(spark):
    df = extract_airport_rows(make_df(spark, [], MESSAGE_SCHEMA), carry=()).drop(
        "item_pos"
    )
    assert df.schema.simpleString() == AIRPORT_SCHEMA.simpleString()


def test_missing_runway_count_can_default_to_null(spark):
    deliveries_df = make_df(
        spark, [{"doc": {}}, {"doc": {"runways": [None]}}], DELIVERY_SCHEMA
    )
    assert values(
        deliveries_df.select(*flat_columns(["runway_count"], without_runways=None))
    ) == [1, None]


def test_parses_only_valid_timestamps_in_strict_format(spark, configure):
    configure("spark.sql.session.timeZone", "America/St_Johns")
    expected = [
        datetime.fromisoformat(text).astimezone(UTC) for text in VALID_TIMESTAMPS
    ]
    assert apply_to_texts(spark, instant_of, VALID_TIMESTAMPS) == expected
    assert apply_to_texts(spark, instant_of, INVALID_TIMESTAMPS) == [None] * len(
        INVALID_TIMESTAMPS
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (tidy_name, [None, None, "ab c", "ab c", "Cédre ß", "a\x1fb", "A B"]),
        (tidy_code, [None, None, "AB  C", "AB\tC", "CE\u0301DRE ß", "A\x1fB", "A B"]),
        (
            normal_code,
            [
                None,
                None,
                "AB  C",
                "\u00a0AB\tC\u2003\n",
                "CE\u0301DRE ß",
                "A\x1fB",
                "A B",
            ],
        ),
    ],
)
def test_text_normalization(spark, function, expected):
    texts = [
        None,
        "  ",
        " ab  c ",
        "\u00a0ab\tc\u2003\n",
        "Ce\u0301dre ß",
        "a\x1fb",
        "A B",
    ]
    assert apply_to_texts(spark, function, texts) == expected
