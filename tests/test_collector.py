"""Tests for fetching and publishing pages. API responses are stubbed, so no test opens a connection."""

import json
import math
import urllib.error
import urllib.request
from datetime import timedelta
from io import BytesIO
from random import Random
from unittest.mock import Mock
from urllib.response import addinfourl

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import expr, lit
from aerolake.schemas import (
    BYTES,
    LONG,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    TEXT,
    build_struct,
)
from aerolake.sinks.parquet_table import ParquetTable
from aerolake.sources.tables import read_table
from aerolake.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from aerolake.sources.web_api import ApiResponse, ApiClient, HttpTransport, poll_feeds
from tests.support.compare import assert_same_rows, values
from tests.support.rows import FEED_URL, at, document, make_df, message, page

RECORD_SCHEMA = build_struct(key=TEXT, value=BYTES, request_id=LONG)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"), "airports")


@pytest.fixture
def rejects(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "rejects"), RESPONSE_SCHEMA)


@pytest.fixture
def feeds(spark):
    return make_df(
        spark,
        [{"poll_id": 1, "feed_url": FEED_URL}],
        build_struct(poll_id=LONG, feed_url=TEXT),
    )


def get_max_row_group_bytes(df):
    files = (
        file for path in df.inputFiles() for file in ds.dataset(path).get_fragments()
    )
    return max(group.total_byte_size for file in files for group in file.row_groups)


def get_valid_page(row):
    try:
        body = json.loads(row["body"] or "")
    except ValueError:
        return None
    is_page = isinstance(body, dict) and isinstance(body.get("items"), list)
    return body if is_page and row["status_code"] == 200 else None


def test_rejects_message_above_size_limit(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), "airports", max_message_bytes=4)
    topic.publish(make_df(spark, [{"value": b"1234"}], RECORD_SCHEMA))
    with pytest.raises(Exception, match="5 bytes exceeds 4"):
        topic.publish(
            make_df(spark, [{"value": b"1"}, {"value": b"12345"}], RECORD_SCHEMA)
        )
    assert values(topic.read(), "msg_value") == [b"1234"]


def test_later_messages_get_higher_offsets(spark, topic):
    for value in (b"early", b"late"):
        topic.publish(make_df(spark, [{"value": value}] * 20, RECORD_SCHEMA))
    records = values(topic.read(), "msg_offset", "msg_partition", "msg_value")
    assert len({record[:2] for record in records}) == 40
    assert [value for *_, value in records] == [b"early"] * 20 + [b"late"] * 20


def test_large_messages_are_stored_in_small_row_groups(spark, topic):
    records = [
        {"request_id": request_id, "value": Random(request_id).randbytes(500_000)}
        for request_id in range(60)
    ]
    topic.publish(make_df(spark, records, RECORD_SCHEMA).coalesce(1))
    assert values(topic.read(), "request_id", "msg_value") == [
        tuple(row.values()) for row in records
    ]
    assert get_max_row_group_bytes(topic.read()) < 16 * 2**20


def test_kafka_headers_round_trip_request_id_and_timestamp(spark):
    input_df = make_df(
        spark, [{"key": "AA", "value": b"{}", "request_id": 2**40}], RECORD_SCHEMA
    )
    records_df = to_kafka_records(
        input_df.withColumns({"topic": lit("airports"), "timestamp": lit(at(0))})
    )
    broker_cols = {
        "offset": lit(7),
        "partition": lit(0),
        "timestamp": lit(at(7)),
        "key": expr("binary(key)"),
    }
    kafka_df = records_df.withColumns(broker_cols)
    actual_df = from_kafka_records(
        kafka_df.union(kafka_df.withColumn("headers", lit(None)))
    )
    base_row = message(7, "{}", msg_key="AA")
    assert_same_rows(
        actual_df,
        make_df(
            spark,
            [base_row, base_row | {"request_id": 2**40, "msg_time": at(0)}],
            MESSAGE_SCHEMA,
        ),
    )


def test_kafka_topic_reads_from_earliest_offsets(spark):
    topic = open_topic(
        spark,
        "kafka://a.example:9092,b.example:9092",
        options={"kafka.security.protocol": "SSL"},
    )
    expected = {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "airports",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected.items() <= topic.read_options(500).items()


def test_rate_limit_applies_across_all_workers(feeds):
    ok_response = ApiResponse(200, page(totalPages=21))
    responses_df = poll_feeds(
        feeds, ApiClient(lambda url: ok_response, workers=4, requests_per_second=20)
    )
    fetch_times = values(responses_df.filter("page_no > 1"), "fetched_at")
    assert len(fetch_times) == 20
    assert fetch_times[-1] - fetch_times[0] >= timedelta(seconds=0.75)


def test_client_respects_retry_after(feeds):
    responses = [
        ApiResponse(429, None, retry_after_seconds=0.5),
        ApiResponse(200, page()),
    ]
    client = ApiClient(
        lambda url: responses.pop(0),
        workers=1,
        requests_per_second=1000,
        first_backoff_seconds=0,
    )
    throttled_at, retried_at = values(poll_feeds(feeds, client), "fetched_at")
    assert retried_at - throttled_at >= timedelta(seconds=0.5)


def test_worker_yields_large_responses_in_small_batches():
    body = page(document("a", name="x" * 500_000))
    client = ApiClient(lambda url: ApiResponse(200, body), requests_per_second=1e6)
    requests = pa.RecordBatch.from_pylist(
        [{"poll_id": 1, "feed_url": FEED_URL, "page_no": n} for n in range(1, 42)]
    )
    batches = list(client.fetch_in_task(iter([requests])))
    fetched = pa.Table.from_batches(batches).select(["page_no", "body"]).to_pydict()
    assert fetched == {"page_no": list(range(1, 42)), "body": [body] * 41}
    assert max(batch.nbytes for batch in batches) < 3 * 2**20


def test_large_responses_after_small_ones_are_stored_in_small_row_groups(feeds):
    def fake_transport(url):
        page_no = int(url.rpartition("=")[2])
        name = Random(page_no).randbytes(250_000 if page_no > 120 else 5).hex()
        return ApiResponse(
            200, json.dumps({"totalPages": 180, "items": [{"name": name}]})
        )

    df = poll_feeds(
        feeds, ApiClient(fake_transport, workers=1, requests_per_second=1e6)
    )
    assert values(df, "page_no", "body") == [
        (n, fake_transport(f"{FEED_URL}&page={n}").body) for n in range(1, 181)
    ]
    assert get_max_row_group_bytes(df) < 16 * 2**20


@pytest.mark.parametrize(
    ("outcome", "answer"),
    [
        (addinfourl(BytesIO("é".encode()), {}, FEED_URL, 200), ApiResponse(200, "é")),
        (
            urllib.error.HTTPError(
                FEED_URL, 429, "", {"Retry-After": "7"}, BytesIO(b"wait")
            ),
            ApiResponse(429, "wait", 7),
        ),
        (TimeoutError(), ApiResponse(None, None)),
    ],
)
def test_transport_maps_success_and_errors_to_api_response(
    monkeypatch, outcome, answer
):
    monkeypatch.setattr(urllib.request, "urlopen", Mock(side_effect=[outcome]))
    assert HttpTransport()(FEED_URL) == answer


def test_transport_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not a web address"):
        HttpTransport()("file:///listing.json")
