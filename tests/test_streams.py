"""Tests that streaming results are consistent across micro-batch boundaries, restarts and retries."""

import json
import re
from collections import Counter
from operator import itemgetter
from random import Random

import pytest
from aerolake.schemas import AIRPORT_SCHEMA, MESSAGE_SCHEMA
from aerolake.sources.tables import TABLE_SCHEMAS, stream_table
from aerolake.streaming import archive_sql, routing_sql
from aerolake.streaming.archive import TopicArchive
from aerolake.streaming.live_counts import SlidingCountryCounts, ThresholdAlerts
from aerolake.streaming.routing import DocumentRouter
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.rows import add_parquet_file, at, document, message, page

PARTS = 3
TOPIC = "airport_messages"
# Sort keys for order-sensitive tables. Other tables are delivered in random order, so many of their rows arrive late.
ARRIVAL_ORDERS = {
    "airport_batches": ("epoch_id", "row_id"),
    "airport_documents": ("received_at", "delivery_id"),
}


@pytest.fixture
def deliver(spark, odd_rows, tmp_path):
    """Return a function that appends one part of an edge-case table to its source directory and returns the stream."""

    def append_part(table, part):
        rows = Random(0).sample(odd_rows[table], len(odd_rows[table]))
        if table in ARRIVAL_ORDERS:
            rows.sort(key=itemgetter(*ARRIVAL_ORDERS[table]))
        start, end = (len(rows) * n // PARTS for n in (part, part + 1))
        add_parquet_file(
            tmp_path / f"{table}.parquet", rows[start:end], TABLE_SCHEMAS[table]
        )
        return stream_table(spark, str(tmp_path), table)

    return append_part


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that appends messages to the topic and returns its stream."""

    def append_messages(*messages):
        add_parquet_file(tmp_path / f"{TOPIC}.parquet", messages, MESSAGE_SCHEMA)
        return stream_table(spark, str(tmp_path), TOPIC)

    return append_messages


def test_archive_stores_each_message_once_partitioned_by_date(
    spark, odd_dir, tmp_path, deliver
):
    archive = TopicArchive(spark, str(tmp_path / "job"))
    for part in range(PARTS):
        archive.drain(deliver(TOPIC, part))
    assert_same_rows(
        archive.result().drop("msg_date"), run_sql(f"FROM {TOPIC}", odd_dir)
    )
    assert_same_rows(
        archive.inventory(), run_sql(archive_sql.STREAM_ARCHIVE_TOPIC, odd_dir)
    )
    partition_dirs = sorted(
        path.name for path in (tmp_path / "job" / "messages").glob("msg_date=*")
    )
    assert partition_dirs == ["msg_date=2025-03-28", "msg_date=2025-03-30"]


def make_revision_message(offset, airport_id, day):
    return message(
        offset,
        page(
            document(
                airport_id, name=str(offset), updatedAt=f"2025-01-0{day}T00:00:00Z"
            )
        ),
    )


def test_each_document_is_routed_once_with_payload_intact(
    spark, odd_dir, odd_rows, tmp_path, deliver
):
    job = DocumentRouter(spark, str(tmp_path / "job"))
    for part in range(PARTS):
        job.drain(deliver(TOPIC, part))
    assert_same_rows(
        job.result().drop("document"), run_sql(routing_sql.DOCUMENT_ROUTES, odd_dir)
    )
    payloads = {
        (row["msg_partition"], row["msg_offset"]): row["msg_value"]
        for row in odd_rows[TOPIC]
    }
    rows = job.result().collect()
    for row in filter(lambda row: row.item_pos >= 0, rows):
        assert (
            json.loads(row.document)
            == json.loads(payloads[row[:2]])["items"][row.item_pos]
        )
    rejected = values(
        spark.read.parquet(f"{tmp_path}/job/topics/topic=airports.rejected"), "value"
    )
    assert Counter(rejected) == Counter(
        payloads[row[:2]] for row in rows if row.document is None
    )
    assert (tmp_path / "job" / "topics" / "topic=airports.heliport").is_dir()


def test_country_alerts_once_when_late_data_shifts_threshold_crossing_time(
    spark, tmp_path, send
):
    def make_message(second, *airport_ids):
        return message(
            second,
            page(*(document(airport_id, country=None) for airport_id in airport_ids)),
        )

    job = ThresholdAlerts(spark, str(tmp_path / "job"), threshold=3)
    assert values(
        job.drain(send(make_message(10, "a", "b"), make_message(20, "a")))
    ) == [(None, 2, "green", None)]
    job.drain(send(make_message(30, "c")))
    job.drain(send(make_message(5, "d")))
    assert job.alerts().toArrow().to_pylist() == [
        {"country": None, "red_since": at(30), "batch_id": 1}
    ]
    expected_status = {
        "country": None,
        "total_airports": 4,
        "band": "red",
        "red_since": at(10),
    }
    assert job.result().toArrow().to_pylist() == [expected_status]


@pytest.mark.parametrize(
    ("job_type", "windows_per_message"), [(SlidingCountryCounts, 6)]
)
def test_watermark_closes_expired_windows(
    spark, tmp_path, send, job_type, windows_per_message
):
    job = job_type(spark, str(tmp_path / "job"), lateness="2 days")
    payload = page(document("a"))
    day = 86_400
    job.drain(send(message(0, payload, msg_time=at(10 * day))))
    job.drain(
        send(
            message(1, payload, msg_time=at(9 * day)),
            message(2, payload, msg_time=at(0)),
        )
    )
    assert job.result().count() == 2 * windows_per_message
