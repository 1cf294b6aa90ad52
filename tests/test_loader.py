"""Tests that the loader writes each airport exactly once, regardless of batching, failures and restarts."""

import logging
import os
from itertools import batched
from operator import itemgetter
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from aerolake.schemas import AIRPORT_SCHEMA, BATCH_ROW_SCHEMA, MESSAGE_SCHEMA
from aerolake.sinks.parquet_table import ParquetTable
from aerolake.sources.tables import create_working_copy
from aerolake.sources.topics import FolderTopic
from aerolake.streaming.details import DetailLoader
from aerolake.streaming.details_sql import STREAM_LOAD_DETAILS
from aerolake.streaming.loader import Loader
from aerolake.streaming.loader_sql import STREAM_INSERT_IF_ABSENT
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.rows import add_parquet_file, document, message, page


@pytest.fixture
def target(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "airports"), AIRPORT_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"), "airports")


@pytest.fixture
def send(tmp_path):
    """Return a function that publishes the given airports in one message, using its offset as their name."""

    def publish(offset, *airport_ids, **columns):
        payload = page(
            *(document(airport_id, name=str(offset)) for airport_id in airport_ids)
        )
        add_parquet_file(
            tmp_path / "topic", [message(offset, payload, **columns)], MESSAGE_SCHEMA
        )

    return publish


@pytest.fixture
def loader(target, tmp_path):
    return Loader(target, str(tmp_path / "progress"))


def test_query_with_trigger_interval_runs_until_stopped(loader, topic, send):
    send(0, "a")
    query = loader.start(topic.stream(), "100 milliseconds")
    try:
        query.processAllAvailable()
        send(1, "a", "b")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(loader.target.read(), "airport_id", "name") == [
        ("a", "0"),
        ("b", "1"),
    ]


@pytest.fixture
def payload_bytes(odd_rows, tmp_path):
    """Publish the edge-case messages and return their total payload size. Later messages get older file mtimes."""
    messages = sorted(
        odd_rows["airport_messages"], key=itemgetter("msg_partition", "msg_offset")
    )
    for chunk in batched(messages, len(messages) // 4):
        add_parquet_file(tmp_path / "topic", chunk, MESSAGE_SCHEMA)
    for age, file in enumerate(sorted((tmp_path / "topic").iterdir())):
        os.utime(file, (1e9 - age, 1e9 - age))
    return sum(len(row["msg_value"] or b"") for row in messages)


@pytest.mark.parametrize(("share", "batches"), [(2, 1), (0.6, 2), (0.3, 4)])
def test_output_is_independent_of_batch_size_and_file_mtimes(
    spark, odd_dir, tmp_path, topic, payload_bytes, share, batches
):
    loader = Loader(
        create_working_copy(spark, odd_dir),
        str(tmp_path / "progress"),
        batch_bytes=int(share * payload_bytes),
    )
    assert len(loader.drain(topic.stream())) == batches
    assert_same_rows(loader.target.read(), run_sql(STREAM_INSERT_IF_ABSENT, odd_dir))


def test_restart_mid_backlog_resumes_from_failed_batch(
    spark, odd_dir, tmp_path, topic, payload_bytes
):
    target = create_working_copy(spark, odd_dir)
    checkpoint_dir = str(tmp_path / "progress")
    loader = Loader(target, checkpoint_dir, batch_bytes=int(0.3 * payload_bytes))
    with pytest.raises(StreamingQueryException, match="power cut"):
        loader.start(
            topic.stream(), None, Mock(side_effect=[None, OSError("power cut")])
        ).awaitTermination()
    batch_callback = Mock()
    Loader(target, checkpoint_dir, batch_bytes=1).start(
        topic.stream(), None, batch_callback
    ).awaitTermination()
    assert [call.args[0] for call in batch_callback.call_args_list] == [1, 2, 3]
    assert_same_rows(target.read(), run_sql(STREAM_INSERT_IF_ABSENT, odd_dir))


@pytest.mark.parametrize("failing", ["frequencies", "airports"])
def test_details_stay_consistent_with_airports_after_partial_write_failure(
    spark, tmp_path, topic, failing
):
    first = document(
        "a",
        runways=[{"designator": 9, "meters": "long"}, None, {}],
        frequencies=[{"mhz": 118}] * 2,
    )
    later = document(
        "a", runways=[{"meters": 5}] * 4, frequencies=[{"name": "Tower"}] * 3
    )
    others = (
        document(None, runways=[{}]),
        document("b", runways=[], frequencies="none"),
        {"_id": "c", "runways": [{}]},
    )
    add_parquet_file(
        tmp_path / "topic",
        [message(1, page(later)), message(0, page(first, *others))],
        MESSAGE_SCHEMA,
    )
    failing_loader, restarted_loader = (
        DetailLoader(spark, str(tmp_path / "job"), batch_bytes=1) for _ in range(2)
    )
    getattr(failing_loader, failing).append = Mock(side_effect=OSError("disk full"))
    with pytest.raises(StreamingQueryException, match="disk full"):
        failing_loader.drain(topic.stream())
    assert values(restarted_loader.drain(topic.stream())) == [
        *(("a", "frequency", position, None, None, 118.0) for position in (0, 1)),
        *(
            ("a", "runway", position, label, None, None)
            for position, label in enumerate(["9", None, None])
        ),
    ]
    assert values(restarted_loader.airports.read(), "airport_id", "runway_count") == [
        ("a", 3),
        ("b", 0),
    ]


def test_details_are_independent_of_batch_size(
    spark, odd_dir, tmp_path, topic, payload_bytes
):
    detail_loader = DetailLoader(
        spark, str(tmp_path / "job"), batch_bytes=int(0.6 * payload_bytes)
    )
    assert_same_rows(
        detail_loader.drain(topic.stream()), run_sql(STREAM_LOAD_DETAILS, odd_dir)
    )
