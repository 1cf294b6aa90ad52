"""Tests that splitting pages uses bounded Python worker memory. The pages are synthetic."""

import tracemalloc

import pytest
from pyspark.sql import functions as F
from aerolake.plans.repairs import recover_truncated_pages
from aerolake.schemas import MESSAGE_SCHEMA, RESPONSE_SCHEMA
from aerolake.streaming.routing import route_documents
from tests.support.compare import values
from tests.support.rows import document, make_df, message, page

MB = 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
IDS = [f"{n:04d}" for n in range(1000)]


@pytest.fixture
def session(spark):
    """Return a new session without the config changes made by earlier jobs."""
    return spark.newSession()


@pytest.fixture
def pages():
    return [page(document(airport_id, name="x" * 10_000)) for airport_id in IDS]


@pytest.fixture
def peaks(monkeypatch, tmp_path):
    """Profile Arrow UDFs and return a callable reporting the largest input batch and peak Python memory, in bytes."""
    log_path = tmp_path / "batches"
    arrow_udf = F.arrow_udf

    def make_profiled_udf(func, return_type):
        def wrapper(texts):
            tracemalloc.start()
            result = func(texts)
            _, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            with log_path.open("a") as log_file:
                print(texts.nbytes, peak_bytes, file=log_file)
            return result

        return arrow_udf(wrapper, return_type)

    def get_peak_bytes():
        sizes = list(map(int, log_path.read_text().split()))
        return {"batch": max(sizes[::2]), "objects": max(sizes[1::2])}

    monkeypatch.setattr(F, "arrow_udf", make_profiled_udf)
    return get_peak_bytes


def make_single_partition_messages(session, payloads):
    return make_df(
        session,
        [message(n, payload) for n, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    ).coalesce(1)


def test_documents_are_routed_in_small_batches(session, pages, peaks):
    assert (
        values(route_documents(make_single_partition_messages(session, pages)), "key")
        == IDS
    )
    assert peaks()["batch"] < 3 * MB


def test_truncated_pages_are_recovered_in_small_batches(session, pages, peaks):
    truncated_df = make_single_partition_messages(
        session, [body[:-2] for body in pages]
    )
    assert values(recover_truncated_pages(truncated_df), "airport_id") == IDS
    assert peaks()["batch"] < 3 * MB


def test_large_configured_batch_is_decoded_in_chunks(session, pages, peaks):
    session.conf.set(ARROW_BATCH_BYTES_KEY, 64 * MB)
    assert (
        values(route_documents(make_single_partition_messages(session, pages)), "key")
        == IDS
    )
    assert peaks()["batch"] > 9 * MB
    assert peaks()["objects"] < 2 * MB
