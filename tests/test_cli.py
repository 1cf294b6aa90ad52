"""End-to-end tests that run sequences of CLI commands against local folders."""

from datetime import UTC, datetime

import pytest

from aerolake.catalog import discover_jobs
from aerolake.cli import main
from aerolake.plans.dashboard import Dashboard
from aerolake.schemas import AIRPORT_SCHEMA, DELIVERY_SCHEMA, RESPONSE_SCHEMA
from aerolake.sinks.bucketed_table import BucketedTable
from aerolake.sinks.parquet_table import ParquetTable
from aerolake.sources.web_api import ApiResponse
from aerolake.streaming.details import DetailLoader
from aerolake.streaming.routing import DocumentRouter
from tests.support.compare import values
from tests.support.rows import FEED_URL, add_parquet_file, at, document, page, response


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a folder with a two-poll response log and a one-document archive."""
    bodies = [
        page(document("a"), document("b"), totalPages=1),
        page(document("b"), document("c"), totalPages=1),
    ]
    responses = [
        response(n, body, poll_id=n, fetched_at=datetime.now(UTC))
        for n, body in enumerate(bodies)
    ]
    add_parquet_file(tmp_path / "log", responses, RESPONSE_SCHEMA)
    updated = document("b", name="Bravo", updatedAt="2025-01-01T00:00:00Z")
    add_parquet_file(
        tmp_path / "archive",
        [{"delivery_id": 1, "received_at": at(0), "doc": updated}],
        DELIVERY_SCHEMA,
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda: values(
        ParquetTable(spark, f"{tmp_path}/airports", AIRPORT_SCHEMA).read(),
        "airport_id",
        "name",
    )


def test_chain_rerun_leaves_dashboard_metrics_unchanged(spark, run, tmp_path):
    metrics = []
    for _ in range(2):
        run(
            "chain --responses ~/log --broker ~/topic --table ~/airports --folder ~/work"
        )
        metrics.append(values(Dashboard(spark, f"{tmp_path}/work/dashboard").figures()))
    assert metrics[0] == metrics[1]
    assert ("total_airports", "all", 3) in metrics[0]


def test_backfill_merge_and_purge_update_table(run, stored, odd_dir):
    run("publish --responses ~/log --broker ~/topic --folder ~/work")
    run("backfill --broker ~/topic --table ~/airports --folder ~/work")
    run("merge --documents ~/archive --table ~/airports")
    run("compact --table ~/airports --folder ~/work")
    run("purge --responses ~/log --table ~/airports --folder ~/work")
    run(
        f"repair --countries {odd_dir}/countries.parquet --table ~/airports --folder ~/work"
    )
    assert stored() == [("b", "Bravo"), ("c", None)]


def test_collected_pages_populate_table_and_dashboard(
    spark, run, stored, tmp_path, monkeypatch
):
    # The API is stubbed and its key is a dummy value.
    responses = {"secret": ApiResponse(200, page(document("z", name="Zulu")))}
    monkeypatch.setenv("AEROLAKE_API_HEADERS", '{"x-api-key": "secret"}')
    monkeypatch.setattr(
        "aerolake.cli.HttpTransport",
        lambda headers: lambda url: responses[headers["x-api-key"]],
    )
    run(
        f"collect --feed {FEED_URL} --rate 1000 --responses ~/fetched --broker ~/topic --folder ~/work"
    )
    run("load --broker ~/topic --table ~/airports --folder ~/work --drain")
    run("dashboard --table ~/airports --folder ~/work")
    assert values(
        spark.read.parquet(f"{tmp_path}/fetched"), "feed_url", "status_code"
    ) == [(FEED_URL, 200)]
    assert stored() == [("z", "Zulu")]
    assert values(
        Dashboard(spark, f"{tmp_path}/work/dashboard").panel("map_points"), "name"
    ) == ["Zulu"]


def test_documents_populate_bucketed_table_detail_tables_and_routes(
    spark, run, tmp_path
):
    run("publish --responses ~/log --broker ~/topic --folder ~/work")
    run(
        "load --broker ~/topic --table ~/airports --bucketed --batch-bytes 1 --folder ~/work --drain"
    )
    run("merge --documents ~/archive --table ~/airports")
    run("load-details --broker ~/topic --folder ~/details --drain")
    run("route --broker ~/topic --folder ~/routes --drain")
    table = BucketedTable(spark, f"{tmp_path}/airports", AIRPORT_SCHEMA, "airport_id")
    assert values(table.read(), "airport_id", "name") == [
        ("a", None),
        ("b", "Bravo"),
        ("c", None),
    ]
    assert DetailLoader(spark, f"{tmp_path}/details").airports.count() == 3
    assert values(
        DocumentRouter(spark, f"{tmp_path}/routes").result(), "airport_id"
    ) == list("abbc")


def test_lists_and_runs_catalog_jobs(spark, run, given_dir, tmp_path, capsys):
    run("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    run(f"run top_countries --data {given_dir} --output ~/top")
    assert values(spark.read.parquet(f"{tmp_path}/top"), "rank") == list(range(1, 11))
