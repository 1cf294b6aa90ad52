"""Command-line interface. Secrets are read from environment variables to keep them out of ``ps`` output and logs."""

import argparse
import json
import logging
import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolake.catalog import discover_jobs, get_docstring_summary
from aerolake.plans import collector, maintenance, repairs
from aerolake.plans.batches import airport_database_table
from aerolake.plans.dashboard import Dashboard, preview
from aerolake.plans.ingest import extract_airport_rows
from aerolake.plans.polls import find_delisted_ids, read_polls
from aerolake.schemas import (
    AIRPORT_SCHEMA,
    COUNTRY_SCHEMA,
    DELIVERY_SCHEMA,
    LOG_ORDER,
    RESPONSE_SCHEMA,
)
from aerolake.session import build_session
from aerolake.sinks.bucketed_table import BucketedTable
from aerolake.sinks.jdbc_table import Database
from aerolake.sinks.parquet_table import ParquetTable
from aerolake.sinks.table import Table
from aerolake.sources.tables import stream_parquet
from aerolake.sources.topics import DEFAULT_TOPIC, KafkaTopic, Topic, open_topic
from aerolake.sources.web_api import ApiClient, HttpTransport, poll_feeds
from aerolake.streaming.archive import TopicArchive
from aerolake.streaming.details import DetailLoader
from aerolake.streaming.end_to_end import run_pipeline
from aerolake.streaming.jobs import DEFAULT_INTERVAL
from aerolake.streaming.live_counts import (
    LiveDashboard,
    SlidingCountryCounts,
    ThresholdAlerts,
)
from aerolake.streaming.loader import Loader
from aerolake.streaming.monitors import (
    FeedSessions,
    FeedVariety,
    PublishLatency,
    TrafficMetrics,
)
from aerolake.streaming.revisions import ChangeFeed, LatestRevisionUpserter
from aerolake.streaming.routing import DocumentRouter

# Each of these environment variables holds a JSON object with string values.
API_HEADERS_ENV_VAR = "AEROLAKE_API_HEADERS"
KAFKA_OPTIONS_ENV_VAR = "AEROLAKE_KAFKA_OPTIONS"
JDBC_PROPERTIES_ENV_VAR = "AEROLAKE_JDBC_PROPERTIES"

TOPIC_STREAMING_JOBS = {
    "alerts": ThresholdAlerts,
    "archive": TopicArchive,
    "latest": LatestRevisionUpserter,
    "metrics": TrafficMetrics,
    "sessions": FeedSessions,
    "six-hours": SlidingCountryCounts,
    "variety": FeedVariety,
}

_OPTIONS = {
    "--broker": {
        "required": True,
        "help": "kafka://host:port[,host:port], or a folder of message files",
    },
    "--topic": {
        "default": DEFAULT_TOPIC,
        "help": "the topic's name (default: %(default)s)",
    },
    "--table": {
        "required": True,
        "help": "the airport table: a folder, or the jdbc: address of its database",
    },
    "--table-name": {
        "default": "airports",
        "help": "the table's name in a database (default: %(default)s)",
    },
    "--folder": {
        "required": True,
        "help": "where this command keeps its progress and its own output",
    },
    "--responses": {
        "required": True,
        "help": "Parquet files with the log of API responses",
    },
    "--documents": {
        "required": True,
        "help": "Parquet files with the archive of single documents",
    },
    "--countries": {
        "required": True,
        "help": "Parquet files with the countries and their borders",
    },
    "--only-missing": {
        "action": "store_true",
        "help": "leave out the responses that the topic already holds",
    },
    "--interval": {
        "default": DEFAULT_INTERVAL,
        "help": "the time between micro-batches (default: %(default)s)",
    },
    "--drain": {"action": "store_true", "help": "stop once the backlog is processed"},
    "--batch-size": {
        "type": int,
        "help": "the most messages (or files of a folder) in one micro-batch",
    },
    "--batch-bytes": {
        "type": int,
        "help": "about how many bytes one batch takes, in the order of the log",
    },
    "--bucketed": {
        "action": "store_true",
        "help": "lay a new table out by id, so that a small batch reads little",
    },
    "--start": {
        "choices": ("resume", "replay", "full-refresh"),
        "default": "resume",
        "help": "go on from the last progress (default), read the topic again, or also empty the table first",
    },
    "--feed": {
        "action": "append",
        "required": True,
        "help": "the address of a paged listing; may be repeated",
    },
    "--workers": {
        "type": int,
        "default": ApiClient.workers,
        "help": "how many tasks fetch at once",
    },
    "--rate": {
        "type": float,
        "default": ApiClient.requests_per_second,
        "help": "requests per second, in all",
    },
    "--data": {
        "required": True,
        "help": "a folder with the tables, each named <table>.parquet",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, the first rows are shown"
    },
    "watcher": {"choices": TOPIC_STREAMING_JOBS},
    "job": {
        "choices": discover_jobs(),
        "metavar": "JOB",
        "help": "a name from the jobs command",
    },
}
_TOPIC = ("--broker", "--topic")
_PACE = ("--interval", "--drain")
_TABLE_OPTIONS = ("--table", "--table-name", "--bucketed")


def _run_collect(spark: SparkSession, args: Namespace) -> None:
    """Poll the web API, record every request in the response log, and publish the pages."""
    client = ApiClient(
        HttpTransport(_read_env_secrets(API_HEADERS_ENV_VAR)), args.workers, args.rate
    )
    feeds = spark.createDataFrame(
        enumerate(args.feed, start=time.time_ns()), "poll_id bigint, feed_url string"
    )
    responses = poll_feeds(feeds, client)
    responses.write.mode("append").parquet(args.responses)
    collector.publish_responses(
        responses, _topic_from_args(spark, args), _rejects_table_from_args(spark, args)
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish valid responses from the response log to the topic."""
    responses = _read(spark, args.responses, RESPONSE_SCHEMA)
    topic = _topic_from_args(spark, args)
    if args.only_missing:
        responses = collector.unpublished(responses, topic.read())
    collector.publish_responses(responses, topic, _rejects_table_from_args(spark, args))


def _run_republish(spark: SparkSession, args: Namespace) -> None:
    """Republish archived documents to the topic."""
    _topic_from_args(spark, args).publish(
        collector.pack_pages(_read(spark, args.documents, DELIVERY_SCHEMA))
    )


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Stream airports from the topic into the table, skipping duplicates."""
    loader = Loader(
        _table_from_args(spark, args),
        f"{args.folder}/progress",
        batch_bytes=args.batch_bytes,
    )
    if args.start == "replay":
        loader.forget_progress()
    start_query = loader.full_refresh if args.start == "full-refresh" else loader.start
    start_query(
        _topic_from_args(spark, args).stream(), _get_trigger_interval(args)
    ).awaitTermination()


def _run_preview(spark: SparkSession, args: Namespace) -> None:
    """Show the table's row count and five sample rows."""
    preview(_table_from_args(spark, args)).show(truncate=False)


def _run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh and save the dashboard panels."""
    Dashboard(spark, f"{args.folder}/dashboard").refresh(_table_from_args(spark, args))


def _run_chain(spark: SparkSession, args: Namespace) -> None:
    """Publish a response log, load the table and refresh the dashboard."""
    run_pipeline(
        _read(spark, args.responses, RESPONSE_SCHEMA),
        _topic_from_args(spark, args),
        _table_from_args(spark, args),
        args.folder,
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the table from the entire topic and write an audit record for every item."""
    maintenance.backfill(
        _table_from_args(spark, args), _topic_from_args(spark, args).read(), args.folder
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the latest archived revisions into the table."""
    maintenance.merge_latest(
        _table_from_args(spark, args), _read(spark, args.documents, DELIVERY_SCHEMA)
    )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the table by airport and archive the removed rows."""
    maintenance.compact(
        _table_from_args(spark, args),
        ParquetTable(spark, f"{args.folder}/removed", AIRPORT_SCHEMA),
    )


def _run_purge(spark: SparkSession, args: Namespace) -> None:
    """Archive and delete airports that the API no longer lists."""
    delisted_ids = find_delisted_ids(
        read_polls(_read(spark, args.responses, RESPONSE_SCHEMA))
    )
    maintenance.purge(
        _table_from_args(spark, args),
        delisted_ids,
        ParquetTable(spark, f"{args.folder}/delisted", AIRPORT_SCHEMA),
    )


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Fix incorrect elevations and swapped coordinates in the table, and log the changed rows."""
    table = _table_from_args(spark, args)
    countries = _read(spark, args.countries, COUNTRY_SCHEMA)
    repairs.apply_repairs(
        table,
        repairs.with_true_elevation(table.snapshot()),
        f"{args.folder}/elevations",
    )
    repairs.apply_repairs(
        table,
        repairs.fix_swapped_coordinates(table.snapshot(), countries),
        f"{args.folder}/positions",
    )


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job whose only input is the topic."""
    job = TOPIC_STREAMING_JOBS[args.watcher](spark, args.folder)
    job.start(
        _topic_from_args(spark, args).stream(args.batch_size),
        interval=_get_trigger_interval(args),
    ).awaitTermination()


def _run_live_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the dashboard counts from the topic."""
    job = LiveDashboard(spark, args.folder, LOG_ORDER, args.batch_bytes)
    job.start(
        extract_airport_rows(_topic_from_args(spark, args).stream()),
        interval=_get_trigger_interval(args),
    ).awaitTermination()


def _run_load_details(spark: SparkSession, args: Namespace) -> None:
    """Stream airports with their runways and frequencies from the topic into tables, skipping duplicates."""
    job = DetailLoader(spark, args.folder, args.batch_bytes)
    job.start(
        _topic_from_args(spark, args).stream(), interval=_get_trigger_interval(args)
    ).awaitTermination()


def _run_route(spark: SparkSession, args: Namespace) -> None:
    """Split the topic's pages into documents and route them to per-category topics."""
    topic = _topic_from_args(spark, args)
    job = DocumentRouter(
        spark, args.folder, topic if isinstance(topic, KafkaTopic) else None
    )
    job.start(
        topic.stream(args.batch_size), interval=_get_trigger_interval(args)
    ).awaitTermination()


def _run_latency(spark: SparkSession, args: Namespace) -> None:
    """Join the response log with the topic to measure publish latency and detect lost pages."""
    streams = stream_parquet(spark, args.responses, RESPONSE_SCHEMA), _topic_from_args(
        spark, args
    ).stream(args.batch_size)
    PublishLatency(spark, args.folder).start(
        *streams, interval=_get_trigger_interval(args)
    ).awaitTermination()


def _run_change_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream the document archive and classify each delivery as new, updated, duplicate or late."""
    deliveries = stream_parquet(spark, args.documents, DELIVERY_SCHEMA)
    ChangeFeed(spark, args.folder, args.batch_bytes).start(
        deliveries, interval=_get_trigger_interval(args)
    ).awaitTermination()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a data directory without modifying the input."""
    result = discover_jobs()[args.job](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], tuple[str, ...]]
] = {
    "collect": (
        _run_collect,
        ("--feed", "--workers", "--rate", "--responses", *_TOPIC, "--folder"),
    ),
    "publish": (_publish, ("--responses", *_TOPIC, "--folder", "--only-missing")),
    "republish": (_run_republish, ("--documents", *_TOPIC)),
    "load": (
        _run_load,
        (*_TOPIC, *_TABLE_OPTIONS, "--folder", "--start", *_PACE, "--batch-bytes"),
    ),
    "load-details": (_run_load_details, (*_TOPIC, "--folder", *_PACE, "--batch-bytes")),
    "route": (_run_route, (*_TOPIC, "--folder", *_PACE, "--batch-size")),
    "preview": (_run_preview, _TABLE_OPTIONS),
    "dashboard": (_run_dashboard, (*_TABLE_OPTIONS, "--folder")),
    "chain": (_run_chain, ("--responses", *_TOPIC, *_TABLE_OPTIONS, "--folder")),
    "backfill": (_run_backfill, (*_TOPIC, *_TABLE_OPTIONS, "--folder")),
    "merge": (_merge, ("--documents", *_TABLE_OPTIONS)),
    "compact": (_run_compact, (*_TABLE_OPTIONS, "--folder")),
    "purge": (_run_purge, ("--responses", *_TABLE_OPTIONS, "--folder")),
    "repair": (_run_repair, ("--countries", *_TABLE_OPTIONS, "--folder")),
    "watch": (_run_watch, ("watcher", *_TOPIC, "--folder", *_PACE, "--batch-size")),
    "live-dashboard": (
        _run_live_dashboard,
        (*_TOPIC, "--folder", *_PACE, "--batch-bytes"),
    ),
    "latency": (
        _run_latency,
        ("--responses", *_TOPIC, "--folder", *_PACE, "--batch-size"),
    ),
    "change-feed": (
        _run_change_feed,
        ("--documents", "--folder", *_PACE, "--batch-bytes"),
    ),
    "run": (_run, ("job", "--data", "--output")),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="aerolake", description="Collect, load and report on an airport catalogue."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=get_docstring_summary(handler),
            description=get_docstring_summary(handler),
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Cluster configuration comes from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:30} {get_docstring_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aerolake").setLevel(logging.INFO)
    args.handler(
        SparkSession.getActiveSession() or build_session(f"aerolake {args.command}"),
        args,
    )


def _read_env_secrets(env_var: str) -> dict[str, str]:
    return json.loads(os.environ.get(env_var, "{}"))


def _topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(
        spark, args.broker, args.topic, _read_env_secrets(KAFKA_OPTIONS_ENV_VAR)
    )


def _table_from_args(spark: SparkSession, args: Namespace) -> Table:
    if args.table.startswith("jdbc:"):
        return airport_database_table(
            spark,
            Database(args.table, _read_env_secrets(JDBC_PROPERTIES_ENV_VAR)),
            args.table_name,
        )
    bucketed = BucketedTable(spark, args.table, AIRPORT_SCHEMA, "airport_id")
    unbucketed = ParquetTable(spark, args.table, AIRPORT_SCHEMA)
    return (
        bucketed
        if bucketed.exists() or args.bucketed and not unbucketed.exists()
        else unbucketed
    )


def _rejects_table_from_args(spark: SparkSession, args: Namespace) -> Table:
    return ParquetTable(spark, f"{args.folder}/rejects", RESPONSE_SCHEMA)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _get_trigger_interval(args: Namespace) -> str | None:
    return None if args.drain else args.interval
