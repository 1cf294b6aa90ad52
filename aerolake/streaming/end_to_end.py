"""End-to-end pipeline: publish API responses to the topic, load the table and refresh the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans.collector import publish_responses
from aerolake.plans.dashboard import Dashboard
from aerolake.schemas import AIRPORT_SCHEMA, RESPONSE_SCHEMA
from aerolake.session import new_scratch_path
from aerolake.sinks.bucketed_table import BucketedTable
from aerolake.sinks.parquet_table import ParquetTable
from aerolake.sinks.table import Table
from aerolake.sources.tables import read_table
from aerolake.sources.topics import DEFAULT_TOPIC, FolderTopic, Topic
from aerolake.streaming.loader import Loader

# Pages are published in parallel, so their offsets do not reflect fetch order.
_FETCH_ORDER = ("msg_time", "request_id")


def run_pipeline(
    responses: DataFrame,
    topic: Topic,
    table: Table,
    folder: str,
    batch_bytes: int | None = None,
) -> Dashboard:
    """Run the publish, load and refresh steps. ``folder`` stores rejected responses, checkpoints and the dashboard."""
    spark = responses.sparkSession
    publish_responses(
        responses,
        topic,
        ParquetTable(spark, f"{folder}/rejects", RESPONSE_SCHEMA),
        backdate=True,
    )
    Loader(table, f"{folder}/progress", _FETCH_ORDER, batch_bytes).drain(topic.stream())
    dashboard = Dashboard(spark, f"{folder}/dashboard")
    dashboard.refresh(table)
    return dashboard


def api_to_dashboard(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Run the pipeline on the API responses with a new topic and table, and return the dashboard metrics."""
    folder = new_scratch_path(spark, "chain")
    topic = FolderTopic(spark, f"{folder}/topic", DEFAULT_TOPIC)
    table = BucketedTable(spark, f"{folder}/airports", AIRPORT_SCHEMA, "airport_id")
    return run_pipeline(
        read_table(spark, data_dir, "api_responses"), topic, table, folder, batch_bytes
    ).figures()
