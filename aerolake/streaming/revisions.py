"""Streaming jobs that track airport revisions, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from aerolake.functions.times import instant_of
from aerolake.operators.frames import cached, union_all
from aerolake.operators.joins import (
    anti_join,
    prune_by_batch_keys,
    prune_by_batch_time_range,
)
from aerolake.operators.keyed import last_per_key
from aerolake.operators.ordered import max_before, scan_in_order
from aerolake.plans.ingest import extract_airport_rows
from aerolake.schemas import (
    AIRPORT_SCHEMA,
    INSTANT,
    INT,
    LOG_ORDER,
    LONG,
    TEXT,
    build_struct,
)
from aerolake.session import new_scratch_path, stage_counting
from aerolake.sinks.batch_log import BatchLog
from aerolake.sinks.bucketed_table import BucketedTable
from aerolake.sinks.table import Table
from aerolake.sources.tables import stream_table
from aerolake.streaming.jobs import StreamJob
from aerolake.streaming.ordered_batches import foreach_ordered_batch

_REVISION_ORDER = ("updated", *LOG_ORDER)
_ARRIVAL_ORDER = ("received_at", "delivery_id")

_STORED_REVISION_SCHEMA = build_struct(
    airport_id=TEXT, updated=INSTANT, msg_partition=INT, msg_offset=LONG, item_pos=INT
)
_CLASSIFIED_DELIVERY_SCHEMA = build_struct(
    delivery_id=LONG,
    received_at=INSTANT,
    airport_id=TEXT,
    updated=INSTANT,
    newest_before=INSTANT,
    status=TEXT,
)
_LATEST_UPDATE_SCHEMA = build_struct(airport_id=TEXT, updated=INSTANT)


class LatestRevisionUpserter(StreamJob):
    """Upserts the latest revision of each airport into ``target`` as one flattened row, on every micro-batch.

    The target can be any initially empty table. It defaults to a bucketed table in the job directory, where a batch
    rewrites only the affected buckets. A second table tracks each row's revision, with its log position as a
    tiebreaker. That table is written last, so a retried batch either rewrites the same rows or writes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, target: Table | None = None):
        super().__init__(spark, folder)
        self.target = target or BucketedTable(
            spark, f"{folder}/airports", AIRPORT_SCHEMA, "airport_id"
        )
        self._revisions = BucketedTable(
            spark, f"{folder}/revisions", _STORED_REVISION_SCHEMA, "airport_id"
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            extract_airport_rows(messages)
            .filter("airport_id IS NOT NULL")
            .writeStream.foreachBatch(self._apply)
        )

    def result(self) -> DataFrame:
        return self.target.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        timestamped_df = batch_df.withColumn("updated", instant_of("updated_at"))
        revision = struct(*_REVISION_ORDER)
        with cached(
            last_per_key(timestamped_df, ["airport_id"], _REVISION_ORDER)
        ) as latest_df:
            stored_df = self._revisions.read_near(latest_df, ["airport_id"]).select(
                "airport_id", revision.alias("stored")
            )
            joined_df = latest_df.join(stored_df, "airport_id", "left")
            changes_df, num_changes = stage_counting(
                joined_df.filter(isnull("stored") | (revision > col("stored")))
            )
        if num_changes:
            self.target.upsert(changes_df, ["airport_id"])
            self._revisions.upsert(changes_df, ["airport_id"])


class ChangeFeed(StreamJob):
    """Classifies each document delivery as new, newer, repeat or late relative to the airport's earlier deliveries.

    Deliveries are processed in arrival order, in batches of about ``batch_bytes``. The only state is each airport's
    latest update timestamp. Redeliveries are deduplicated against the feed itself, pruned to the batch's time range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, batch_bytes: int | None = None
    ):
        super().__init__(spark, folder)
        self.batch_bytes = batch_bytes
        self._feed = BatchLog(spark, f"{folder}/feed", _CLASSIFIED_DELIVERY_SCHEMA)
        self._newest = BatchLog(
            spark, f"{folder}/newest", _LATEST_UPDATE_SCHEMA, self._highest
        )

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        revision_cols = (
            col("doc._id").alias("airport_id"),
            instant_of("doc.updatedAt").alias("updated"),
        )
        revisions_df = deliveries.select(*_ARRIVAL_ORDER, *revision_cols)
        return foreach_ordered_batch(
            revisions_df,
            _ARRIVAL_ORDER,
            f"{self.folder}/batches",
            self._apply_unseen,
            self.batch_bytes,
        )

    def result(self) -> DataFrame:
        return self._feed.read().drop("received_at")

    def _apply_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_df = prune_by_batch_time_range(
            self._feed.unmerged(before=batch_id), "received_at", batch_df, "received_at"
        )
        with cached(
            anti_join(batch_df.distinct(), processed_df, ["delivery_id"])
        ) as deliveries:
            self._apply(deliveries, batch_id)

    def _apply(self, deliveries: DataFrame, batch_id: int) -> None:
        is_valid = isnotnull("airport_id") & isnotnull("updated")
        status = (
            when(~is_valid, "unusable")
            .when(isnull("newest_before"), "new")
            .when(col("updated") > col("newest_before"), "newer")
            .when(col("updated") == col("newest_before"), "repeat")
            .otherwise("late")
        )
        valid_df = deliveries.filter(is_valid)
        combined_df = union_all(
            [self._with_newest_before(valid_df, batch_id), deliveries.filter(~is_valid)]
        )
        self._feed.add(batch_id, combined_df.withColumn("status", status))
        self._newest.add(batch_id, self._highest(valid_df))

    def _with_newest_before(self, valid_df: DataFrame, batch_id: int) -> DataFrame:
        """Add ``newest_before``, the latest update timestamp among the airport's earlier deliveries.

        State from previous batches is added as one extra row per airport, whose null arrival time sorts first.
        """
        input_df = valid_df
        if not self._newest.is_empty(before=batch_id):
            state_df = prune_by_batch_keys(
                self._newest.unmerged(before=batch_id), valid_df, ["airport_id"]
            )
            input_df = union_all([valid_df, self._highest(state_df)])
        running_max_df = scan_in_order(
            input_df,
            ["airport_id"],
            _ARRIVAL_ORDER,
            newest_before=max_before(col("updated")),
        )
        return running_max_df.filter("delivery_id IS NOT NULL")

    @staticmethod
    def _highest(df: DataFrame) -> DataFrame:
        return df.groupBy("airport_id").agg(F.max("updated").alias("updated"))


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision of each airport from the topic into a table."""
    job = LatestRevisionUpserter(spark, new_scratch_path(spark, "latest"))
    return job.drain(
        stream_table(spark, data_dir, "airport_messages", in_any_order=True)
    )


def stream_revision_status(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Build a change feed from full documents, distinguishing updates from duplicates and late arrivals."""
    job = ChangeFeed(spark, new_scratch_path(spark, "change-feed"), batch_bytes)
    return job.drain(stream_table(spark, data_dir, "airport_documents"))
