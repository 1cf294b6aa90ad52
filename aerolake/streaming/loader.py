"""Main streaming job: consume the topic and insert each airport that has an ICAO code exactly once."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators.frames import union_all
from aerolake.plans.ingest import MESSAGE_OFFSET_COLUMNS, extract_airport_rows
from aerolake.schemas import AIRPORT_SCHEMA
from aerolake.session import new_scratch_path
from aerolake.sinks.bucketed_table import BucketedTable
from aerolake.sinks.folders import FolderSeries
from aerolake.sinks.insert_if_absent import BatchCounts, insert_if_absent
from aerolake.sinks.table import Table
from aerolake.sources.tables import read_table, stream_table
from aerolake.streaming.jobs import DEFAULT_INTERVAL, start_query
from aerolake.streaming.ordered_batches import foreach_ordered_batch

log = logging.getLogger(__name__)

BatchListener = Callable[[int, BatchCounts], None]


class Loader:
    """Inserts the first record, by ``order``, of each airport missing from ``target``. Existing rows are unchanged.

    Available messages are loaded in that order, in batches of about ``batch_bytes``, so the batch size never
    affects which rows are stored. A failed batch stops the query and is retried on restart. Retries are idempotent
    because rows are deduplicated against the target table, independently of the checkpoint.
    """

    def __init__(
        self,
        target: Table,
        checkpoint_dir: str,
        order: Sequence[str] = MESSAGE_OFFSET_COLUMNS,
        batch_bytes: int | None = None,
    ):
        self.target = target
        self.order = order
        self.batch_bytes = batch_bytes
        self._progress = FolderSeries(target.spark, checkpoint_dir)

    def start(
        self,
        messages: DataFrame,
        interval: str | None = DEFAULT_INTERVAL,
        on_batch: BatchListener | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. If ``interval`` is None, stop once the backlog is processed.

        ``on_batch`` is called after a batch is written and before it is checkpointed. Target columns that are not
        part of the flattened airport row are passed through from the messages.
        """
        passthrough_cols = [
            name
            for name in messages.columns
            if name in {*self.order, *self.target.schema.names}
        ]

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            airports_df = extract_airport_rows(batch_df, carry=passthrough_cols)
            counts = insert_if_absent(
                airports_df, self.target, ["airport_id"], [*self.order, "item_pos"]
            )
            log.info(
                "batch %s: received=%s unique=%s existing=%s inserted=%s",
                batch_id,
                *counts,
            )
            if on_batch:
                on_batch(batch_id, counts)

        if self._progress.newest() is None:
            self.forget_progress()
        log.info("the target holds %s rows", self.target.count())
        checkpoint_path = self._progress.newest().path
        payloads_df = messages.select(*passthrough_cols, "msg_value")
        writer = foreach_ordered_batch(
            payloads_df,
            self.order,
            f"{checkpoint_path}/batches",
            load_batch,
            self.batch_bytes,
        )
        return start_query(writer, f"{checkpoint_path}/stream", interval)

    def drain(self, messages: DataFrame) -> list[BatchCounts]:
        """Load all currently available messages and return the counts for each batch."""
        batch_counts = []
        self.start(
            messages, None, lambda _, counts: batch_counts.append(counts)
        ).awaitTermination()
        return batch_counts

    def forget_progress(self) -> None:
        """Create a new checkpoint so the next run reads from the earliest offsets. The old one is not deleted."""
        self._progress.next_version().mark_complete()

    def full_refresh(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Truncate the target and rebuild it from the entire topic.

        The checkpoint is reset first in case the job fails between the two steps: replaying into the old table is
        harmless, whereas a stale checkpoint with an empty table would skip messages permanently.
        """
        self.forget_progress()
        self.target.reset()
        return self.start(messages, interval)

    def replay(self, messages: DataFrame) -> DataFrame:
        """Replay the entire topic into the live table. Return ``received``, ``inserted`` and ``table_rows``."""
        self.forget_progress()
        batch_counts = self.drain(messages)
        return self.target.snapshot().selectExpr(
            f"{sum(counts.received for counts in batch_counts)}L AS received",
            f"{sum(counts.inserted for counts in batch_counts)}L AS inserted",
            "count(*) AS table_rows",
        )


def _create_loader_for_table_copy(
    spark: SparkSession, data_dir: str, batch_bytes: int | None
) -> Loader:
    scratch_dir = new_scratch_path(spark, "loader")
    target = BucketedTable(
        spark, f"{scratch_dir}/airports", AIRPORT_SCHEMA, "airport_id"
    )
    target.replace(read_table(spark, data_dir, "airports"))
    return Loader(target, f"{scratch_dir}/progress", batch_bytes=batch_bytes)


def stream_full_refresh(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Truncate a copy of the airport table and rebuild it from the entire topic."""
    loader = _create_loader_for_table_copy(spark, data_dir, batch_bytes)
    loader.full_refresh(
        stream_table(spark, data_dir, "airport_messages"), interval=None
    ).awaitTermination()
    return loader.target.read()


def stream_insert_if_absent(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the topic into a copy of the airport table, inserting only missing airports."""
    loader = _create_loader_for_table_copy(spark, data_dir, batch_bytes)
    loader.drain(stream_table(spark, data_dir, "airport_messages"))
    return loader.target.read()


def stream_replay_idempotent(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Replay the topic twice into a copy of the table to simulate checkpoint loss. The second pass inserts nothing."""
    loader = _create_loader_for_table_copy(spark, data_dir, batch_bytes)
    messages = stream_table(spark, data_dir, "airport_messages", in_any_order=True)
    return union_all(
        loader.replay(messages).selectExpr(f"{pass_no} AS pass_no", "*")
        for pass_no in (1, 2)
    )
