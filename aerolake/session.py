"""Spark session configuration and helpers for materializing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use smaller splits: compressed JSON costs several times more per byte to process than Spark assumes.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Parquet options for rows containing whole API pages. Spark reads up to 4,096 rows of a row group at once, and by
# default the writer checks sizes only every 100 to 10,000 rows. Either can exhaust the heap on consecutive large pages.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark defaults to 64 MB per Arrow batch, and an executor holds several off-heap copies of each batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20
# Vectored reads of local files use a thread pool, and each thread retains an off-heap buffer.
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark reads this setting at execution time, so it must remain set.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def prefer_sequential_reads(spark: SparkSession) -> None:
    """Disable Parquet vectored I/O so each task reads on its own thread, unless the session already configures it.

    Spark reads this setting at execution time, so it must remain set.
    """
    if all(
        spark.conf.get(key, None) is None
        for key in (_VECTORED_READS, f"spark.hadoop.{_VECTORED_READS}")
    ):
        spark.conf.set(_VECTORED_READS, False)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's part of the folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
        active_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not active_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerolake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count ``rows`` in a single pass. If ``where`` is given, count only matching rows."""
    observed_df, observation = _observe_row_count(rows, where)
    return materialize(observed_df), observation.get["rows"]


def stage(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory with the given writer ``options`` and read them back.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics. The
    upstream shuffle files are no longer needed after the write, so Spark is configured to clean them up immediately.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    with fallback_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_counting(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage and count ``rows`` in a single pass. If ``where`` is given, count only matching rows."""
    observed_df, observation = _observe_row_count(rows, where)
    return stage(observed_df), observation.get["rows"]


def _observe_row_count(
    rows: DataFrame, where: Column | None
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation,
            (count("*") if where is None else count_if(where)).alias("rows"),
        ),
        observation,
    )
