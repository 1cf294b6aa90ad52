"""Readers for the tables in a data directory, each stored as a file or directory named ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolake import schemas
from aerolake.session import new_scratch_path
from aerolake.sinks.folders import Folder
from aerolake.sinks.parquet_table import ParquetTable, write_table

TABLE_SCHEMAS = {
    "airports": schemas.AIRPORT_SCHEMA,
    "airport_messages": schemas.MESSAGE_SCHEMA,
    "airport_batches": schemas.BATCH_ROW_SCHEMA,
    "airport_documents": schemas.DELIVERY_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "countries": schemas.COUNTRY_SCHEMA,
    "category_rules": schemas.CATEGORY_RULE_SCHEMA,
}

BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size in bytes, scaled to keep all cores busy."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(
    spark: SparkSession, data_dir: str, name: str, in_any_order: bool = False
) -> DataFrame:
    """Read a table from the data directory as a stream.

    The files are unordered, so micro-batches are size-limited only when ``in_any_order`` is set. Otherwise the job
    receives all available files and splits the batch with :mod:`aerolake.streaming.ordered_batches`.
    """
    batch_bytes = default_batch_bytes(spark) if in_any_order else None
    return stream_parquet(
        spark,
        table_path(data_dir, name),
        TABLE_SCHEMAS[name],
        bytes_per_batch=batch_bytes,
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, oldest files first. The two batch limits are mutually exclusive."""
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    reader = spark.readStream.schema(schema).options(
        **{option: limit for option, limit in limits.items() if limit}
    )
    if Folder(spark, path).is_file():
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)


def create_working_copy(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Copy the airport table to a scratch path so jobs can modify it without changing the data directory."""
    return write_table(
        read_table(spark, data_dir, "airports"), new_scratch_path(spark, "airports")
    )
