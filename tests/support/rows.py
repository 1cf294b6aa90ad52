"""Builders for small test inputs. All IDs, names, accounts and addresses in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolake.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 3, 30, tzinfo=UTC)
FEED_URL = "https://catalogue.example/airports?country=AA"


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def document(airport_id: str | None, **fields: object) -> dict:
    """Build an airport document that passes the ICAO filter."""
    return {"_id": airport_id, "icaoCode": "XXXX", **fields}


def page(*items: object, **pagination: object) -> str:
    return json.dumps({**pagination, "items": items})


def message(offset: int, payload: str | bytes | None, **columns: object) -> dict:
    value = payload.encode() if isinstance(payload, str) else payload
    position = {"msg_partition": 0, "msg_offset": offset}
    return {
        **position,
        "topic": "airports",
        "msg_time": at(offset),
        "msg_value": value,
        **columns,
    }


def response(request_id: int, body: str | None, **columns: object) -> dict:
    request = {
        "request_id": request_id,
        "poll_id": 1,
        "feed_url": FEED_URL,
        "page_no": 1,
    }
    return {
        **request,
        "fetched_at": at(request_id),
        "status_code": 200,
        "body": body,
        **columns,
    }


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema such as ``"key string, step int"``."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def add_parquet_file(folder: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    """Add a Parquet file atomically, as a producer would, by writing a hidden file and renaming it."""
    folder.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(folder.iterdir())):05d}.parquet"
    pq.write_table(make_arrow_table(rows, schema), folder / f".{filename}")
    (folder / f".{filename}").rename(folder / filename)


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a data folder and return its path. All other tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        add_parquet_file(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)
