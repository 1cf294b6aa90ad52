"""Column expressions for decoding message payloads and serializing JSON."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    struct,
    to_json,
    try_validate_utf8,
)


def decode_utf8(payload_col: str) -> Column:
    """Decode the payload to a string, or return null if it is not valid UTF-8."""
    return try_validate_utf8(col(payload_col).cast("string"))


def byte_length(payload_col: str) -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length(payload_col), lit(0)).cast("bigint")


def columns_to_json(columns: Sequence[str]) -> Column:
    """Serialize the given columns as a compact JSON object, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def json_object(**fields: Column) -> Column:
    """Build a JSON object from already serialized values, which ``to_json`` would quote. Null fields are omitted."""
    pairs = (
        concat(lit(f'"{key}":'), value.cast("string")) for key, value in fields.items()
    )
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))
