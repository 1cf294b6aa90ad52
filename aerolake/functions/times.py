"""Timestamp and UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc, unix_micros, when

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def instant_of(text: str) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff](Z|±hh:mm)`` as a timestamp. Returns null for any other input.

    The regex rejects the looser formats that a cast accepts, and the cast rejects invalid calendar dates.
    """
    return when(
        col(text).rlike(_ISO_TIMESTAMP_PATTERN), col(text).try_cast("timestamp")
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp_col})"
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(timestamp_col), "month")


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the exact elapsed time from ``start_col`` to ``end_col``, in microseconds."""
    return unix_micros(end_col) - unix_micros(start_col)
