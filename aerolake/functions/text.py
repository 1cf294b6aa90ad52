"""Column expressions for normalizing names and codes."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    octet_length,
    pandas_udf,
    regexp_replace,
    translate,
    trim,
    when,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}++"
# The lookbehind anchors matches to the start of a whitespace run, so long interior runs are scanned in linear time.
_OUTER_WHITESPACE_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}|(?<!\p{{IsWhite_Space}}){_WHITESPACE_PATTERN}\z"
)


def normal_code(code: str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters. Returns null if the result is empty."""
    return _null_if_empty(_ascii_upper(trim(code)))


def tidy_code(code: str) -> Column:
    """Normalize a code like :func:`normal_code`, but trim all Unicode whitespace."""
    return _null_if_empty(
        _ascii_upper(regexp_replace(code, _OUTER_WHITESPACE_PATTERN, ""))
    )


def tidy_name(name: str) -> Column:
    """Normalize a name to Unicode NFC, then collapse and trim whitespace. Returns null if the result is empty."""
    return _null_if_empty(
        trim(regexp_replace(_normalize_nfc(col(name)), _WHITESPACE_PATTERN, " "))
    )


def _normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this, so non-ASCII values go through a pandas UDF."""

    @pandas_udf("string")
    def to_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return coalesce(to_nfc(when(octet_length(text) > length(text), text)), text)


def _ascii_upper(text: Column) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
