"""Extract raw JSON values from an object, for jobs that forward them unchanged.

Spark's parsers re-serialize their input, converting every number to a double, and return no partial results for
truncated JSON. Python's decoder reports the end offset of each value, so the original text can be preserved.
"""

import codecs
import json
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_STRUCTURAL_TOKEN_RE = re.compile(r"[ \t\n\r]*([\[\]{}:,])[ \t\n\r]*")
# Parsed values take several times the input size as Python objects, so convert them to Arrow in small batches.
_TEXTS_PER_BATCH = 32


def split_json_object(text: Column, fields: Sequence[str], array_field: str) -> Column:
    """Return a struct with the raw JSON of ``fields`` and of each ``array_field`` element, plus ``is_complete``.

    Missing fields are null, as is ``array_field`` if it is not an array. If ``text`` (string or binary) is not a
    single complete UTF-8 JSON object, ``is_complete`` is false and the struct holds the values parsed before the error.
    Each worker holds one input batch in memory; :func:`aerolake.session.prefer_small_batches` limits its size.
    """
    result_type = pa.struct(
        {
            **dict.fromkeys(fields, pa.string()),
            array_field: pa.list_(pa.string()),
            "is_complete": pa.bool_(),
        }
    )

    def split_batch(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_float=str, parse_int=str, parse_constant=_reject_json_constant
        )
        records = (
            _split_json_text(payload.as_py() or b"", array_field, decoder)
            for payload in texts
        )
        chunks = [
            pa.array(batch, result_type) for batch in batched(records, _TEXTS_PER_BATCH)
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(split_batch, from_arrow_type(result_type)).asNondeterministic()(
        text.cast("binary")
    )


class _JsonCursor:
    """Cursor over a JSON string. Raises ValueError on unexpected input."""

    def __init__(self, text: str, decoder: json.JSONDecoder):
        self.text = text
        self.decoder = decoder
        self.at = 0

    def skip(self, token: str) -> bool:
        match = _STRUCTURAL_TOKEN_RE.match(self.text, self.at)
        if match and match[1] == token:
            self.at = match.end()
            return True
        return False

    def expect(self, token: str) -> None:
        if not self.skip(token):
            raise ValueError(f"expected {token}")

    def value(self) -> str:
        start, (_, self.at) = self.at, self.decoder.raw_decode(self.text, self.at)
        return self.text[start : self.at]

    def key(self) -> str:
        if not self.text.startswith('"', self.at):
            raise ValueError("expected a key")
        key, self.at = self.decoder.raw_decode(self.text, self.at)
        self.expect(":")
        return key

    def entries(self, closing_token: str) -> Iterator[None]:
        """Yield before each entry of an already opened object or array, then consume the closing token."""
        if not self.skip(closing_token):
            yield
            while self.skip(","):
                yield
            self.expect(closing_token)


def _split_json_text(
    payload: bytes, array_field: str, decoder: json.JSONDecoder
) -> dict:
    raw_values, is_complete = {}, False
    with suppress(ValueError, RecursionError):
        text, bytes_consumed = codecs.utf_8_decode(payload)
        cursor = _JsonCursor(text, decoder)
        cursor.expect("{")
        for _ in cursor.entries("}"):
            key = cursor.key()
            if key == array_field and cursor.skip("["):
                raw_values[key] = []
                raw_values[key].extend(cursor.value() for _ in cursor.entries("]"))
            else:
                value = cursor.value()
                raw_values[key] = None if key == array_field else value
        is_complete = (cursor.at, bytes_consumed) == (len(text), len(payload))
    return raw_values | {"is_complete": is_complete}


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
