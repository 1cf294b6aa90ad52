"""Read and write WARC 1.1 archives with one gzip member per record.

Tasks stream files through PyArrow, so archives can be any size and can be stored locally or on HDFS, S3, GCS or
Azure. Reading returns a record index. Payloads are loaded from the archives on demand, which keeps them out of
shuffles.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_replace,
    sha1,
    struct,
    timestamp_add,
    timestamp_seconds,
    to_json,
    translate,
    try_to_timestamp,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from aerolake.llm.arrays import strings
from aerolake.llm.words import sanitize_utf8
from aerolake.operators.joins import null_safe_join
from aerolake.session import stage
from aerolake.sinks.folders import Folder

# Record types that represent a capture, and the marker type for bytes that could not be parsed as a record.
CAPTURE_TYPES = ("response", "revisit", "resource")
DAMAGED = "damaged"
MAX_ARCHIVE_BYTES = 2**30

# The standard WARC profile for revisit records whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP, _GZIP_MAGIC = 31, b"\x1f\x8b\x08"
_CHUNK_BYTES = 2**14
_RECORDS_PER_BATCH = 4096
_PAYLOADS_PER_BATCH = 64
_RECORD_HEADER_RE = re.compile(rb"\s*WARC/\d\.\d+\r?\n(.*?)\r?\n\r?\n", re.DOTALL)
_HEADER_FIELD_RE = re.compile(r"^([^\s:]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_LINE_CONTINUATION_RE = re.compile(r"\r?\n[ \t]+")
_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")

_LOCATION_TYPE = pa.struct(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "start": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "place": _LOCATION_TYPE,
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.string(),
        "message": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    fetches_df: DataFrame,
    folder: str,
    level: int = 1,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> None:
    """Archive ``(page_id, url, fetched_at, payload, request, metadata)`` in a new folder, ignoring other columns.

    Each row produces a response record, plus concurrent request and metadata records where those columns are not
    null. Payloads are deduplicated: the row with the largest ``page_id`` is the response and the rest are revisits.
    A null payload or URL is written as empty, a null timestamp defaults to the epoch, and a null ID sorts lowest.
    Duplicate rows are treated as the same fetch and get the same record IDs. Empty input produces an empty folder.
    """
    target = Folder(fetches_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    normalized_df = fetches_df.select(
        col("page_id").cast("bigint"),
        regexp_replace(
            regexp_replace(sanitize_utf8("url"), "\r", "%0D"), "\n", "%0A"
        ).alias("url"),
        _format_utc_timestamp(coalesce("fetched_at", timestamp_seconds(lit(0)))).alias(
            "date"
        ),
        coalesce(col("payload").cast("binary"), lit(b"")).alias("payload"),
        *(col(name).cast("binary") for name in ("request", "metadata")),
    ).withColumns(
        {"digest": unhex(sha1("payload")), "own": struct("page_id", "url", "date")}
    )
    # Join only on duplicated digests, so that when there are few, Spark broadcasts them instead of shuffling the pages.
    digest_counts_df = normalized_df.groupBy("digest").agg(
        F.max("own").alias("original"), count("*").alias("copies")
    )
    output_df = null_safe_join(
        normalized_df,
        stage(digest_counts_df.where("copies > 1").drop("copies")),
        ["digest"],
        "left",
    ).select(
        col("page_id").cast("string"),
        *("url", "date", "payload", "request", "metadata", "digest"),
        to_json("own").alias("identity"),
        when(col("original") != col("own"), to_json("original")).alias("original"),
    )
    target.create()
    write_partition = partial(_write_partition, target.uri(), level, max_archive_bytes)
    output_df.mapInArrow(write_partition, "archive string").write.format("noop").mode(
        "append"
    ).save()
    target.mark_complete()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record in the ``*.warc.gz`` files under ``folder``.

    ``message`` holds the HTTP headers of a capture, or the full content block of any other record, as text.
    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) are computed from the stored payload, so both are null
    for revisits. ``place`` is the payload's location. Corrupt bytes produce a ``damaged`` row with their location,
    and reading resumes at the next record.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(folder)
    )

    def index_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            _read_archive(path) for batch in batches for path in strings(batch["path"])
        )
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_RECORD_SCHEMA))
            )

    records_df = files_df.select("path").mapInArrow(
        index_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumns(
        {"date": try_to_timestamp("date"), "page_id": col("page_id").try_cast("bigint")}
    )


def with_payloads(df: DataFrame) -> DataFrame:
    """Add the ``payload`` referenced by each row's ``place`` and ``payload_bytes``, or null if there is none."""
    df = df.drop("payload").sortWithinPartitions("place")

    def load_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAYLOADS_PER_BATCH):
                chunk = batch[start : start + _PAYLOADS_PER_BATCH]
                payloads = _read_payloads(
                    zip(chunk["place"].to_pylist(), chunk["payload_bytes"].to_pylist())
                )
                yield chunk.append_column("payload", pa.array(payloads, pa.binary()))

    return df.mapInArrow(
        load_payloads, StructType([*df.schema, StructField("payload", BinaryType())])
    )


def _format_utc_timestamp(timestamp: Column) -> Column:
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z"))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    filesystem, path = fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", uri).replace(" ", "%20")
    )
    return filesystem, unquote(path)


def _write_partition(
    folder: str, level: int, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each archive to a temporary file and rename it when complete. Task retries reuse the same final names."""
    filesystem, path = _resolve_filesystem(folder)
    task_context = TaskContext.get()
    fetches = (row for batch in batches for row in zip(*map(strings, batch.columns)))
    members = (
        b"".join(
            zlib.compress(record, level, _GZIP) for record in _serialize_fetch(*fetch)
        )
        for fetch in fetches
    )
    for archive_index, first_member in enumerate(members):
        filename = f"pages-{task_context.partitionId():06d}-{archive_index:04d}.warc.gz"
        temp_path = f"{path}/.{filename}.{task_context.taskAttemptId()}.open"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                if archive.tell() >= max_bytes:
                    break
        filesystem.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"archive": [filename]})


def _serialize_fetch(
    page_id: str | None,
    url: str,
    date: str,
    payload: bytes,
    request: bytes | None,
    metadata: bytes | None,
    digest: bytes,
    fetch_key: str,
    original_key: str | None,
) -> Iterator[bytes]:
    def make_record_id(key: str, role: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{role} {digest.hex()} {key}')}>"

    def serialize_record(
        record_type: str, content_type: str, block: bytes, fields: str
    ) -> bytes:
        record_id = (
            capture_id
            if record_type in CAPTURE_TYPES
            else make_record_id(fetch_key, record_type)
        )
        header = (
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {url}\r\n{fields}Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return b"".join([header.encode(), block, b"\r\n\r\n"])

    capture_id = make_record_id(fetch_key, "capture")
    concurrent_to_field = f"WARC-Concurrent-To: {capture_id}\r\n"
    fields = f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}\r\n"
    fields += f"Page-ID: {page_id}\r\n" if page_id else ""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_key:
        fields += f"WARC-Refers-To: {make_record_id(original_key, 'capture')}\r\nWARC-Profile: {_IDENTICAL_PAYLOAD_PROFILE}\r\n"
    else:
        block += payload
    if request is not None:
        yield serialize_record(
            "request", "application/http; msgtype=request", request, concurrent_to_field
        )
    yield serialize_record(
        "revisit" if original_key else "response",
        "application/http; msgtype=response",
        block,
        fields,
    )
    if metadata is not None:
        yield serialize_record(
            "metadata", "application/warc-fields", metadata, concurrent_to_field
        )


def _read_archive(archive_uri: str) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(archive_uri)
    with filesystem.open_input_file(path) as source:
        for offset, length, content in _iter_gzip_members(source):
            location = {"archive": archive_uri, "offset": offset, "length": length}
            yield from (
                [{"record_type": DAMAGED, "place": location}]
                if content is None
                else _parse_records(content, location)
            )


def _iter_gzip_members(
    source: pa.NativeFile,
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield the offset, length and content of each gzip member. Content is ``None`` for corrupt byte ranges."""
    offset, size, lookahead = 0, source.size(), b""
    while offset < size:
        decompressor = zlib.decompressobj(_GZIP)
        parts = []
        try:
            while not decompressor.eof and (
                chunk := lookahead or source.read(_CHUNK_BYTES)
            ):
                lookahead = b""
                parts.append(decompressor.decompress(chunk))
        except zlib.error:
            parts.clear()
        lookahead = decompressor.unused_data if decompressor.eof else b""
        end = (
            source.tell() - len(lookahead)
            if decompressor.eof
            else source.seek(_find_next_gzip_member(source, offset + 1))
        )
        yield offset, end - offset, b"".join(parts) if decompressor.eof else None
        offset = end


def _find_next_gzip_member(source: pa.NativeFile, start: int) -> int:
    for offset in range(start, source.size(), _CHUNK_BYTES):
        if (
            magic_index := source.read_at(_CHUNK_BYTES + len(_GZIP_MAGIC), offset).find(
                _GZIP_MAGIC
            )
        ) >= 0:
            return offset + magic_index
    return source.size()


def _parse_records(content: bytes, location: dict) -> Iterator[dict]:
    """Parse the WARC records in a gzip member, which normally contains just one."""
    end = 0
    while header_match := _RECORD_HEADER_RE.match(content, end):
        header_text = _LINE_CONTINUATION_RE.sub(
            " ", header_match[1].decode(errors="replace")
        )
        field_pairs = [
            (name.lower(), value.rstrip())
            for name, value in _HEADER_FIELD_RE.findall(header_text)
        ]
        fields = dict(field_pairs)
        start = header_match.end()
        length = fields.get("content-length", "")
        if not length.isdecimal() or start + int(length) > len(content):
            break
        record_type = fields.get("warc-type", "").lower()
        end = start + int(length)
        payload_start = end
        if record_type in CAPTURE_TYPES and not fields.get(
            "content-type", ""
        ).startswith("application/http"):
            payload_start = start
        elif record_type in CAPTURE_TYPES and (
            blank_line := _BLANK_LINE_RE.search(content, start, end)
        ):
            payload_start = blank_line.end()
        record = {
            "record_type": record_type,
            "place": {**location, "start": payload_start},
            "record_id": fields.get("warc-record-id"),
            "concurrent_to": [
                value for name, value in field_pairs if name == "warc-concurrent-to"
            ],
            "refers_to": fields.get("warc-refers-to"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "page_id": fields.get("page-id"),
            "message": content[start:payload_start].decode(errors="replace"),
        }
        if record_type in ("response", "resource"):
            digest = hashlib.sha1(memoryview(content)[payload_start:end]).digest()
            record.update(
                payload_bytes=end - payload_start,
                payload_digest=base64.b32encode(digest).decode(),
            )
        yield record
    if content[end:].strip():
        yield {"record_type": DAMAGED, "place": location}


def _read_payloads(
    payload_refs: Iterable[tuple[dict | None, int | None]],
) -> Iterator[bytes | None]:
    for archive_uri, refs in groupby(
        payload_refs, lambda ref: None if ref[1] is None else ref[0]["archive"]
    ):
        if archive_uri is None:
            yield from (None for _ in refs)
            continue
        filesystem, path = _resolve_filesystem(archive_uri)
        with filesystem.open_input_file(path) as source:
            for location, size in refs:
                content = zlib.decompress(
                    source.read_at(location["length"], location["offset"]), _GZIP
                )
                yield content[location["start"] : location["start"] + size]
