"""Tests that WARC payloads round-trip byte for byte and records are grouped into captures regardless of link direction."""

import base64
import gzip
import hashlib
from random import Random

import pytest

from aerolake.llm.warc_captures import assemble_captures
from aerolake.llm.warc_files import read_records, with_payloads, write_archives
from tests.support.compare import values
from tests.support.rows import at, make_df_from_tuples

FETCH_SCHEMA = "page_id long, url string, fetched_at timestamp, payload binary, request string, metadata string, digest int"


def make_warc_record(record_type, record_id, *concurrent_ids, block=b"", fields=""):
    """Build a gzipped WARC record as a third-party crawler might write it."""
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{fields}" + (
        f"WARC-Record-ID: <{record_id}>\r\n" if record_id else ""
    )
    header += "".join(
        f"WARC-Concurrent-To:\r\n <{concurrent_id}>\r\n"
        for concurrent_id in concurrent_ids
    )
    return gzip.compress(
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def write_and_read_archives(spark, archive_dir, *archives):
    for index, records in enumerate(archives):
        (archive_dir / f"crawl {index}.warc.gz").write_bytes(b"".join(records))
    return read_records(spark, str(archive_dir))


def outline(capture):
    record_lists = capture.requests, capture.metadata
    record_ids = (
        " ".join((row.record_id or "?").strip("<>") for row in rows)
        for rows in record_lists
    )
    return (capture.record_id or "").strip("<>"), *record_ids


def test_pages_round_trip_through_archives(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Pacific/Chatham")
    warc_like_payload = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x1f\x8b\x08\xff"
    payloads = {
        1: b"same",
        9: b"same",
        4: b"same",
        None: b"same",
        2: None,
        3: b"",
        5: warc_like_payload,
    }
    payloads |= {6: "空港".encode(), 7: Random(0).randbytes(300_000)}
    rows = [
        (
            page_id,
            f"http://a.example/{page_id}\r\nx",
            at(0.25),
            body,
            "GET /",
            "via: é",
            0,
        )
        for page_id, body in payloads.items()
    ]
    fetches_df = make_df_from_tuples(
        spark, [*rows, rows[1], (8, None, None, b"bare", None, None, 0)], FETCH_SCHEMA
    ).coalesce(2)
    archive_dir = tmp_path / "crawl 100%"
    write_archives(fetches_df, str(archive_dir), max_archive_bytes=2000)
    assert len(list(archive_dir.glob("*.warc.gz"))) > 2
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.glob("*.warc.gz")
    )

    captures = (
        with_payloads(assemble_captures(read_records(spark, str(archive_dir))))
        .toArrow()
        .to_pylist()
    )
    by_page_id = {capture["page_id"]: capture for capture in captures}
    assert len(captures) == len(by_page_id) == len(payloads) + 1
    for page_id, body in payloads.items():
        capture, body, original_page_id = (
            by_page_id[page_id],
            body or b"",
            {1: 9, 4: 9, None: 9, 2: 3}.get(page_id),
        )
        assert (capture["payload"], capture["payload_bytes"]) == (body, len(body))
        assert (
            capture["payload_digest"]
            == base64.b32encode(hashlib.sha1(body).digest()).decode()
        )
        assert capture["record_type"] == ("revisit" if original_page_id else "response")
        assert (capture["original"] or {}).get("page_id") == original_page_id
        assert (capture["url"], capture["date"]) == (
            f"http://a.example/{page_id}%0D%0Ax",
            at(0.25),
        )
        assert [
            row["message"] for row in capture["requests"] + capture["metadata"]
        ] == ["GET /", "via: é"]
    assert (
        by_page_id[8]["url"],
        by_page_id[8]["date"].year,
        by_page_id[8]["requests"],
        by_page_id[8]["metadata"],
    ) == ("", 1970, [], [])
    with pytest.raises(FileExistsError):
        write_archives(fetches_df, str(archive_dir))


def test_resolves_links_bidirectionally_and_transitively_across_archives(
    spark, tmp_path
):
    first_archive = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record("response", "r1", "q1", block=b"one"),
        make_warc_record("response", "r2", block=b"two"),
        make_warc_record("request", "lost", "nowhere"),
        make_warc_record("metadata", None, "r2"),
    ]
    second_archive = [
        make_warc_record("metadata", "m1", "q1"),
        make_warc_record("metadata", "m2", "m1"),
        make_warc_record("metadata", "both", "r1", "r2"),
        *[make_warc_record("request", "q2", "r2")] * 2,
        make_warc_record("response", "r2", block=b"two"),
        make_warc_record("revisit", "v", fields="WARC-Refers-To: <gone>\r\n"),
    ]
    captures = assemble_captures(
        write_and_read_archives(spark, tmp_path, first_archive, second_archive)
    ).collect()
    expected = [
        ("", "lost", ""),
        ("r1", "q1", "both m1 m2"),
        ("r2", "q2", "? both"),
        ("v", "", ""),
    ]
    assert sorted(map(outline, captures)) == expected
    assert {outline(row)[0]: row.payload_bytes for row in captures} == {
        "": None,
        "r1": 3,
        "r2": 3,
        "v": None,
    }


def test_splits_large_capture_across_rows(spark, tmp_path):
    records = [
        make_warc_record("response", "hub"),
        *(make_warc_record("metadata", f"m{n}", "hub") for n in range(200)),
    ]
    captures = assemble_captures(
        write_and_read_archives(spark, tmp_path, records), records_per_row=20
    ).collect()
    assert sorted((row.record_id, row.part) for row in captures) == [
        ("<hub>", part) for part in range(10)
    ]
    assert sorted(
        row.record_id for part in captures for row in part.metadata
    ) == sorted(f"<m{n}>" for n in range(200))


def test_corrupt_record_does_not_affect_other_records(spark, tmp_path):
    # Build synthetic corrupt archives.
    a, b, c = (
        make_warc_record("response", record_id, block=Random(0).randbytes(40_000))
        for record_id in "abc"
    )
    corrupt_record = b[:50] + bytes(9) + b[59:]
    multi_record_member = gzip.compress(
        gzip.decompress(
            make_warc_record("request", "d") + make_warc_record("request", "e")
        )
        + b"WARC/1.0\r\n"
    )
    records_df = write_and_read_archives(
        spark, tmp_path, [a, corrupt_record, c, a[:-20]], [multi_record_member], []
    )
    assert values(records_df, "record_id") == [
        "<a>",
        "<c>",
        "<d>",
        "<e>",
        None,
        None,
        None,
    ]
    assert values(records_df.filter("record_type = 'damaged'"), "place.offset") == [
        0,
        len(a),
        len(a + b + c),
    ]
