"""Assemble WARC records into captures, with one nested row per fetch.

A fetch produces a response or revisit record, plus related request and metadata records. They are linked by
WARC-Concurrent-To IDs, which may point in either direction, chain transitively, and span archives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    md5,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from aerolake.llm.warc_files import CAPTURE_TYPES
from aerolake.operators.frames import union_all
from aerolake.operators.joins import null_safe_join
from aerolake.session import stage, stage_counting

RELATED_RECORD_TYPES = ("request", "metadata")
RECORDS_PER_ROW = 1_000

_PAYLOAD_COLUMNS = ["payload_bytes", "payload_digest", "place"]


def assemble_captures(
    records_df: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group the output of :func:`aerolake.llm.warc_files.read_records` into one row per capture.

    Each row has the capture's ``record_id``, ``record_type``, ``url``, ``date``, ``page_id`` and ``http_head``, plus
    ``requests`` and ``metadata`` arrays sorted by record ID. For a revisit, ``original`` identifies the referenced
    response, which also supplies ``payload_bytes``, ``payload_digest`` and ``place``; all of these are null if
    that response is missing.

    Records are deduplicated by ID, falling back to ``place`` if there is none. An orphaned request or metadata
    record gets its own row with a null ``record_type``; one that references several captures appears in each.
    Other record types and columns are ignored. A capture with more than ``records_per_row`` related records is
    split across multiple rows, numbered from 0 in ``part``.
    """
    keyed_df = records_df.filter(
        col("record_type").isin(*CAPTURE_TYPES, *RELATED_RECORD_TYPES)
    ).select(
        _key(coalesce("record_id", to_json("place"))).alias("key"),
        transform("concurrent_to", _key).alias("linked"),
        _key(col("refers_to")).alias("original_key"),
        *(
            "record_id",
            "record_type",
            "url",
            "date",
            "page_id",
            "message",
            *_PAYLOAD_COLUMNS,
        ),
    )
    keyed_df = stage(keyed_df)
    is_capture = col("record_type").isin(*CAPTURE_TYPES)
    captures_df = keyed_df.filter(is_capture)
    related_df = keyed_df.filter(~is_capture)
    related_record = struct("record_type", "record_id", "url", "date", "message").alias(
        "companion"
    )
    memberships_df = _split_large_captures(
        _link_records_to_captures(keyed_df, captures_df, related_df), records_per_row
    )
    linked_df = null_safe_join(
        related_df.select("key", related_record), memberships_df, ["key"], "left"
    ).selectExpr(
        "coalesce(capture_key, key) AS key", "zeroifnull(part) AS part", "companion"
    )
    max_part_df = (
        memberships_df.filter("part > 0")
        .groupBy("capture_key")
        .max("part")
        .toDF("key", "last")
    )
    capture_parts_df = null_safe_join(
        _resolve_revisits(captures_df), stage(max_part_df), ["key"], "left"
    ).selectExpr("key", "explode(sequence(0, zeroifnull(last))) AS part", "capture")
    grouped = union_all([capture_parts_df, linked_df]).groupBy("key", "part")
    grouped = grouped.agg(
        F.min("capture").alias("capture"),
        sort_array(collect_set("companion")).alias("companions"),
    )

    def filter_by_type(record_type: str) -> Column:
        matching_records = F.filter(
            "companions", lambda record: record["record_type"] == record_type
        )
        return transform(
            matching_records, lambda record: record.dropFields("record_type")
        )

    related_cols = filter_by_type("request").alias("requests"), filter_by_type(
        "metadata"
    ).alias("metadata")
    return grouped.select("capture.*", *related_cols, "part")


def _key(record_id: Column) -> Column:
    """Hash a record ID to a compact 16-byte join key."""
    return unhex(md5(record_id))


def _link_records_to_captures(
    records_df: DataFrame, captures_df: DataFrame, related_df: DataFrame
) -> DataFrame:
    """Return ``(key, capture_key)`` pairs mapping each related record to its nearest captures by breadth-first search.

    Each iteration follows one more link, only for records that are still unmatched. One iteration is usually enough.
    """
    directed_edges_df = records_df.select("key", explode("linked").alias("other_key"))
    edges_df = directed_edges_df.union(directed_edges_df.select("other_key", "key"))
    unmatched_df = related_df.select("key")
    frontier_df = captures_df.selectExpr("key AS other_key", "key AS capture_key")
    matched_dfs = []
    while True:
        candidates_df = null_safe_join(
            null_safe_join(edges_df, frontier_df.distinct(), ["other_key"]),
            unmatched_df.distinct(),
            ["key"],
            "left_semi",
        )
        matched_df, count = stage_counting(
            candidates_df.select("key", "capture_key").distinct()
        )
        matched_dfs.append(matched_df)
        frontier_df = matched_df.groupBy(col("key").alias("other_key")).agg(
            F.min("capture_key").alias("capture_key")
        )
        if count:
            unmatched_df, count = stage_counting(
                null_safe_join(
                    unmatched_df,
                    frontier_df.selectExpr("other_key AS key"),
                    ["key"],
                    "left_anti",
                )
            )
        if not count:
            return union_all(matched_dfs)


def _split_large_captures(memberships_df: DataFrame, records_per_row: int) -> DataFrame:
    part_counts_df = memberships_df.groupBy("capture_key").agg(
        ceil(F.count("*") / records_per_row).alias("parts")
    )
    joined_df = null_safe_join(
        memberships_df,
        stage(part_counts_df.filter("parts > 1")),
        ["capture_key"],
        "left",
    )
    return joined_df.selectExpr(
        "key", "capture_key", "int(pmod(xxhash64(key), coalesce(parts, 1))) AS part"
    )


def _resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Return ``(key, capture)`` rows, taking each revisit's payload columns from the response it references."""
    responses_df = captures_df.filter("record_type != 'revisit'")
    revisits_df = captures_df.filter("record_type = 'revisit'")
    original_payload = F.min(
        struct(struct("record_id", "page_id").alias("original"), *_PAYLOAD_COLUMNS)
    ).alias("found")
    referenced_keys_df = stage(revisits_df.selectExpr("original_key AS key").distinct())
    originals_df = (
        null_safe_join(responses_df, referenced_keys_df, ["key"], "left_semi")
        .groupBy(col("key").alias("original_key"))
        .agg(original_payload)
    )
    resolved_df = null_safe_join(
        revisits_df.drop(*_PAYLOAD_COLUMNS), originals_df, ["original_key"], "left"
    ).select("*", "found.*")
    capture_cols = [
        "record_id",
        "record_type",
        "url",
        "date",
        "page_id",
        col("message").alias("http_head"),
    ]
    return union_all([responses_df, resolved_df]).select(
        "key", struct(*capture_cols, "original", *_PAYLOAD_COLUMNS).alias("capture")
    )
