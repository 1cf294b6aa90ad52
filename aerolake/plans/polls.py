"""Poll metrics derived from the collector's response log. A poll is one pagination pass over a single feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    when,
    window,
)

from aerolake.functions.times import micros_between
from aerolake.operators.joins import null_safe_join
from aerolake.operators.ordered import previous_value, scan_in_order
from aerolake.plans.collector import judge_responses
from aerolake.session import materialize, stage
from aerolake.sources.tables import read_table

POLL_KEY = ("feed_url", "poll_id")


class Polls(NamedTuple):
    """``summary`` has one row per poll; ``listings`` has the ``airport_id`` and ``version`` of each fetched item."""

    summary: DataFrame
    listings: DataFrame


def read_polls(responses: DataFrame) -> Polls:
    """Aggregate the response log into polls, using the latest usable response for each page.

    A poll is complete if it has every page from 1 to the maximum ``total_pages`` reported by those responses.
    """
    payload_expr = "struct(total_pages, total_count, items)"
    pages = stage(
        judge_responses(responses, ("_id", "__v"))
        .groupBy(*POLL_KEY, "page_no")
        .agg(
            count("*").alias("requests"),
            expr("count_if(NOT usable) AS failed_requests"),
            F.min("fetched_at").alias("started_at"),
            expr(
                f"max_by({payload_expr}, struct(fetched_at, request_id)) FILTER (WHERE usable) AS counted"
            ),
        )
        .selectExpr(
            "* EXCEPT (counted)", "counted.*", "array_size(counted.items) AS item_count"
        )
    )
    page_counts = pages.groupBy(*POLL_KEY).agg(F.max("total_pages").alias("last_page"))
    summary = (
        null_safe_join(pages, page_counts, POLL_KEY)
        .groupBy(*POLL_KEY)
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("requests").alias("requests"),
            F.sum("failed_requests").alias("failed_requests"),
            F.max("total_pages").alias("total_pages"),
            F.max("total_count").alias("total_count"),
            expr(
                "count(item_count) FILTER (WHERE page_no BETWEEN 1 AND last_page) AS covered"
            ),
            expr("coalesce(sum(item_count), 0) AS items"),
        )
        .withColumn(
            "missing_pages", expr("int(if(total_pages < 0, 0, total_pages - covered))")
        )
        .withColumn("complete", expr("missing_pages <=> 0"))
    )
    listings = pages.selectExpr(
        *POLL_KEY, "inline(items) AS (airport_id, version)"
    ).filter("airport_id IS NOT NULL")
    return Polls(summary, listings)


def check_completeness(polls: Polls) -> DataFrame:
    """Check each poll against its pagination metadata; fewer distinct ids than items indicates pagination drift."""
    id_counts = polls.listings.groupBy(*POLL_KEY).agg(
        count_distinct("airport_id").alias("distinct_ids")
    )
    metric_columns = (
        "requests",
        "failed_requests",
        "total_pages",
        "total_count",
        "missing_pages",
        "items",
    )
    joined = polls.summary.join(id_counts, list(POLL_KEY), "left")
    return joined.selectExpr(
        *POLL_KEY,
        *metric_columns,
        "coalesce(distinct_ids, 0) AS distinct_ids",
        "complete",
    )


def diff_polls(polls: Polls) -> DataFrame:
    """Return the airports added, removed or changed between consecutive complete polls of each feed."""
    complete_polls = polls.summary.filter("complete").select(*POLL_KEY, "started_at")
    poll_pairs = scan_in_order(
        complete_polls,
        ["feed_url"],
        ["started_at", "poll_id"],
        earlier=previous_value(col("poll_id")),
    )
    # A poll appears in up to two comparisons: once as the later side and once as the earlier side.
    comparison_sides = poll_pairs.filter("earlier IS NOT NULL").selectExpr(
        "feed_url",
        "poll_id AS later",
        "earlier",
        "stack(2, poll_id, true, earlier, false) AS (poll_id, is_later)",
    )
    change_type = (
        when(bool_and("is_later"), "added")
        .when(~bool_or("is_later"), "removed")
        .when(
            expr(
                "NOT max(if(is_later, version, NULL)) <=> max(if(is_later, NULL, version))"
            ),
            "changed",
        )
    )
    return (
        null_safe_join(polls.listings, comparison_sides, POLL_KEY)
        .groupBy("feed_url", "later", "earlier", "airport_id")
        .agg(change_type.alias("change"))
        .filter("change IS NOT NULL")
        .withColumnsRenamed({"later": "poll_id", "earlier": "previous_poll_id"})
    )


def find_delisted_ids(polls: Polls) -> DataFrame:
    """Return ids seen in a complete poll but absent from every feed's latest complete poll, with ``last_listed_at``."""
    complete_polls = materialize(
        polls.summary.filter("complete").select(*POLL_KEY, "started_at")
    )
    latest_polls = complete_polls.groupBy("feed_url").agg(
        expr("max(struct(started_at, poll_id)).poll_id AS latest_poll_id")
    )
    return (
        null_safe_join(
            polls.listings,
            null_safe_join(complete_polls, latest_polls, ["feed_url"]),
            POLL_KEY,
        )
        .groupBy("airport_id")
        .agg(
            F.max("started_at").alias("last_listed_at"),
            expr("bool_or(poll_id = latest_poll_id) AS listed"),
        )
        .filter("NOT listed")
        .drop("listed")
    )


def summarise_hourly_health(responses: DataFrame) -> DataFrame:
    """Aggregate request failures and retry outcomes by the hour in which each page was first requested."""
    metric_conditions = {
        "requests": "true",
        "timeouts": "status_code IS NULL",
        "throttled": "status_code = 429",
        "errors": "status_code NOT IN (200, 429)",
        "bad_bodies": "status_code = 200 AND NOT usable",
    }
    responses_by_page = judge_responses(responses).groupBy(*POLL_KEY, "page_no")
    page_metrics = responses_by_page.agg(
        F.min("fetched_at").alias("asked_at"),
        expr("min(fetched_at) FILTER (WHERE usable) AS answered_at"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in metric_conditions.items()
        ),
    )
    return page_metrics.groupBy(
        window("asked_at", "1 hour")["start"].alias("hour")
    ).agg(
        count("*").alias("pages"),
        *(F.sum(name).alias(name) for name in metric_conditions),
        expr("count_if(answered_at IS NULL) AS lost_pages"),
        F.max(micros_between("asked_at", "answered_at")).alias("longest_wait_micros"),
    )


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each poll for failed requests, missing pages, and skipped or duplicate airports."""
    return check_completeness(read_polls(read_table(spark, data_dir, "api_responses")))


def poll_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airports added, removed or changed between consecutive complete polls of each feed."""
    return diff_polls(read_polls(read_table(spark, data_dir, "api_responses")))


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly API failures and pages still missing after retries, to help tune the rate limit."""
    return summarise_hourly_health(read_table(spark, data_dir, "api_responses"))
