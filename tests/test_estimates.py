"""Tests that approximate results stay within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from aerolake.functions.labels import CATEGORY_CODES, UNKNOWN
from aerolake.operators.sketches import build_bloom_filter, probe_bloom_filter
from aerolake.plans import estimates
from aerolake.schemas import AIRPORT_SCHEMA
from tests.support.compare import values
from tests.support.rows import at, make_df, write_data_folder


def test_rolling_distinct_counts_are_within_five_percent(spark, odd_rows, tmp_path):
    rng = Random(0)
    deliveries = odd_rows["airport_documents"] + [
        {
            "received_at": at(rng.randrange(45 * 86_400)),
            "doc": {"_id": str(rng.randrange(40_000))},
        }
        for _ in range(60_000)
    ]
    ids_by_day = defaultdict(set)
    for row in deliveries:
        if (airport_id := (row["doc"] or {}).get("_id")) is not None:
            ids_by_day[row["received_at"].date()].add(airport_id)

    rows = values(
        estimates.approx_rolling_distinct(
            spark, write_data_folder(tmp_path, airport_documents=deliveries)
        )
    )
    assert [day for day, *_ in rows] == sorted(ids_by_day)
    for day, daily_count, rolling_count in rows:
        window_ids = set().union(
            *(ids_by_day.get(day - timedelta(days_ago), ()) for days_ago in range(30))
        )
        assert (daily_count, rolling_count) == pytest.approx(
            (len(ids_by_day[day]), len(window_ids)), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, odd_rows):
    rng = Random(0)
    bulk_rows = [
        {"airport_type": rng.randrange(9), "elevation_meters": rng.randrange(10**6) / 4}
        for _ in range(60_000)
    ]
    airports = odd_rows["airports"] + bulk_rows
    labels = {code: label for label, codes in CATEGORY_CODES.items() for code in codes}
    groups = defaultdict(list)
    for row in airports:
        if row["elevation_meters"] is not None and math.isfinite(
            row["elevation_meters"]
        ):
            for group in ("all", labels.get(row["airport_type"], UNKNOWN)):
                bisect.insort(groups[group], row["elevation_meters"])

    rows = values(
        estimates.estimate_elevation_quantiles(make_df(spark, airports, AIRPORT_SCHEMA))
    )
    assert [row[:2] for row in rows] == [
        (group, n) for group in sorted(groups) for n in estimates.PERCENTILES
    ]
    for group, percentile, count, elevation in rows:
        min_rank = bisect.bisect_left(groups[group], elevation) + 1
        max_rank = bisect.bisect_right(groups[group], elevation)
        tolerance = 0.005 * count + 1
        assert count == len(groups[group]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_finds_frequent_editors_in_high_cardinality_column(spark):
    counts = {"robot": 33_000, "": 1000, "Robot": 1000, "almost": 499, None: 5000}
    editors = [*Counter(counts).elements(), *(f"user{n}" for n in range(64_501))]
    Random(0).shuffle(editors)
    actual_df = estimates.find_frequent_values(
        make_df(spark, [{"updated_by": name} for name in editors], AIRPORT_SCHEMA),
        "updated_by",
    )
    assert values(actual_df) == [
        (name, pytest.approx(counts[name], abs=500), 100_000)
        for name in ("", "Robot", "robot")
    ]


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(100_000).selectExpr("hex(id) AS key", "id % 2 = 0 AS stored")
    bloom_df = build_bloom_filter(ids_df.union(ids_df).filter("stored"), "key")
    confusion_matrix = Counter(
        values(probe_bloom_filter(ids_df, "key", bloom_df, "maybe"), "stored", "maybe")
    )
    assert confusion_matrix[True, True] == 50_000
    assert confusion_matrix[False, False] >= 0.98 * 50_000
    assert 8 * sum(map(len, values(bloom_df, "words"))) <= 3 * 50_000


def test_known_id_filter_handles_edge_case_ids(spark, odd_dir, odd_rows):
    stored_ids = {row["airport_id"] for row in odd_rows["airports"]}
    incoming_counts = Counter(
        row["airport_id"]
        for row in odd_rows["airport_batches"]
        if row["airport_id"] is not None
    )
    rows = estimates.approx_known_id_filter(spark, odd_dir).collect()
    flagged_ids = {row.airport_id for row in rows if row.maybe_stored}
    assert {row.airport_id: row.deliveries for row in rows} == incoming_counts
    assert flagged_ids >= stored_ids & incoming_counts.keys()
    assert len(flagged_ids - stored_ids) <= 5
