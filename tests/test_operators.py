"""Tests for the generic operators against plain Python, with thresholds low enough to exercise the hot-key paths."""

from collections import defaultdict
from datetime import timedelta
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import arrays_overlap, col, desc

from aerolake.operators import joins
from aerolake.operators.frames import repeat_rows
from aerolake.operators.fuzzy import edit_signatures
from aerolake.operators.graphs import connected_components
from aerolake.operators.medians import exact_median
from aerolake.operators.ordered import (
    max_before,
    number_rows,
    previous_value,
    scan_in_order,
    sum_before,
)
from aerolake.operators.sessions import label_sessions
from aerolake.operators.skew import block_join
from tests.support.compare import (
    assert_same_rows,
    breadth_first_search,
    get_physical_plan,
    values,
)
from tests.support.rows import at, make_df_from_tuples


@pytest.fixture(scope="module")
def skewed():
    """Return ``(key, step, value)`` rows ordered by step. The "hot" and null keys each cover about a third of them."""
    rng = Random(0)
    keys = (rng.choice(["hot", None, str(rng.randrange(40))]) for _ in range(900))
    return [
        (key, step, rng.choice([None, rng.randrange(step + 9)]))
        for step, key in enumerate(keys)
    ]


@pytest.mark.parametrize(
    ("keys", "hot_rows"), [(["key"], 900), (["key"], 500), (["key"], 50), ([], 50)]
)
def test_ordered_scan_matches_reference_for_hot_and_regular_keys(
    spark, skewed, keys, hot_rows
):
    expected, history = [], defaultdict(list)
    for key, step, value in skewed:
        preceding = history[key if keys else None]
        non_null = [prev_value for _, prev_value in preceding if prev_value is not None]
        expected.append(
            (
                step,
                preceding[-1][0] if preceding else None,
                max(non_null, default=None),
                sum(non_null),
            )
        )
        preceding.append((step, value))
    df = make_df_from_tuples(
        spark, skewed, "key string, step int, value int"
    ).repartition(5)
    step, value = col("step"), col("value")
    aggregates = {
        "last": previous_value(step),
        "top": max_before(value),
        "sum": sum_before(value),
    }
    assert (
        values(
            scan_in_order(df, keys, ["step"], hot_rows, **aggregates),
            "step",
            *aggregates,
        )
        == expected
    )


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, total = number_rows(spark.range(1000), [desc("id")], "place")
    assert (total, values(numbered_df)) == (1000, [(n, 1000 - n) for n in range(1000)])


def test_medians_are_exact(spark, skewed):
    groups = defaultdict(list)
    for key, _, value in skewed:
        if value is not None:
            groups[key].append(value)
    medians = exact_median(
        make_df_from_tuples(spark, skewed, "key string, step int, value int"),
        ["key"],
        "value",
        "median",
    )
    assert dict(values(medians)) == {
        key: median(group_values) for key, group_values in groups.items()
    }


def test_salted_join_matches_inner_join(spark):
    left = spark.range(150).selectExpr(
        "if(id % 3 = 0, 0, id % 20) AS key", "id div 7 AS mine"
    )
    right = spark.range(90).selectExpr(
        "if(id < 60, id % 2, id - 50) AS key", "id div 7 AS yours"
    )
    assert_same_rows(
        block_join(left, right, "key", block_rows=8), left.join(right, "key")
    )


def test_null_safe_join_supports_aqe_skew_handling(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 = 0, id, NULL) AS key"
    )
    joined_df = joins.null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("broadcast_bytes", "kept"), [(1000, 10), (100, 50)])
def test_prunes_only_when_batch_fits_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes, kept
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert (
        joins.prune_by_batch_keys(spark.range(50), spark.range(10), ["id"]).count()
        == kept
    )


def test_repeat_rows_emits_all_copies_for_large_counts(spark):
    df = make_df_from_tuples(
        spark, [(None,), (-1,), (0,), (1,), (20_000,), (20_001,)], "times int"
    )
    assert values(repeat_rows(df, "times", "n")) == [
        (k, n + 1) for k in (1, 20_000, 20_001) for n in range(k)
    ]


def test_session_gap_is_inclusive(spark):
    seconds = (-60, 0, 59, 119, 179.000001, 180, 500)
    events = make_df_from_tuples(
        spark, [(None, at(second)) for second in seconds], "key string, time timestamp"
    )
    sessions = (
        label_sessions(events, ["key"], "time", timedelta(seconds=60))
        .groupBy("started_at")
        .count()
    )
    assert [size for _, size in values(sessions)] == [4, 2, 1]


def test_strings_within_edit_distance_two_share_a_signature(spark):
    rng, alphabet = Random(0), "abcdefghij é空🛫"

    def apply_random_edit(text):
        index = rng.randrange(len(text) + 1)
        return (
            text[:index]
            + rng.choice(["", rng.choice(alphabet)])
            + text[index + rng.randrange(2) :]
        )

    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 30))) for _ in range(3000)
    ]
    rows = [
        (text, apply_random_edit(apply_random_edit(text)), other)
        for text, other in zip(texts, reversed(texts))
    ]
    df = make_df_from_tuples(spark, rows, "text string, near string, far string")
    overlaps = {
        name: arrays_overlap(edit_signatures("text", 2), edit_signatures(name, 2))
        for name in ("near", "far")
    }
    assert df.filter(overlaps["near"]).count() == len(texts)
    assert df.filter("length(text) > 15").filter(overlaps["far"]).count() < 0.02 * len(
        texts
    )


def make_mixed_graph_edges():
    """Return the edges of a long path, a star and a sparse random graph, with shuffled node IDs."""
    rng = Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(401, 700)]
    edges += [(rng.randrange(700, 1200), rng.randrange(700, 1200)) for _ in range(300)]
    node_ids = rng.sample(range(1200), 1200)
    return rng.sample(
        [(node_ids[a], node_ids[b]) for a, b in edges if a != b] * 2,
        2 * sum(a != b for a, b in edges),
    )


@pytest.mark.parametrize("block_edges", [50, 100_000])
def test_connected_components_handles_long_paths(spark, configure, block_edges):
    edges = make_mixed_graph_edges()
    edges_df = make_df_from_tuples(spark, edges, "node bigint, other_node bigint")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    groups = defaultdict(list)
    for node, component in values(
        connected_components(edges_df, block_edges), "node", "component"
    ):
        groups[component].append(node)
    symmetric_edges = edges + [(b, a) for a, b in edges]
    assert sum(map(len, groups.values())) == len({node for node, _ in symmetric_edges})
    assert groups == {
        component: sorted(breadth_first_search(symmetric_edges, {component: ""}))
        for component in groups
    }
