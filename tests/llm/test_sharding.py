"""Tests that shards have exact sizes, contain every row once and follow a uniform random permutation."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from aerolake.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.compare import assert_same_rows, get_physical_plan, values
from tests.support.rows import make_df_from_tuples


def draws(spark, num_good, num_bad, sample_size, num_trials):
    param_cols = (
        lit(param).cast("bigint") for param in (num_good, num_bad, sample_size)
    )
    return values(
        spark.range(num_trials).select(
            sample_hypergeometric(*param_cols, xxhash64("id")).alias("good")
        )
    )


@pytest.mark.parametrize(
    ("good", "bad", "taken"),
    [(7, 13, 9), (5, 2, 6), (0, 4, 2), (3, 0, 3), (0, 0, 0), (1, 0, 1)],
)
def test_small_samples_follow_hypergeometric_distribution(spark, good, bad, taken):
    observed_counts = Counter(draws(spark, good, bad, taken, 20_000))
    num_trials = 20_000
    for k in range(taken + 1):
        probability = (
            math.comb(good, k)
            * math.comb(bad, taken - k)
            / math.comb(good + bad, taken)
        )
        assert abs(
            observed_counts.pop(k, 0) - num_trials * probability
        ) <= 4.5 * math.sqrt(num_trials * probability * (1 - probability))
    assert not observed_counts


def test_samples_from_trillions_of_rows_have_expected_mean_and_stddev(spark):
    samples = draws(spark, 10**12, 3 * 10**12, 10**6, 400)
    expected_stddev = math.sqrt(10**6 * 0.25 * 0.75)
    assert np.mean(samples) == pytest.approx(250_000, abs=expected_stddev / 5)
    assert np.std(samples) == pytest.approx(expected_stddev, rel=0.15)


def test_communication_matrix_has_exact_marginals_with_missing_senders(spark):
    row_counts = {0: 5, 3: 1000, 4: 1, 12: 77}
    matrix_df = sample_communication_matrix(
        make_df_from_tuples(spark, row_counts.items(), "sender int, rows bigint"),
        1083,
        12,
        10,
        seed=1,
    )
    quotas = {sender: quota for sender, quota in matrix_df.collect() if any(quota)}
    assert {sender: sum(quota) for sender, quota in quotas.items()} == row_counts
    assert np.sum(list(quotas.values()), axis=0).tolist() == [109] * 3 + [108] * 7


def test_shuffle_is_uniform_and_deterministic_per_seed(spark, tmp_path):
    df = spark.range(7003, numPartitions=5)
    sharded_df = shuffle_into_shards(df, 7, seed=3)
    plan = get_physical_plan(sharded_df)
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )
    assignments = values(sharded_df, "shard", "slot", "id")
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(7) for slot in range(1000 + (shard < 3))
    ]
    permutation = np.array([row[2] for row in assignments])
    assert sorted(permutation) == list(range(7003))
    bin_counts = np.histogram2d(np.arange(7003), permutation, bins=20)[0]
    assert (
        (bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()
    ).sum() == pytest.approx(19**2, rel=0.3)
    assert np.mean(np.diff(permutation) > 0) == pytest.approx(0.5, abs=0.02)
    assert (
        values(shuffle_into_shards(df, 7, seed=4), "shard", "slot", "id") != assignments
    )

    write_shards(shuffle_into_shards(df, 7, seed=3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ] == permutation.tolist()


@pytest.mark.parametrize("shards", [1, 40])
def test_preserves_edge_case_rows_and_columns(spark, shards):
    docs_df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    sharded_df = shuffle_into_shards(docs_df.withColumn("slot", lit("old")), shards)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)
    assert values(sharded_df, "shard", "slot") == sorted(
        divmod(n, shards)[::-1] for n in range(2 * len(EDGE_CASE_TEXTS))
    )
