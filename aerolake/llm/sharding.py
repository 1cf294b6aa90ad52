"""Uniform random shuffle into exactly sized shards, using only built-in Spark functions.

Each partition permutes its rows locally. A communication matrix, sampled from the hypergeometric distribution it
would follow under a global random permutation, determines how many rows go to each shard. Rows are exchanged once,
and each shard permutes the rows it receives (Gustedt, "Efficient Sampling of Random Permutations", 2008).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    ceil,
    col,
    expr,
    floor,
    getbit,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from aerolake.operators.frames import ROW_INDEX_IN_PARTITION
from aerolake.session import stage

# Sampling one row of the matrix is quadratic in the number of shards.
MAX_SHARDS = 2**12
# Cap both broadcasts at about 64 MB each: the matrix (in cells) and the segment offsets of all shards (in rows).
MAX_MATRIX_CELLS = 2**23
MAX_SEGMENTS = 2**20
_ROWS_PER_SEGMENT = 128
# Beyond this many standard deviations, the hypergeometric tail probability is negligible in double precision.
_SAMPLING_RADIUS = 10


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based position within its shard.

    All row permutations are equally likely. Shard sizes differ by at most one, with the larger shards first.
    The result is deterministic for a given seed and input partitioning.

    Column values are never inspected, so nulls, ties and duplicates need no special handling and there is no key skew.
    Existing ``shard`` and ``slot`` columns are replaced. With fewer rows than shards, the trailing shards are empty.
    """
    if not 0 < num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be 1 to {MAX_SHARDS}")
    alias_to_name = {
        f"c{i}": name
        for i, name in enumerate(df.columns)
        if name.lower() not in ("shard", "slot")
    }
    aliased_df = df.toDF(*(f"c{i}" for i in range(len(df.columns)))).select(
        *alias_to_name
    )

    # Materialize the local order so that it no longer depends on the executors or the input splits.
    permuted_df = stage(
        _permute_locally(aliased_df.coalesce(MAX_MATRIX_CELLS // num_shards), seed)
    )
    senders_df = stage(permuted_df.groupBy("sender").agg(F.count("*").alias("rows")))
    total_rows, max_sender = senders_df.agg(
        zeroifnull(F.sum("rows")), zeroifnull(F.max("sender"))
    ).first()
    matrix_df = stage(
        sample_communication_matrix(
            senders_df, total_rows, max_sender, num_shards, seed
        )
    )
    num_segments = min(
        max(math.ceil(total_rows / num_shards / _ROWS_PER_SEGMENT), 1),
        MAX_SEGMENTS // num_shards,
    )
    sharded_df = _permute_shards(
        _assign_shards(permuted_df, matrix_df, num_shards), num_segments, seed
    )
    return sharded_df.select(
        *(col(alias).alias(name) for alias, name in alias_to_name.items()),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    senders_df: DataFrame, total_rows: int, max_sender: int, num_shards: int, seed: int
) -> DataFrame:
    """Return ``(sender, quota)``, each sender's row count per shard, from ``(sender, rows)`` summing to ``total_rows``.

    The sender range is bisected recursively. At each step, a multivariate hypergeometric sample splits the range's
    per-shard quota between its two halves. All ranges at the same level are sampled in parallel.
    """
    spark = senders_df.sparkSession
    sizes_sql = f"transform(sequence(0, {num_shards - 1}), shard -> {total_rows // num_shards}L + int(shard < {total_rows % num_shards}))"
    nodes_df = spark.range(1, numPartitions=1).selectExpr(
        "int(id) AS node", f"{sizes_sql} AS quota"
    )
    for level in reversed(range(max_sender.bit_length())):
        in_lower_half = getbit("sender", lit(level)) == 0
        node_counts_df = senders_df.groupBy(
            shiftright("sender", level + 1).alias("node")
        ).agg(
            F.sum("rows").alias("rows"),
            zeroifnull(F.sum(when(in_lower_half, col("rows")))).alias("lower_rows"),
        )
        bits = _random_bits(seed, f"split {level}", "node")
        lower_quota = _split_quota(col("quota"), col("rows"), col("lower_rows"), bits)
        split_df = nodes_df.join(node_counts_df, "node").select(
            "node", "quota", lower_quota.alias("lower")
        )
        upper_quota_sql = "zip_with(quota, lower, (whole, part) -> whole - part)"
        nodes_df = split_df.selectExpr(
            f"stack(2, 2 * node, lower, 2 * node + 1, {upper_quota_sql}) AS (node, quota)"
        )
    return nodes_df.toDF("sender", "quota")


def sample_hypergeometric(
    ngood: Column, nbad: Column, draws: Column, bits: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement; ``bits`` is a random bigint.

    Uses weighted reservoir sampling: each outcome replaces the current choice with its share of the cumulative weight.
    This only needs the ratio of successive probabilities, so it does not overflow for any population size.
    """
    population = (ngood + nbad).cast("double")
    success_prob = try_divide(ngood, population)
    mean = zeroifnull(draws * success_prob)
    stddev = sqrt(
        zeroifnull(
            mean * (1 - success_prob) * try_divide(population - draws, population - 1)
        )
    )
    radius = _SAMPLING_RADIUS * (stddev + 2)
    lower_bound = greatest(lit(0), draws - nbad, floor(mean - radius))
    upper_bound = least(ngood, draws, ceil(mean + radius))

    def update_reservoir(state: Column, k: Column) -> Column:
        prev_prob_ratio = try_divide(
            1.0 * k * (nbad - draws + k), 1.0 * (ngood - k + 1) * (draws - k + 1)
        )
        odds = state["odds"] * prev_prob_ratio + 1
        uniform = shiftrightunsigned(xxhash64(bits, k), 11) / float(2**53)
        return struct(
            when(uniform * odds < 1, k).otherwise(state["choice"]).alias("choice"),
            odds.alias("odds"),
        )

    initial_state = struct(lower_bound.alias("choice"), lit(0.0).alias("odds"))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def _split_quota(quota: Column, total: Column, draws: Column, bits: Column) -> Column:
    """Sample how many of ``draws`` rows come from each entry of ``quota`` (multivariate hypergeometric)."""

    def sample_entry(state: Column, ngood: Column) -> Column:
        def update_state(count: Column) -> Column:
            return _draw_state(
                state["rest"] - ngood,
                state["wanted"] - count,
                array_append(state["taken"], count),
            )

        count = sample_hypergeometric(
            ngood,
            state["rest"] - ngood,
            state["wanted"],
            xxhash64(bits, size(state["taken"])),
        )
        # Wrap the sample in an array so it is evaluated once, even though the next state references it repeatedly.
        return transform(array(count), update_state)[0]

    return aggregate(
        quota, _draw_state(total, draws, array().cast("array<bigint>")), sample_entry
    )["taken"]


def _draw_state(
    remaining_rows: Column, remaining_draws: Column, sampled_counts: Column
) -> Column:
    return struct(
        remaining_rows.alias("rest"),
        remaining_draws.alias("wanted"),
        sampled_counts.alias("taken"),
    )


def _random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    return xxhash64(lit(f"{seed} {salt}"), *key_cols)


def _permute_locally(df: DataFrame, seed: int) -> DataFrame:
    """Add ``sender``, the row's partition ID, and ``place``, its index in a random permutation of that partition."""
    sort_key = _random_bits(seed, "send", monotonically_increasing_id())
    permuted_df = df.withColumn("lot", sort_key).sortWithinPartitions("lot").drop("lot")
    return permuted_df.selectExpr(
        "*", "spark_partition_id() AS sender", f"{ROW_INDEX_IN_PARTITION} AS place"
    )


def _assign_shards(
    permuted_df: DataFrame, matrix_df: DataFrame, num_shards: int
) -> DataFrame:
    """Add ``shard`` by binary search on cumulative quotas: a sender's first rows go to shard 0, the next to 1, etc."""
    prefix_sum_sql = "aggregate(quota, array(0L), (starts, rows) -> array_append(starts, element_at(starts, -1) + rows))"
    offsets_df = matrix_df.selectExpr("sender", f"{prefix_sum_sql} AS starts")
    df = permuted_df.join(broadcast(offsets_df), "sender").withColumn("shard", lit(0))
    for bit in reversed(range((num_shards - 1).bit_length())):
        df = df.withColumn(
            "shard",
            expr(f"shard + if(get(starts, shard + {2**bit}) <= place, {2**bit}, 0)"),
        )
    return df.drop("starts")


def _permute_shards(sharded_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add ``slot``. A shard may be too large for one task, so it is split into random segments sorted separately."""
    sort_key = _random_bits(seed, "receive", "sender", "place")
    segmented_df = sharded_df.withColumns(
        {"lot": sort_key, "segment": pmod(sort_key, num_segments)}
    )
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes_df = segmented_df.groupBy("shard", "segment").count()
    offsets_df = sizes_df.select(
        "shard",
        "segment",
        zeroifnull(F.sum("count").over(preceding_window)).alias("first_slot"),
    )
    rank = row_number().over(
        Window.partitionBy("shard", "segment").orderBy("lot", "sender", "place")
    )
    ranked_df = segmented_df.withColumn("rank", rank).join(
        broadcast(stage(offsets_df)), ["shard", "segment"]
    )
    return ranked_df.withColumn("slot", col("first_slot") + col("rank") - 1)
