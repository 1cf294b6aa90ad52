"""Mergeable sketches of large sets: HyperLogLog for distinct counts and a Bloom filter for membership tests."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    pmod,
    size,
    when,
    xxhash64,
)

from aerolake.operators.joins import null_safe_join

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_LOG_REGISTERS = 14

# Two bytes per key, and six bits set within one word: about 0.4% false positives.
_KEYS_PER_WORD = 4
_BITS_SET_PER_KEY = 6
_WORDS_PER_BLOCK = 1024


def hll_sketch(column: str) -> Column:
    """Aggregate the non-null values of ``column`` into a HyperLogLog sketch.

    Values are hashed first, because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _LOG_REGISTERS
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter of the non-null keys, as ``(block, words)`` rows.

    The filter is a table rather than a single bit array, so its size is not limited to one machine.
    """
    keys = df.select(key).dropna()
    approx_distinct = keys.agg(hll_sketch_estimate(hll_sketch(key))).first()[0]
    word_count = max(1, math.ceil(approx_distinct / _KEYS_PER_WORD))
    zero_words = df.sparkSession.range(word_count).selectExpr(
        "id AS word_no", "0L AS bits"
    )
    words = zero_words.union(
        keys.select(_word_no(key, word_count), _bloom_bit_mask(key))
    ).groupBy("word_no")
    return (
        words.agg(bit_or("bits").alias("bits"))
        .groupBy(expr(f"word_no div {_WORDS_PER_BLOCK} AS block"))
        .agg(expr("sort_array(collect_list(struct(word_no, bits))).bits AS words"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean ``output_col``, which is false only if the key is definitely not in ``bloom_filter``."""
    word_count = bloom_filter.agg(F.sum(size("words"))).first()[0]
    words = bloom_filter.selectExpr(
        "block", "posexplode(words) AS (place, _word)"
    ).selectExpr(f"block * {_WORDS_PER_BLOCK} + place AS _word_no", "_word")
    probed = null_safe_join(
        df.withColumn("_word_no", _word_no(key, word_count)),
        words.hint("merge"),
        ["_word_no"],
    )
    return probed.select(
        *df.columns,
        (col("_word").bitwiseAND(_bloom_bit_mask(key)) == _bloom_bit_mask(key)).alias(
            output_col
        ),
    )


def _word_no(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), word_count)


def _bloom_bit_mask(key: str) -> Column:
    bit_positions = (
        f"int(shiftright(xxhash64(1, `{key}`), {6 * n}) & 63)"
        for n in range(_BITS_SET_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
