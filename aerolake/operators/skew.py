"""Hot key detection and a salted many-to-many join for skewed data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from aerolake.session import materialize_and_count

# Skew handling applies only to the hottest keys; any other key then has less than 1/MAX_HOT_KEYS of the rows.
# The selection affects only load balancing, never the result.
MAX_HOT_KEYS = 100_000
BLOCK_ROWS = 2048
_SAMPLED_PER_BLOCK = 32


def find_hot_keys(counts: DataFrame, load: Column, above: int) -> DataFrame | None:
    """Return up to ``MAX_HOT_KEYS`` rows of ``counts`` whose ``load`` exceeds ``above``, with a broadcast hint.

    ``counts`` must have fixed-width columns. Returns None if no key exceeds the threshold.
    """
    hot_keys, hot_key_count = materialize_and_count(
        counts.filter(load > above).orderBy(load.desc()).limit(MAX_HOT_KEYS)
    )
    return broadcast(hot_keys) if hot_key_count else None


def block_join(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join on a bigint ``key``, salting hot keys.

    The skew is in the join output, which adaptive query execution cannot detect from the input sizes.
    Both sides of a hot key are therefore salted into blocks of about ``block_rows`` rows, and each pair of blocks
    becomes a separate join key. Sizes are estimated from a sample; each matching pair is still emitted exactly once.
    """
    tagged_keys = left.selectExpr(key, "1 AS _left", "0 AS _right").union(
        right.selectExpr(key, "0", "1")
    )
    sampled_per_block = min(_SAMPLED_PER_BLOCK, block_rows)
    sample = tagged_keys.sample(sampled_per_block / block_rows, seed=0)
    count_exprs = (
        f"greatest(ceil(sum({side}) / {sampled_per_block}), 1) AS {side}_blocks"
        for side in ("_left", "_right")
    )
    block_counts = sample.groupBy(key).agg(*map(expr, count_exprs))
    hot_keys = find_hot_keys(
        block_counts, expr("double(_left_blocks) * _right_blocks"), above=1
    )
    salt_cols = []
    if hot_keys is not None:
        salt_cols = ["_left_block", "_right_block"]
        left = _salt_rows(left, hot_keys, key, *salt_cols)
        right = _salt_rows(right, hot_keys, key, *reversed(salt_cols))
    # Spark underestimates the size of exploded rows and would broadcast them; a sort-merge join can spill instead.
    return left.join(right.hint("merge"), [key, *salt_cols]).drop(*salt_cols)


def _salt_rows(
    df: DataFrame, hot_keys: DataFrame, key: str, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Assign each row a hash-based salt, and replicate it for every salt value on the other side of the join."""
    return df.join(hot_keys, key, "left").select(
        *df.columns,
        pmod(xxhash64(*df.columns), expr(f"coalesce({salt_col}s, 1)")).alias(salt_col),
        expr(f"explode(sequence(0L, coalesce({other_salt_col}s, 1) - 1))").alias(
            other_salt_col
        ),
    )
