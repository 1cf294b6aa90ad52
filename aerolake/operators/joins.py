"""Many-to-one joins between a large DataFrame and a lookup with unique keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

BROADCAST_BYTES = 8 * 2**20
_BYTES_PER_FIELD = 24


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``rows``.

    Use this whenever ``rows`` may contain a hot key. Adaptive query execution splits a skewed join only if both
    sides come directly from a shuffle, which is not the case in a plain join with a freshly aggregated ``lookup``.
    Null-safe join keys always force a separate shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def anti_join(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], nulls_match: bool = True
) -> DataFrame:
    """Return rows whose key is not in ``existing``. If ``nulls_match`` is false, null keys are always kept."""
    existing_keys = existing.select(*keys)
    return null_safe_join(
        rows,
        (existing_keys if nulls_match else existing_keys.dropna()).distinct(),
        keys,
        "left_anti",
    )


def keys_fit_broadcast(keys: Sequence[str]) -> Column:
    """Return an aggregate that checks whether the key columns' estimated total size is within ``BROADCAST_BYTES``."""
    row_bytes_sql = " + ".join(
        f"{_BYTES_PER_FIELD} + coalesce(octet_length(string(`{key}`)), 0)"
        for key in keys
    )
    return expr(f"coalesce(sum({row_bytes_sql}), 0) <= {BROADCAST_BYTES}")


def prune_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``existing`` with a broadcast semi-join on the batch keys, so unmatched rows are scanned but not shuffled.

    Estimating the size of the keys triggers an action, so ``batch`` should be cheap to read. If they are too large
    to broadcast, ``existing`` is returned unchanged and the caller's join shuffles both sides.
    """
    if not batch.agg(keys_fit_broadcast(keys)).first()[0]:
        return existing
    return null_safe_join(existing, broadcast(batch.select(*keys)), keys, "left_semi")


def prune_by_batch_time_range(
    existing: DataFrame,
    time_col: str,
    batch: DataFrame,
    batch_time_col: str,
    margin: timedelta = timedelta(0),
) -> DataFrame:
    """Filter ``existing`` to the batch's time range, extended by ``margin`` on both sides.

    The bounds are pushed down to the scan as literals, so files outside the range are skipped using their statistics.
    """
    bounds = batch.agg(
        unix_micros(F.min(batch_time_col) - margin),
        unix_micros(F.max(batch_time_col) + margin),
    ).first()
    return existing.filter(
        col(time_col).between(
            *(timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
        )
    )
