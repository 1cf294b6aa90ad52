"""Held-out folds and size-bounded samples of labelled texts for training classifiers.

All sampling is hash-based, so results are deterministic and independent of partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    crc32,
    expr,
    floor,
    isnotnull,
    log2,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from aerolake.llm.corpus import MAX_BROADCAST_KEYS, select_documents, text_key
from aerolake.operators.joins import null_safe_join
from aerolake.session import stage, stage_counting

# Per-row overhead added to each text's size, so that a byte limit also bounds the row count.
_BYTES_PER_ROW = 64
# The sampling rate grows in log-scale steps; this many steps double the sample size.
_STEPS_PER_DOUBLING = 16


def in_fold(doc_id: Column | str, fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``num_folds``, is ``fold``. A null id is in no fold."""
    id_col = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(id_col.cast("string")) % num_folds).eqNullSafe(fold)


def sample_rows(df: DataFrame, limit: int, key: str) -> DataFrame:
    """Sample up to ``limit`` rows uniformly by the hash of ``key``. Input within the limit is returned in full."""
    df, row_count = stage_counting(df)
    if row_count <= limit:
        return df
    return stage(
        df.filter(_hash_to_unit_interval(key) < limit / row_count)
        .orderBy(_hash_to_unit_interval(key))
        .limit(limit)
    )


def with_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_labels: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each document's ``text`` and its 0/1 ``label``, which is null if there is no match in ``labels``.

    Multiple labels for a document are resolved by majority vote, with ties going to 1. At most ``max_labels`` labels
    are used so that they can be broadcast.
    """
    labels_by_doc = labels.filter(isnotnull("doc_id") & isnotnull(label_col)).groupBy(
        "doc_id"
    )
    majority_labels = labels_by_doc.agg(
        (avg(label_col) >= 0.5).cast("int").alias("label")
    )
    sampled_labels = broadcast(sample_rows(majority_labels, max_labels, "doc_id"))
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id", "left")
        .select("text", "label")
    )


def index_texts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with a non-null ``text``, replacing that column with ``text_key`` and ``bytes``."""
    other_cols = [name for name in df.columns if name != "text"]
    size_bytes = (octet_length("text") + _BYTES_PER_ROW).alias("bytes")
    return stage(
        df.filter("text IS NOT NULL")
        .select(text_key(), size_bytes, *other_cols)
        .distinct()
    )


def stratified_sample(
    index: DataFrame, docs: DataFrame, max_bytes: int, stratum_col: str = "label"
) -> DataFrame:
    """Draw a stratified sample from the output of :func:`index_texts` and join the full ``text`` from ``docs``.

    ``max_bytes`` is split equally across strata so that rare ones stay represented; only a stratum's first hash
    bucket may exceed its budget. ``weight`` is the number of index rows that each sampled row represents.
    """
    bucketed = index.withColumn(
        "step", floor(_STEPS_PER_DOUBLING * log2(_hash_to_unit_interval("text_key")))
    )
    bucket_totals = stage(
        bucketed.groupBy(stratum_col, "step").agg(
            F.sum("bytes").alias("bytes"), count("*").alias("rows")
        )
    )
    stratum_budget = max_bytes / max(
        bucket_totals.select(stratum_col).distinct().count(), 1
    )
    window = Window.partitionBy(stratum_col).orderBy("step")
    fits_budget = (F.sum("bytes").over(window) <= stratum_budget) | (
        row_number().over(window) == 1
    )
    cutoffs = (
        bucket_totals.withColumn("fits", fits_budget)
        .groupBy(stratum_col)
        .agg(
            expr("max(step) FILTER (WHERE fits) AS last_step"),
            expr("sum(rows) / sum(rows) FILTER (WHERE fits) AS weight"),
        )
    )
    sampled = stage(
        null_safe_join(bucketed, cutoffs, [stratum_col])
        .filter("step <= last_step")
        .drop("step", "last_step")
    )
    texts = select_documents(docs.select("text"), sampled.select("text_key")).distinct()
    return stage(texts.select(text_key(), "text").join(sampled, "text_key"))


def sample_texts(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Return a size-bounded stratified sample of distinct ``(text, label)`` rows where both are non-null."""
    labelled = examples.select("text", "label").filter("label IS NOT NULL")
    return stratified_sample(index_texts(labelled), labelled, max_bytes)


def _hash_to_unit_interval(key: str) -> Column:
    """Hash ``key`` to a uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(key), 12) + 0.5) / float(2**52)
