"""Corpus table schemas, and helpers that filter documents by key while avoiding a shuffle of their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from aerolake.session import stage_counting
from aerolake.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# With one or two bigints per key, broadcasting this many keys takes under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory, keeping only the columns in its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def text_key() -> Column:
    """Hash the ``text`` column to distinguish documents that share an id."""
    return xxhash64("text").alias("text_key")


def select_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` matching ``keys_df`` on ``doc_id``, ``text_key`` or both (null-safe semi join)."""
    return _filter_by_keys(docs, keys_df, "left_semi")


def drop_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``keys_df``, the complement of :func:`select_documents`."""
    return _filter_by_keys(docs, keys_df, "left_anti")


def _filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a broadcast join if the distinct key count is small, or a sort-merge join otherwise."""
    keys_df, key_count = stage_counting(keys_df.distinct())
    if not key_count:
        return docs.filter(lit(how == "left_anti"))
    key_builders = {
        "doc_id": lambda: docs["doc_id"],
        "text_key": lambda: xxhash64(docs["text"]),
    }
    join_conditions = [
        key_builders[name]().eqNullSafe(keys_df[name]) for name in keys_df.columns
    ]
    return docs.join(
        keys_df.hint("broadcast" if key_count <= MAX_BROADCAST_KEYS else "merge"),
        join_conditions,
        how,
    )
