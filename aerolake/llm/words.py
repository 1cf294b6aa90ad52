"""Vectorized tokenization, and helpers for applying Arrow functions to a Spark text column."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from aerolake.llm.arrays import (
    code_points,
    hash_strings,
    map_characters,
    counts_to_offsets,
    segment_sums,
    slice_by_bytes,
)
from aerolake.session import prefer_sequential_reads, prefer_small_batches


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens for a batch of texts. Per-token values are computed on the vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_strings(self.vocabulary)[self.codes]

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the tokens of each text."""
        return segment_sums(vocab_values[self.codes], self.counts)


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing them."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = (
        tokens if is_nonempty.all() else tokens.filter(is_nonempty)
    ).dictionary_encode()
    counts = segment_sums(is_nonempty, pc.list_value_length(token_lists).to_numpy())
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), counts
    )


def normalize_texts(texts: pa.Array, digits: bool = False) -> pa.Array:
    """Lowercase texts and replace everything except letters, combining marks and (optionally) digits with spaces."""
    allowed_categories = "LMN" if digits else "LM"
    codepoints, lengths = code_points(texts)
    normalized = map_characters(
        codepoints,
        lambda char: ord(
            char.lower()[0]
            if unicodedata.category(char)[0] in allowed_categories
            else " "
        ),
    )
    joined = normalized.tobytes().decode("utf-32-le")
    return pa.array(
        [
            joined[start:stop]
            for start, stop in pairwise(counts_to_offsets(lengths).tolist())
        ],
        pa.string(),
    )


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, splitting on anything other than letters and combining marks."""
    return tokenize_on_whitespace(normalize_texts(texts))


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python: nulls become empty strings and invalid UTF-8 gets replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def per_text(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` as an Arrow UDF over size-limited slices of complete, non-null texts."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in slice_by_bytes(columns[0])
            ]
        )

    _limit_off_heap_buffers(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        sanitize_utf8(text), *extra_cols
    )


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` receives size-limited batches whose ``text`` column is never null."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        )

    _limit_off_heap_buffers(df.sparkSession)
    return df.withColumn("text", sanitize_utf8("text")).mapInArrow(
        apply_to_slices, schema
    )


def _limit_off_heap_buffers(spark: SparkSession) -> None:
    """Limit executor off-heap memory use while text is streamed from files to Python workers."""
    prefer_sequential_reads(spark)
    prefer_small_batches(spark)
