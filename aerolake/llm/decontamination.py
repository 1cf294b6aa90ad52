"""Benchmark decontamination: detect short benchmark items inside long documents.

A document contains an item if it has at least ``percent`` percent of the item's distinct word shingles. Words are
lowercased alphanumeric sequences, so matching ignores case, punctuation and line breaks.

The MinHash signature of a long document is a poor signal for a short item. Items are therefore partitioned by size,
and for each partition the documents are split into windows of that size, each with its own signature. If a document
has ``s`` of an item's ``q`` shingles, then for any one hash function the item collides with one of the document's
``w``-shingle windows with probability at least ``s / (q + w - 1)``, regardless of document length or shingle
positions. This bound sets the minimum number of hash matches for a candidate pair. Candidates are then verified by
exact comparison of their word shingles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from aerolake.llm.arrays import (
    unique_per_segment,
    find_sorted_matches,
    counts_to_offsets,
    mix64,
    window_hashes,
)
from aerolake.llm.words import (
    map_texts,
    per_text,
    normalize_texts,
    sanitize_utf8,
    tokenize_on_whitespace,
)
from aerolake.operators.frames import union_all
from aerolake.operators.joins import null_safe_join
from aerolake.session import stage

_MATCH_FIELDS = ("item", "shared", "item_shingles", "first_word", "end_word")
# Prefilter cells per hash value in a partition, chosen to keep the false positive rate low.
_PREFILTER_CELLS_PER_HASH = 32
_MAX_PREFILTER_CELLS = 2**24


class _Partition(NamedTuple):
    """MinHash lookup tables for items with up to ``window`` shingles.

    ``minima`` has one sorted row per hash function, ``items`` holds the corresponding item indices, and ``sieve`` is
    the prefilter.
    """

    window: int
    minima: np.ndarray
    items: np.ndarray
    sieve: np.ndarray


class _Index(NamedTuple):
    """Index of one block of items: surrogate keys, normalized texts, required hash matches and size partitions."""

    numbers: np.ndarray
    texts: pa.Array
    agreements: np.ndarray
    partitions: list[_Partition]


@dataclass(frozen=True)
class ContainmentSearch:
    """Configurable MinHash containment search for benchmark items in documents.

    With the default number of ``hashes``, the false negative probability is below ``miss_rate``; a ``percent`` under
    70 needs more hashes. Items are indexed in blocks of about ``block_bytes`` of text, and each block requires one
    scan of the documents. An index uses about five times the block size in memory per task.

    Only ``doc_id``, ``item_id`` and the two ``text`` columns are read. On either side, texts that are null or shorter
    than a shingle never match. Null ids are preserved. Duplicate documents produce duplicate matches, duplicate items
    are deduplicated, and items with the same text but different ids all match. An empty input produces no matches.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 64
    miss_rate: float = 1e-6
    block_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the containment must be 1 to 100 percent"
            )

    def find(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row for each (document, item) pair where the document contains the item.

        The columns are ``doc_id``, ``item_id``, the exact ``containment``, and ``first_word`` and ``end_word``: the
        half-open range of word positions in the document that spans the shared shingles.
        """
        keyed_texts = self._numbered(items)
        doc_texts = docs.select(col("doc_id").cast("bigint"), "text")
        match_schema = ", ".join(
            f"{name} bigint" for name in ("doc_id", *_MATCH_FIELDS)
        )
        search_funcs = (
            partial(map, partial(self._matches_in, index))
            for index in self._indexes(keyed_texts)
        )
        matches = union_all(
            stage(map_texts(doc_texts, search_func, match_schema))
            for search_func in search_funcs
        )
        distinct_items = items.select(
            "item_id", sanitize_utf8("text").alias("text")
        ).distinct()
        matches_with_ids = null_safe_join(
            matches,
            null_safe_join(distinct_items, keyed_texts, ["text"]).drop("text"),
            ["item"],
        )
        return matches_with_ids.selectExpr(
            "doc_id",
            "item_id",
            "shared / item_shingles AS containment",
            "first_word",
            "end_word",
        )

    def decontaminate(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop documents that contain any item, preserving all columns and without shuffling the documents."""
        for block_id, index in enumerate(self._indexes(self._numbered(items))):
            docs = (stage(docs) if block_id else docs).filter(
                per_text(partial(self._is_clean, index), "boolean", "text")
            )
        return docs

    @staticmethod
    def _numbered(items: DataFrame) -> DataFrame:
        """Deduplicate the item texts and assign each a surrogate key in the ``item`` column."""
        distinct_texts = items.select(sanitize_utf8("text").alias("text")).distinct()
        return stage(distinct_texts.withColumn("item", monotonically_increasing_id()))

    def _indexes(self, keyed_texts: DataFrame) -> Iterator[_Index]:
        estimated_bytes = keyed_texts.agg(
            zeroifnull(F.sum(octet_length("text") + self.hashes))
        ).first()[0]
        num_blocks = max(math.ceil(estimated_bytes / self.block_bytes), 1)
        for block_id in range(num_blocks):
            yield self._index(
                keyed_texts.filter(
                    pmod(xxhash64("text"), num_blocks) == block_id
                ).toArrow()
            )

    def _index(self, items: pa.Table) -> _Index:
        texts = normalize_texts(items["text"].combine_chunks(), digits=True)
        shingles, _, sizes = unique_per_segment(*self._shingles(texts))
        nonempty_items = np.flatnonzero(sizes)
        starts = counts_to_offsets(sizes)[nonempty_items]
        minhashes = np.array(
            [
                np.minimum.reduceat(hash_values, starts)
                for hash_values in self._hashed(shingles)
            ]
        )
        window_sizes = 2 ** np.ceil(np.log2(sizes[nonempty_items])).astype(np.int64)

        partitions = []
        for window_size in np.unique(window_sizes).tolist():
            partition_minhashes = minhashes[:, window_sizes == window_size]
            sort_order = np.argsort(partition_minhashes)
            prefilter = np.zeros(
                min(
                    1
                    << (
                        _PREFILTER_CELLS_PER_HASH * partition_minhashes.size
                    ).bit_length(),
                    _MAX_PREFILTER_CELLS,
                ),
                bool,
            )
            prefilter[partition_minhashes % len(prefilter)] = True
            item_indices = nonempty_items[window_sizes == window_size].astype(np.int32)
            partitions.append(
                _Partition(
                    window_size,
                    np.take_along_axis(partition_minhashes, sort_order, 1),
                    item_indices[sort_order],
                    prefilter,
                )
            )
        min_matches_by_size = {
            size: self.agreements_needed(size)
            for size in np.unique(sizes[nonempty_items]).tolist()
        }
        min_matches = np.array(
            [min_matches_by_size.get(size, 0) for size in sizes.tolist()]
        )
        return _Index(items["item"].to_numpy(), texts, min_matches, partitions)

    def agreements_needed(self, size: int) -> int:
        """Return the highest hash match threshold that satisfies ``miss_rate`` for an item of ``size`` shingles."""
        match_prob = math.ceil(size * self.percent / 100) / (
            size + 2 ** math.ceil(math.log2(size)) - 1
        )
        trials = self.hashes
        binomial_pmf = (
            math.comb(trials, k) * match_prob**k * (1 - match_prob) ** (trials - k)
            for k in range(trials)
        )
        return max(
            sum(
                cumulative_prob <= self.miss_rate
                for cumulative_prob in accumulate(binomial_pmf)
            ),
            1,
        )

    def _shingles(self, normalized_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = tokenize_on_whitespace(normalized_texts)
        shingles, counts = window_hashes(
            words.hashes(), words.counts, self.shingle_words
        )
        return shingles.astype(np.uint32), counts

    def _hashed(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the shingle hashes for each hash function. Every function is a permutation of the 32-bit integers."""
        for multiplier, offset in (
            mix64(np.arange(self.hashes)).view(np.uint32).reshape(-1, 2)
        ):
            hash_values = shingles * (multiplier | 1)
            hash_values += offset
            yield hash_values

    def _matches_in(self, index: _Index, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, *match_columns = (
            np.array(list(self._verified(index, batch["text"])), np.int64)
            .reshape(-1, 1 + len(_MATCH_FIELDS))
            .T
        )
        return pa.record_batch(
            [batch["doc_id"].take(rows), *match_columns], ["doc_id", *_MATCH_FIELDS]
        )

    def _is_clean(self, index: _Index, texts: pa.Array) -> pa.Array:
        is_clean = np.ones(len(texts), bool)
        is_clean[[row for row, *_ in self._verified(index, texts)]] = False
        return pa.array(is_clean)

    def _verified(self, index: _Index, texts: pa.Array) -> Iterator[tuple[int, ...]]:
        """Yield the row index and ``_MATCH_FIELDS`` values of each candidate passing the exact containment check."""
        normalized_texts = normalize_texts(texts, digits=True)
        for row, candidates in groupby(
            self._candidates(index, *self._shingles(normalized_texts)),
            lambda pair: pair[0],
        ):
            doc_shingles = self._spelled_shingles(normalized_texts[row].as_py())
            last_positions = {
                shingle: position for position, shingle in enumerate(doc_shingles)
            }
            first_positions = dict(
                zip(reversed(doc_shingles), reversed(range(len(doc_shingles))))
            )
            for _, item_idx in candidates:
                item_shingles = set(
                    self._spelled_shingles(index.texts[item_idx].as_py())
                )
                shared = [
                    shingle for shingle in item_shingles if shingle in last_positions
                ]
                if 100 * len(shared) >= self.percent * len(item_shingles):
                    span = (
                        min(map(first_positions.get, shared)),
                        max(map(last_positions.get, shared)) + self.shingle_words,
                    )
                    yield row, index.numbers[item_idx], len(shared), len(
                        item_shingles
                    ), *span

    def _spelled_shingles(self, normalized_text: str) -> list[tuple[str, ...]]:
        words = normalized_text.split()
        return list(zip(*(words[offset:] for offset in range(self.shingle_words))))

    def _candidates(
        self, index: _Index, shingles: np.ndarray, counts: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the sorted ``(row, item)`` index pairs that meet the item's hash match threshold."""
        if not len(shingles) or not index.partitions:
            return []
        min_window = index.partitions[0].window
        max_window = index.partitions[-1].window
        padded = np.pad(shingles, (0, -len(shingles) % max_window), "edge")
        # Store each of the smallest windows as a column so that the min reduction is vectorized over whole rows.
        shingle_matrix = padded.reshape(-1, min_window).T.copy()
        doc_ends = np.cumsum(counts)
        pairs_per_hash = []
        for hash_idx, hash_values in enumerate(self._hashed(shingle_matrix)):
            minhashes = hash_values.min(axis=0)
            width = min_window
            pairs = []
            for (
                window_size,
                item_minhashes,
                item_indices,
                prefilter,
            ) in index.partitions:
                while width < window_size:
                    minhashes = np.minimum(minhashes[0::2], minhashes[1::2])
                    width = 2 * width
                candidate_windows = np.flatnonzero(
                    prefilter.take(minhashes & (len(prefilter) - 1))
                )
                # A window may span documents. Attribute it to those containing its minimum-hash shingle.
                window_values = hash_values.T.reshape(
                    -1, window_size // min_window, min_window
                )[candidate_windows].reshape(-1, window_size)
                window_indices, offsets = np.nonzero(
                    window_values == minhashes[candidate_windows, None]
                )
                positions = np.minimum(
                    candidate_windows[window_indices] * window_size + offsets,
                    len(shingles) - 1,
                )
                probe_indices, match_indices = find_sorted_matches(
                    item_minhashes[hash_idx],
                    minhashes[candidate_windows[window_indices]],
                )
                pairs.append(
                    np.searchsorted(doc_ends, positions[probe_indices], "right")
                    * len(index.numbers)
                    + item_indices[hash_idx, match_indices]
                )
            pairs_per_hash.append(np.unique(np.concatenate(pairs)))
        pairs, match_counts = np.unique(
            np.concatenate(pairs_per_hash), return_counts=True
        )
        rows, item_indices = np.divmod(pairs, len(index.numbers))
        meets_threshold = match_counts >= index.agreements[item_indices]
        return list(
            zip(rows[meets_threshold].tolist(), item_indices[meets_threshold].tolist())
        )
