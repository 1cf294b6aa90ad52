"""Near-duplicate detection by exact Jaccard similarity of word shingles, with no false negatives or false positives.

Text is split on ASCII whitespace, and only A to Z are lowercased. Each document becomes a set of 64-bit hashes of
its shingles of ``shingle_words`` words; a shorter document forms a single shingle.
Two documents match if their Jaccard similarity (intersection over union) is at least ``percent`` / 100.

All functions read only ``doc_id`` and ``text``. A null, empty or blank text has an empty set and matches nothing.
A null id is treated like any other id, and rows with the same id but different texts are distinct documents.
Identical rows are duplicates of each other. Empty input returns an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)

from aerolake.llm.arrays import (
    to_list_array,
    unique_per_segment,
    counts_to_offsets,
    ranges,
    segment_sums,
    window_hashes,
)
from aerolake.llm.corpus import drop_documents, select_documents, text_key
from aerolake.llm.set_join import BLOCK_WEIGHT, cluster_similar_sets, find_similar_pairs
from aerolake.llm.words import map_texts, tokenize_on_whitespace
from aerolake.operators.frames import with_other_prefix
from aerolake.operators.joins import null_safe_join
from aerolake.session import stage

_DOCUMENT_KEYS = ["doc_id", "text_key"]
# The prefilter's sampling rate, as a multiple of the largest fraction of unshared shingles that still allows a match.
_PREFILTER_MARGIN = 1.6


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard similarity self-join. ``block_weight`` limits the work per task and does not affect results."""

    shingle_words: int = 5
    percent: int = 80
    block_weight: int = BLOCK_WEIGHT

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the similarity must be 1 to 100 percent"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component."""
        isolated, members, sets = self._shingle(docs)
        clustered = self._with_leader(members, sets).selectExpr(
            "doc_id", "size", "leader.doc_id"
        )
        return clustered.union(isolated.select("doc_id", "size", "doc_id")).toDF(
            "doc_id", "n_shingles", "component_id"
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of representatives, and a mapping from each document to its representative.

        Documents with identical shingle sets are represented by their minimum id. Pairs have columns ``(doc_id,
        other_doc_id, overlap, similarity)``, and the mapping has one ``(doc_id, representative_id)`` per input row.
        The number of pairs is quadratic in cluster size; :meth:`components` avoids materializing them.
        """
        isolated, members, sets = self._shingle(docs)
        representatives = sets.select("set_id", "doc_id", "size")
        matches = null_safe_join(
            find_similar_pairs(sets, self.percent, self.block_weight),
            representatives,
            ["set_id"],
        )
        pairs = null_safe_join(
            matches, with_other_prefix(representatives), ["other_set_id"]
        ).selectExpr(
            "sort_array(array(doc_id, other_doc_id)) AS ids",
            "overlap",
            "overlap / (size + other_size - overlap) AS similarity",
        )
        membership = null_safe_join(
            members,
            sets.selectExpr("fingerprint", "doc_id AS representative_id"),
            ["fingerprint"],
        )
        return (
            pairs.selectExpr(
                "ids[0] AS doc_id", "ids[1] AS other_doc_id", "overlap", "similarity"
            ),
            membership.select("doc_id", "representative_id").union(
                isolated.select("doc_id", "doc_id")
            ),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the minimum id from each connected component, preserving all columns."""
        _, members, sets = self._shingle(docs)
        flagged = self._with_leader(members, sets).withColumn(
            "leads", expr("doc_id <=> leader.doc_id AND text_key = leader.text_key")
        )
        row_counts = flagged.groupBy(*_DOCUMENT_KEYS, "leads").count()
        duplicates = stage(row_counts.filter("NOT leads OR count > 1"))
        deduped_leaders = select_documents(
            docs, duplicates.filter("leads").select(*_DOCUMENT_KEYS)
        ).dropDuplicates(["doc_id", "text"])
        return drop_documents(docs, duplicates.select(*_DOCUMENT_KEYS)).union(
            deduped_leaders
        )

    def _with_leader(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Add a ``leader`` struct holding the minimum document key in each member's component, with null ids last."""
        clusters = cluster_similar_sets(sets, self.percent, self.block_weight)
        assignments = sets.select("set_id", "fingerprint").join(
            clusters, "set_id", "left"
        )
        assignments = assignments.selectExpr(
            "fingerprint", "coalesce(group, set_id) AS group"
        )
        members = stage(
            null_safe_join(members, assignments, ["fingerprint"]).drop("fingerprint")
        )
        leader = F.min(struct(isnull("doc_id"), *_DOCUMENT_KEYS)).alias("leader")
        return null_safe_join(members, members.groupBy("group").agg(leader), ["group"])

    def _shingle(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows that cannot match, the remaining rows with set fingerprints, and their distinct shingle sets."""
        docs = docs.select(col("doc_id").cast("bigint"), "text")
        prefiltered = stage(self._screen(docs))
        candidates = select_documents(
            docs, prefiltered.filter("size IS NULL").select("doc_id")
        )
        shingled = stage(
            map_texts(
                candidates.select("doc_id", text_key(), "text"),
                self._whole_sets,
                "doc_id bigint, text_key bigint, size bigint, fingerprint binary, tokens array<bigint>",
            )
        )
        members = shingled.filter("size > 0")
        distinct_sets = members.groupBy("fingerprint", "size").agg(
            F.min("doc_id").alias("doc_id"), first("tokens").alias("tokens")
        )
        isolated = prefiltered.filter("size IS NOT NULL").union(
            shingled.filter("size = 0").select("doc_id", "size")
        )
        return (
            isolated,
            members.drop("tokens"),
            stage(distinct_sets.withColumn("set_id", monotonically_increasing_id())),
        )

    def _screen(self, docs: DataFrame) -> DataFrame:
        """Prefilter documents: return each ``doc_id`` with its set ``size`` if it provably has no match, else null.

        A document cannot match if too many of its shingles are unique to it. Sampling part of the hash range proves
        this for most documents, so the remaining shingles are not counted. Documents that cannot be ruled out,
        including all rows with a duplicate id, go through the join with their full shingle sets.
        """
        postings = map_texts(
            docs,
            self._screened_shingles,
            "doc_id bigint, size bigint, tokens array<bigint>",
        )
        unshared_shingles = (
            postings.select("doc_id", "size", explode("tokens").alias("token"))
            .groupBy("token")
            .agg(
                count("*").alias("holders"),
                F.min("doc_id").alias("doc_id"),
                F.min("size").alias("size"),
            )
            .filter("holders = 1")
            .selectExpr("doc_id", "size", "0 AS is_row")
        )
        is_isolated = f"sum(is_row) = 1 AND 100 * (max(size) - count(size)) < {self.percent} * max(size)"
        by_doc_id = unshared_shingles.union(
            docs.selectExpr("doc_id", "NULL", "1")
        ).groupBy("doc_id")
        return by_doc_id.agg(expr(f"if({is_isolated}, max(size), NULL) AS size"))

    def _screened_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sample_rate = _PREFILTER_MARGIN * max(100 - self.percent, 5) / 100
        for batch in batches:
            shingles, sizes = self._sets_of(batch["text"])
            is_sampled = shingles <= np.uint64(min(int(sample_rate * 2**64), 2**64 - 1))
            tokens = to_list_array(
                shingles[is_sampled].view(np.int64), segment_sums(is_sampled, sizes)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": sizes, "tokens": tokens}
            )

    def _whole_sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes = self._sets_of(batch["text"])
            fingerprints = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, counts_to_offsets(sizes)[1:-1])
            ]
            key_columns = {name: batch[name] for name in _DOCUMENT_KEYS}
            tokens = to_list_array(shingles.view(np.int64), sizes)
            yield pa.record_batch(
                {
                    **key_columns,
                    "size": sizes,
                    "fingerprint": fingerprints,
                    "tokens": tokens,
                }
            )

    def _sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes in one flat array, and the shingle count per text."""
        words = tokenize_on_whitespace(pc.ascii_lower(texts))
        # Pad short texts with a sentinel that occurs in no text, so each yields exactly one shingle.
        lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        padded = np.zeros(lengths.sum(), np.uint64)
        padded[ranges(counts_to_offsets(lengths)[:-1], words.counts)] = words.hashes()
        shingles, _, sizes = unique_per_segment(
            *window_hashes(padded, lengths, self.shingle_words)
        )
        return shingles, sizes


def count_near_duplicates(pairs: DataFrame, membership: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_links)`` from :meth:`JaccardJoin.pairs` output, including exact duplicates. Ids must be unique."""
    group_sizes = membership.groupBy("representative_id").agg(count("*").alias("links"))
    edges = pairs.selectExpr(
        "stack(2, doc_id, other_doc_id, other_doc_id, doc_id) AS (own, representative_id)"
    )
    neighbor_sizes = null_safe_join(edges, group_sizes, ["representative_id"]).select(
        "own", "links"
    )
    totals = (
        group_sizes.selectExpr("representative_id", "links - 1 AS links")
        .union(neighbor_sizes)
        .groupBy("representative_id")
    )
    match_counts = null_safe_join(
        membership, totals.agg(F.sum("links").alias("n_links")), ["representative_id"]
    )
    return match_counts.select("doc_id", "n_links")
