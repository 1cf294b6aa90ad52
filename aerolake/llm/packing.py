"""Pack documents into nearly full training sequences with balanced compute cost.

With attention masked between documents, a chunk of ``n`` tokens costs ``linear * n + quadratic * n * n``. A training
step is bound by its most expensive sequence, so chunks are assigned longest first, each to the lowest-cost sequence
with enough free capacity.

Cost only needs to be balanced among sequences that are trained on together, not across the whole corpus, so each task
packs its own documents in pools of bounded size. The text is tokenized once and no shuffle is needed.
"""

import heapq
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    struct,
)

from aerolake.llm.arrays import counts_to_offsets
from aerolake.llm.tokens import ID_BYTES, TextEncoder
from aerolake.llm.words import map_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "sequence_cost double, token_ids binary"
)
_SEQUENCES_PER_TASK = 2**33
_CHUNKS_PER_BATCH = 512


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into fixed-capacity, cost-balanced sequences.

    The default costs model a transformer with hidden size 2,048, where attention costs ``n / (12 * hidden_size)``
    relative to the remaining work. Splitting never produces a chunk shorter than ``min_cut`` tokens; gaps that would
    require one are padded. ``pool_tokens`` bounds memory per task, at roughly five bytes per token.
    """

    capacity: int = 2048
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (12 * 2048)
    min_cut: int = 16
    pool_tokens: int = 2**22

    def __post_init__(self) -> None:
        if not 1 <= self.min_cut <= self.capacity // 2:
            raise ValueError(
                "the shortest cut must lie between one token and half the capacity"
            )

    def pack(
        self, docs: DataFrame, tokenizer_path: str, eos_token_id: int
    ) -> DataFrame:
        """Tokenize each ``text``, append ``eos_token_id`` and pack the tokens, returning one row per chunk.

        A chunk holds ``length`` tokens beginning at ``start``, out of the ``doc_tokens`` in document ``doc_id``. It is
        located at ``offset`` in sequence ``sequence_id``; chunks are contiguous from offset 0. ``token_ids`` are
        little-endian unsigned 32-bit integers. Sequence ids are unique, and consecutive across a task's pools.

        Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the EOS
        token, and long texts are split into as many chunks as needed. Ties in length are broken by input order.
        Other columns are not read, and empty input returns no chunks.
        """
        tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            num_sequences = 0
            for partition_id, doc_ids, ids, doc_lengths in self._pools(
                batches, tokenizer_definition, eos_token_id
            ):
                placements = np.array(sorted(self.place(doc_lengths.tolist())))
                yield from self._pieces(
                    placements,
                    doc_ids,
                    ids,
                    doc_lengths,
                    partition_id * _SEQUENCES_PER_TASK + num_sequences,
                )
                num_sequences += int(placements[-1, 0]) + 1
                del ids

        input_df = docs.select(
            col("doc_id").cast("bigint"), "text", spark_partition_id().alias("task")
        )
        return map_texts(input_df, pack_partition, _CHUNK_SCHEMA)

    def place(
        self, doc_lengths: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Assign documents to sequences, yielding ``(seq_idx, offset, doc_idx, start, length)`` for each chunk.

        Starts with the minimum number of sequences that can hold all tokens. A document that fits in none is split:
        its head goes to the sequence with the most free space and the remainder is requeued by length. A new
        sequence is opened when no valid split exists.
        """
        num_sequences = math.ceil(sum(doc_lengths) / self.capacity)
        pending = [
            (-doc_length, doc_idx, 0) for doc_idx, doc_length in enumerate(doc_lengths)
        ]
        heapq.heapify(pending)
        # Sequences that may fit the current chunk are in a min-heap by cost; the rest are in a max-heap by free space.
        cost_heap = [(0.0, seq_idx, self.capacity) for seq_idx in range(num_sequences)]
        space_heap = []
        while pending:
            neg_length, doc_idx, start = heapq.heappop(pending)
            length = -neg_length
            while space_heap and -space_heap[0][0] >= length:
                neg_free_space, cost, seq_idx = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, seq_idx, -neg_free_space))
            while cost_heap and cost_heap[0][2] < length:
                cost, seq_idx, free_space = heapq.heappop(cost_heap)
                heapq.heappush(space_heap, (-free_space, cost, seq_idx))
            if cost_heap:
                cost, seq_idx, free_space = heapq.heappop(cost_heap)
            elif (
                space_heap
                and min(-space_heap[0][0], length - self.min_cut) >= self.min_cut
            ):
                neg_free_space, cost, seq_idx = heapq.heappop(space_heap)
                free_space = -neg_free_space
            else:
                cost, seq_idx, free_space = 0.0, num_sequences, self.capacity
                num_sequences += 1
            if length > free_space:
                head_length = min(free_space, length - self.min_cut)
                heapq.heappush(
                    pending, (head_length - length, doc_idx, start + head_length)
                )
                length = head_length
            yield seq_idx, self.capacity - free_space, doc_idx, start, length
            if free_space > length:
                heapq.heappush(
                    cost_heap, (cost + self.cost(length), seq_idx, free_space - length)
                )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Estimate the compute cost of a chunk of ``length`` tokens."""
        return self.linear_cost * length + self.quadratic_cost * length * length

    def _pools(
        self,
        batches: Iterator[pa.RecordBatch],
        tokenizer_definition: str,
        eos_token_id: int,
    ) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize batches into pools, yielding each pool's partition id, document ids, token ids and lengths."""
        encoder, partition_id, pool, token_buffer = None, 0, [], bytearray()

        def flush_pool() -> tuple[int, pa.Array, np.ndarray, np.ndarray]:
            nonlocal token_buffer
            doc_ids, doc_lengths = zip(*pool)
            ids, token_buffer = np.frombuffer(token_buffer, np.uint32), bytearray()
            pool.clear()
            return (
                partition_id,
                pa.concat_arrays(doc_ids),
                ids,
                np.concatenate(doc_lengths),
            )

        for batch in batches:
            encoder, partition_id = (
                encoder or TextEncoder(tokenizer_definition),
                batch["task"][0].as_py(),
            )
            ids, doc_lengths = encoder.encode(batch["text"])
            token_buffer += np.insert(ids, np.cumsum(doc_lengths), eos_token_id).data
            # Copy the document ids so the buffer they share with the texts can be freed.
            pool.append((pa.concat_arrays([batch["doc_id"]]), doc_lengths + 1))
            if len(token_buffer) >= self.pool_tokens * ID_BYTES:
                yield flush_pool()
        if pool:
            yield flush_pool()

    def _pieces(
        self,
        placements: np.ndarray,
        doc_ids: pa.Array,
        ids: np.ndarray,
        doc_lengths: np.ndarray,
        first_sequence_id: int,
    ) -> Iterator[pa.RecordBatch]:
        sequence_costs = np.bincount(placements[:, 0], self.cost(placements[:, -1]))
        doc_offsets = counts_to_offsets(doc_lengths)
        for batch_start in range(0, len(placements), _CHUNKS_PER_BATCH):
            seq_idx, offset, doc_idx, start, length = placements[
                batch_start : batch_start + _CHUNKS_PER_BATCH
            ].T
            spans = zip((doc_offsets[doc_idx] + start).tolist(), length.tolist())
            values = np.concatenate(
                [ids[first : first + count] for first, count in spans], dtype="<u4"
            )
            byte_offsets = (counts_to_offsets(length) * ID_BYTES).astype(np.int32)
            token_ids = pa.Array.from_buffers(
                pa.binary(),
                len(length),
                [None, *map(pa.py_buffer, (byte_offsets, values))],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_lengths[doc_idx],
                    "sequence_id": first_sequence_id + seq_idx,
                    "offset": offset,
                    "sequence_cost": sequence_costs[seq_idx],
                    "token_ids": token_ids,
                }
            )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus per-chunk ``doc_ids`` and ``lengths`` for masking."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("pieces")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.token_ids, binary(''), (ids, more) -> concat(ids, more)) AS token_ids",
        )
    )
