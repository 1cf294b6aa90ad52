"""Tests that packing places every token exactly once, minimises padding and balances sequence costs."""

import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from statistics import pstdev

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerolake.llm.jobs import END_ID, VOCABULARY, pack_documents
from aerolake.llm.packing import (
    SequencePacker,
    assemble_sequences,
    resolve_tokenizer_path,
)
from aerolake.llm.tokens import ID_BYTES, TextEncoder
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support.compare import get_physical_plan


@pytest.fixture(scope="module", params=[VOCABULARY, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    encoder = TextEncoder(tokenizer.to_str())
    assert encoder.by_word == (request.param == VOCABULARY)
    return tokenizer, encoder


TEXT_FRAGMENTS = st.sampled_from(
    ["Word", "É", "ß", "'s", "'", ".", "|>", "<|endoftext|>", " ", "\n", "7", "\u0301"]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1
    )
)
def test_encoder_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids, counts = encoder.encode(pa.array(texts))
    assert (token_ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encoder_does_not_cache_long_texts_without_spaces(encoders):
    _, encoder = encoders
    encoder.encode(pa.array(["a first text loads whatever is loaded on demand"]))
    texts = pa.array([f"{number}{'空港' * 500}" for number in range(100)])
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < texts.nbytes / 10


def measure_memory(func):
    """Call ``func`` and return its retained bytes (including Arrow) and peak bytes (excluding Arrow)."""
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        func()
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return retained_bytes + pa.total_allocated_bytes() - arrow_bytes_before, peak_bytes


def test_word_cache_has_small_memory_footprint(encoders):
    _, encoder = encoders
    encoder.encode(pa.array(["a first text loads whatever is loaded on demand"]))
    words = list(map("".join, product("aeioklmst", repeat=5)))
    texts = pa.array([" ".join(words)])
    retained_bytes, _ = measure_memory(lambda: encoder.encode(texts))
    assert retained_bytes < 60 * len(words)


def test_pool_stores_tokens_only_once():
    packer = SequencePacker()
    tokenizer_json = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY)).to_str()
    batch = pa.record_batch(
        {"doc_id": range(16), "text": ["one " * 2047] * 16, "task": [0] * 16}
    )
    lengths = []

    def pack():
        for _, doc_ids, token_ids, counts in packer._pools(
            [batch] * 128, tokenizer_json, END_ID
        ):
            placements = np.array(sorted(packer.place(counts.tolist())))
            for pieces in packer._pieces(placements, doc_ids, token_ids, counts, 0):
                lengths.extend(pieces["length"].to_pylist())

    _, peak_bytes = measure_memory(pack)
    assert sum(lengths) == packer.pool_tokens
    assert peak_bytes < 2 * ID_BYTES * packer.pool_tokens


@pytest.mark.parametrize("remembered", [0, 1000])
def test_hash_collisions_and_cache_eviction_preserve_token_ids(
    encoders, monkeypatch, remembered
):
    monkeypatch.setattr(
        "aerolake.llm.tokens.hash_strings",
        lambda words: np.zeros(len(words), np.uint64),
    )
    monkeypatch.setattr("aerolake.llm.tokens._MAX_REMEMBERED_WORDS", remembered)
    tokenizer, shared_encoder = encoders
    encoder = TextEncoder(tokenizer.to_str())
    assert encoder.by_word == shared_encoder.by_word
    for text in [
        "Runway 27, cleared.",
        "",
        "cleared: runway École 空港",
        f"{'long' * 20} Runway 27,",
    ] * 2:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None, database=None, derandomize=True)
@given(counts=st.lists(st.integers(1, 70), min_size=1))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(counts):
    packer = SequencePacker(capacity=32, quadratic_cost=0.125, min_cut=1)
    sequences = range(-(-sum(counts) // 32))
    used_capacity = Counter()
    costs = Counter()
    placed_tokens = Counter()
    for sequence, offset, document, start, length in packer.place(counts):
        remaining = counts[document] - start
        assert (offset, start) == (used_capacity[sequence], placed_tokens[document])
        assert remaining == max(
            count - placed_tokens[n] for n, count in enumerate(counts)
        )
        if candidate_costs := [
            costs[n] for n in sequences if used_capacity[n] + remaining <= 32
        ]:
            assert (length, costs[sequence]) == (remaining, min(candidate_costs))
        used_capacity[sequence] += length
        placed_tokens[document] += length
        costs[sequence] += packer.cost(length)
    assert (
        max(used_capacity.values()) <= 32
        and [placed_tokens[n] for n in range(len(counts))] == counts
    )


def test_avoids_tiny_fragments_and_limits_padding():
    counts = np.random.default_rng(1).lognormal(6.3, 1, 3000).astype(int).tolist()
    placements = list(SequencePacker().place(counts))
    assert sum(length for *_, length in placements) == sum(counts)
    assert all(
        length >= 16 or length == counts[document]
        for _, _, document, _, length in placements
    )
    assert sum(counts) > 0.995 * 2048 * len({sequence for sequence, *_ in placements})


def test_quadratic_cost_balances_attention_better_than_token_count():
    counts = (
        np.random.default_rng(0)
        .lognormal(5, 1, 3000)
        .clip(1, 1200)
        .astype(int)
        .tolist()
    )

    def compute_cost_stddev(packer):
        attention_costs = Counter()
        for sequence, *_, length in packer.place(counts):
            attention_costs[sequence] += length * length
        return pstdev(attention_costs.values())

    assert compute_cost_stddev(
        SequencePacker(quadratic_cost=0.01)
    ) < compute_cost_stddev(SequencePacker(quadratic_cost=0))


def test_pieces_reassemble_into_documents_and_sequences(spark):
    generator = TextGenerator(4)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generator.prose(generator.randrange(400), "cc") for _ in range(300)),
            ]
        )
    )
    texts[None] = "a document without an id"
    pieces_df = pack_documents(documents(spark, texts.items()))
    assert "Exchange" not in get_physical_plan(pieces_df)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces_df.collect():
        assert piece.ids_crc32 == zlib.crc32(piece.token_ids)
        by_document[piece.doc_id].append(
            (piece.start, piece.length, piece.doc_tokens, piece.token_ids)
        )
        by_sequence[piece.sequence_id].append(
            (piece.offset, piece.length, piece.doc_id, piece.token_ids)
        )

    def concat_token_ids(parts):
        starts, lengths, _, token_ids = zip(*sorted(parts))
        assert starts == tuple(accumulate(lengths[:-1], initial=0))
        return np.frombuffer(b"".join(token_ids), "<u4").tolist()

    for doc_id, text in texts.items():
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert concat_token_ids(by_document[doc_id]) == expected
        assert {total for _, _, total, _ in by_document[doc_id]} == {len(expected)}
    sequences = {
        sequence_id: concat_token_ids(parts)
        for sequence_id, parts in by_sequence.items()
    }
    assert max(map(len, sequences.values())) == 2048
    assert sum(map(len, sequences.values())) > 0.98 * 2048 * len(sequences)
    assembled = assemble_sequences(pieces_df).collect()
    assert {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assembled
    } == sequences


def test_packs_duplicate_rows_with_unique_sequence_ids_across_pools(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    docs_df = documents(spark, [(7, "one two three")] * 60)
    pieces = (
        SequencePacker(capacity=8, min_cut=1, pool_tokens=16)
        .pack(docs_df, resolve_tokenizer_path(VOCABULARY), END_ID)
        .collect()
    )
    assert [piece.length for piece in pieces] == [4] * 60
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == 60
