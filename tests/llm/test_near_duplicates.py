"""Tests that the Jaccard join finds exactly the same pairs as a brute-force comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from aerolake.llm import set_join, signature_tree
from aerolake.llm.near_duplicates import JaccardJoin, count_near_duplicates
from aerolake.llm.signature_tree import build_leaves, find_candidate_pairs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    brute_force_similar_pairs,
    documents,
    find_connected_components,
    shingle_set,
)
from tests.support.compare import values
from tests.support.rows import make_df_from_tuples


@pytest.fixture(scope="module")
def texts():
    """Texts with a near-threshold cluster, an edit chain, shared passages, exact duplicates and pairs at exactly 80%."""
    generator = TextGenerator(1)
    base = generator.prose(120)
    passage = generator.prose(70)
    chain = [generator.prose(150)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 3))
    nested_set_sizes = {"a": (100, 80), "b": (100, 79), "c": (5, 4), "d": (80, 64, 51)}
    all_texts = [
        *(generator.edited(base, generator.randrange(9)) for _ in range(150)),
        *(
            f"{generator.prose(generator.randrange(1, 40))} {passage}"
            for _ in range(40)
        ),
        *(generator.prose(generator.randrange(1, 90)) for _ in range(40)),
        *chain,
        *(
            " ".join(f"{prefix}{n}" for n in range(size + 4))
            for prefix, sizes in nested_set_sizes.items()
            for size in sizes
        ),
        *EDGE_CASE_TEXTS * 2,
        generator.edited(EDGE_CASE_TEXTS[-1], 30),
    ]
    return dict(zip(generator.sample(range(-99, 900), len(all_texts)), all_texts))


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(block_weight=4000), JaccardJoin(2, 50, 9000)],
    ids=["whole", "blocks", "loose"],
)
def test_components_match_brute_force(spark, texts, join):
    component_ids = find_connected_components(
        texts, brute_force_similar_pairs(texts, join.percent, join.shingle_words)
    )
    expected = sorted(
        (doc_id, len(shingle_set(text, join.shingle_words)), component_ids[doc_id])
        for doc_id, text in texts.items()
    )
    assert values(join.components(documents(spark, texts.items()))) == expected


def test_pairs_and_membership_cover_all_similar_pairs(spark, texts):
    pairs_df, membership_df = JaccardJoin(block_weight=4000).pairs(
        documents(spark, texts.items())
    )
    representatives = dict(values(membership_df))
    pairs = values(pairs_df, "doc_id", "other_doc_id")
    expected_pairs = brute_force_similar_pairs(texts)
    representative_pairs = {
        (a, b): tuple(sorted((representatives[a], representatives[b])))
        for a, b in combinations(sorted(texts), 2)
    }
    assert len(pairs) == len(distinct_pairs := set(pairs))
    assert {
        pair
        for pair, (a, b) in representative_pairs.items()
        if a == b or (a, b) in distinct_pairs
    } == expected_pairs
    degrees = Counter(doc_id for pair in expected_pairs for doc_id in pair)
    assert values(count_near_duplicates(pairs_df, membership_df)) == [
        (doc_id, degrees[doc_id]) for doc_id in sorted(texts)
    ]


def test_multi_branch_trees_find_all_pairs(spark):
    rng = np.random.default_rng(0)
    token_sets = [
        set(rng.choice(24, rng.integers(15, 23), replace=False).tolist())
        for _ in range(120)
    ]
    schema = "set_id bigint, size bigint, tokens array<bigint>"
    sets_df = make_df_from_tuples(
        spark,
        ((n, len(tokens), list(tokens)) for n, tokens in enumerate(token_sets)),
        schema,
    )
    pairs = combinations(enumerate(token_sets), 2)
    expected = [
        (m, n, len(a & b))
        for (m, a), (n, b) in pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    assert (
        values(
            set_join.find_similar_pairs(sets_df, 80, block_weight=2048, branch_blocks=3)
        )
        == expected
    )


def test_large_near_duplicate_cluster_skips_block_pairing(spark, monkeypatch):
    monkeypatch.setattr(set_join, "_promising_tiles", None)
    generator = TextGenerator(2)
    base = generator.prose(200)
    cluster_df = documents(
        spark, enumerate([base, *(generator.edited(base, 2) for _ in range(3000))])
    )
    assert set(
        values(JaccardJoin(block_weight=50_000).components(cluster_df), "component_id")
    ) == {0}


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    a, b, c = (TextGenerator(seed).prose(60) for seed in range(3))
    docs_df = documents(
        spark,
        [(1, a), (1, a), (1, b), (2, b), (None, b), (None, c), (3, None), (3, None)],
    )
    actual = values(JaccardJoin().components(docs_df), "doc_id", "component_id")
    assert actual == [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (None, 1),
        (None, None),
    ]
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(
        [(1, a), (1, b), (None, c), (3, None), (3, None)]
    )


def leaves(token_sets, width):
    sizes = np.array([len(tokens) for tokens in token_sets])
    bits = np.concatenate([sorted(tokens) for tokens in token_sets]) % width
    return build_leaves(bits, sizes, sizes, np.zeros(len(token_sets), bool), width)


def test_traversal_prunes_subtrees_and_tolerates_bit_collisions(monkeypatch):
    token_sets = [
        set(range(30 * (n // 2), 30 * (n // 2) + 20 + n % 2)) for n in range(512)
    ]
    comparison_counts = []
    original_filter = signature_tree._promising
    monkeypatch.setattr(
        signature_tree,
        "_promising",
        lambda *args: comparison_counts.append(len(args[1])) or original_filter(*args),
    )

    def collect_candidates(width):
        return {
            pair
            for i, j, _ in find_candidate_pairs(leaves(token_sets, width), None, 80)
            for pair in zip(i.tolist(), j.tolist())
        }

    expected_pairs = {(n, n + 1) for n in range(0, 512, 2)}
    assert collect_candidates(width=10_000) == expected_pairs
    assert sum(comparison_counts) < 4 * len(token_sets)
    assert collect_candidates(width=7) >= expected_pairs
