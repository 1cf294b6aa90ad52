"""Tests that the quality rules and classifier separate clean prose from low-quality text."""

import math

import numpy as np
import pytest

from aerolake.llm.linear import Ftrl
from aerolake.llm.quality_classifier import train_quality_classifier
from aerolake.llm.quality_rules import (
    DivergenceRules,
    jensen_shannon_distance,
    build_language_profiles,
)
from aerolake.llm.sampling import sample_texts, with_labels
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator, documents
from tests.support.compare import values
from tests.support.rows import make_df_from_tuples

EXAMPLE_SCHEMA = "text string, label int"

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = {
    "shouting": str.upper,
    "symbols": lambda text: text.replace(" ", "### "),
    "keywords": lambda text: " | ".join(word for word in text.split() if len(word) > 5),
    "stutter": lambda text: " ".join(
        word for word in text.split()[:8] for _ in range(20)
    ),
}


def make_labelled_examples(generator, count):
    """Yield ``(text, lang, label)`` tuples, about a quarter of them corrupted (label 0)."""
    for _ in range(count):
        lang = generator.choice(list(SYLLABLES))
        corrupt = generator.choice([*TEXT_CORRUPTIONS.values(), *[None] * 12])
        text = generator.prose(generator.randrange(250, 600), lang)
        yield (corrupt(text), lang, 0) if corrupt else (text, lang, 1)


def assess_quality(spark, rules, rows):
    docs_df = documents(spark, ((n, *row[:2]) for n, row in enumerate(rows)))
    return [
        verdict
        for _, verdict in values(
            docs_df.select("doc_id", rules.assess("text", "lang").alias("verdict"))
        )
    ]


@pytest.fixture(scope="module")
def rules(spark):
    """Rules with language profiles built from a corpus in which a third of the rows duplicate one low-quality text."""
    rows = [
        *make_labelled_examples(TextGenerator(8), 200),
        *[(TextGenerator(0).prose(300).upper(), "aa")] * 100,
        (None, "aa"),
        ("x", None),
    ]
    return DivergenceRules(
        build_language_profiles(documents(spark, ((None, *row[:2]) for row in rows)))
    )


def test_jensen_shannon_distance_matches_known_values():
    distributions = np.array([[1, 0], [0, 1], [0.5, 0.5]])
    uniform_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert jensen_shannon_distance(distributions, np.array([1.0, 0])) == pytest.approx(
        [0, 1, uniform_distance]
    )


def test_rules_keep_clean_texts_and_drop_corrupted_texts(spark, rules):
    rows = list(make_labelled_examples(TextGenerator(9), 200))
    assert [verdict.kept for verdict in assess_quality(spark, rules, rows)] == [
        bool(label) for *_, label in rows
    ]
    docs_df = documents(spark, ((label, text, lang) for text, lang, label in rows))
    assert rules.keep(docs_df).columns == docs_df.columns
    assert values(rules.keep(docs_df), "doc_id") == [1] * sum(
        label for *_, label in rows
    )


def test_uses_declared_language_profile_or_falls_back_to_nearest(spark, rules):
    text = TextGenerator(10).prose(300, "bb")
    verdicts = assess_quality(
        spark, rules, [(text, lang) for lang in ("bb", "aa", None, "zz")]
    )
    assert [(row.reference, row.kept) for row in verdicts] == [
        ("bb", True),
        ("aa", False),
        ("bb", True),
        ("bb", True),
    ]


def test_short_texts_use_only_base_rules(spark, rules):
    at_min_length, below_min_length = assess_quality(
        spark, rules, [("A B C D E F G H I J", "aa"), ("a b c d e f g h i", "aa")]
    )
    assert (
        at_min_length.kept,
        at_min_length.character_distance,
        at_min_length.word_distance,
    ) == (True, None, None)
    assert (below_min_length.kept, below_min_length.base_failed) == (False, True)
    assert assess_quality(
        spark, DivergenceRules({}), [(TextGenerator(0).prose(300).upper(), "aa")]
    )[0].kept


def test_computes_base_rule_counts(spark, rules):
    verdict, null_text_verdict = assess_quality(
        spark,
        rules,
        [("a b c d é\n<#>\n \na b c d é\n \nA b c d é", None), (None, None)],
    )
    assert verdict[:7] == (16, 18, 3, 1, 10, True, False)
    assert null_text_verdict[:7] == (0, 0, 0, 0, 0, True, False)


@pytest.mark.parametrize(
    "shard_bytes", [2**22, 2**17], ids=["one shard", "several shards"]
)
def test_classifier_predicts_held_out_labels(spark, shard_bytes):
    train, test = (
        [
            (text, label)
            for text, _, label in make_labelled_examples(TextGenerator(seed), 200)
        ]
        for seed in (11, 12)
    )
    examples_df = make_df_from_tuples(
        spark,
        [*train, *train[:9], (None, 1), ("", 0), ("unlabelled", None)],
        EXAMPLE_SCHEMA,
    )
    model = train_quality_classifier(examples_df, learner=Ftrl(shard_bytes=shard_bytes))
    docs_df = documents(
        spark,
        [
            *((label, text) for text, label in test),
            *((None, text) for text in EDGE_CASE_TEXTS),
        ],
    )
    for label, score in docs_df.select("doc_id", model.score("text")).collect():
        assert 0 <= score <= 1 and label in (None, score >= 0.7)
    assert np.mean(model.weights == 0) > 0.9


def test_ftrl_updates_match_published_algorithm():
    learner = Ftrl(passes_per_round=1)
    rng = np.random.default_rng(0)
    feature_ids = [rng.choice(6, 3, replace=False) for _ in range(50)]
    inputs = rng.random((50, 3))
    targets = rng.random(50)
    z, n = [0.0] * 6, [0.0] * 6
    for active_ids, x, y in zip(feature_ids, inputs, targets):
        denominators = [
            (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
            for i in active_ids
        ]
        w = [
            -math.copysign(max(abs(z[i]) - learner.l1, 0), z[i]) / denominator
            for i, denominator in zip(active_ids, denominators)
        ]
        for i, weight, gradient in zip(
            active_ids, w, (1 / (1 + math.exp(-np.dot(w, x))) - y) * x
        ):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / learner.alpha
                * weight
            )
            n[i] += gradient**2
    state = np.zeros((2, 6))
    vectors = {
        "counts": np.full(50, 3),
        "features": np.ravel(feature_ids),
        "values": inputs.ravel(),
    }
    learner.learn(state, {**vectors, "targets": targets, "weights": np.ones(50)})
    assert state == pytest.approx(np.array([z, np.sqrt(n)]))


def test_sample_is_bounded_and_keeps_rare_labels_regardless_of_partitioning(spark):
    examples_df = make_df_from_tuples(
        spark,
        [(f"{n:036}", int(n < 20)) for n in range(3000)] + [("x" * 99_999, 2)] * 50,
        EXAMPLE_SCHEMA,
    )
    sample = values(sample_texts(examples_df, 60_000), "label", "weight", "text")
    majority_class_weights = [weight for label, weight, _ in sample if label == 0]
    assert 150 < len(majority_class_weights) <= 200 and sum(
        majority_class_weights
    ) == pytest.approx(2980)
    assert [row[:2] for row in sample if row[0]] == [(1, 1)] * 20 + [(2, 1)]
    assert (
        values(
            sample_texts(examples_df.repartition(5), 60_000), "label", "weight", "text"
        )
        == sample
    )


def test_with_labels_uses_majority_vote_and_respects_max_labels(spark):
    docs_df = documents(spark, ((n, str(n)) for n in [*range(5), None]))
    votes = [(0, 0), (0, 0), (0, 1), (1, 0), (1, 1), (2, None), (3, 1), (None, 1)]
    labels_df = make_df_from_tuples(spark, votes, "doc_id bigint, ok int")
    assert [label for _, label in values(with_labels(docs_df, labels_df, "ok"))] == [
        0,
        1,
        None,
        1,
        None,
        None,
    ]
    assert (
        with_labels(docs_df, labels_df, "ok", max_labels=2)
        .filter("label IS NOT NULL")
        .count()
        <= 2
    )
