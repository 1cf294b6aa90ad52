"""Tests that URL filtering applies the longest matching rule and falls back to the tree model."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from aerolake.llm.jobs import URL_RULES
from aerolake.llm.url_filter import (
    entropy,
    classify_urls,
    label_by_keywords,
    train_url_model,
)
from tests.support.compare import get_physical_plan, values
from tests.support.rows import make_df_from_tuples

EXAMPLE_SCHEMA = "url string, label int"


def make_labelled_examples(rng, count):
    """Yield ``(url, label)`` for benign URLs and three kinds to block: random hosts, long queries and a suspicious TLD."""
    for _ in range(count):
        domain = "".join(rng.choices(["ka", "to", "mi", "ra", "su"], k=4))
        kind = rng.randrange(8)
        suspicious_urls = [
            f"http://{rng.getrandbits(64):x}.example/a",
            f"http://{domain}.example/a?"
            + "&".join(f"p{n}=x" for n in range(rng.randrange(5, 12))),
            f"http://{domain}.invalid/news/{rng.randrange(999)}",
        ]
        yield (
            (suspicious_urls[kind], 1)
            if kind < 3
            else (f"http://{domain}.example/news/{rng.randrange(999)}?page={kind}", 0)
        )


def test_applies_longest_matching_rule(spark):
    expected = {
        "https://m.example.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "HTTP://A.WWW.Example.com/en/?x#y": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_df_from_tuples(
        spark,
        [(url, "old", "kept") for url in [*expected] * 2],
        "url string, rule string, features string",
    )
    classified_df = classify_urls(
        pages_df,
        URL_RULES,
        train_url_model(make_df_from_tuples(spark, [], EXAMPLE_SCHEMA)),
    )
    actual = Counter(
        values(classified_df, "url", "features", "host", "path", "rule", "verdict")
    )
    assert actual == {(url, "kept", *outcome): 2 for url, outcome in expected.items()}


def test_tree_model_classifies_held_out_urls(spark):
    examples_df = make_df_from_tuples(
        spark,
        [
            *make_labelled_examples(Random(0), 3000),
            (None, 1),
            ("http://a.example/", None),
        ],
        EXAMPLE_SCHEMA,
    )
    model = train_url_model(examples_df, trees=5, max_urls=1000)
    pages_df = make_df_from_tuples(
        spark, make_labelled_examples(Random(1), 500), EXAMPLE_SCHEMA
    ).withColumn("probability", lit("unrelated"))
    classified_df = classify_urls(pages_df, (), model)
    assert "Exchange hashpartitioning" not in get_physical_plan(classified_df)
    assert (
        sum(
            (verdict == "block") != label
            for label, verdict in values(classified_df, "label", "verdict")
        )
        <= 5
    )


def test_entropy_counts_code_points(spark):
    texts = ["", "aaaa", "abab", "a\n\n🛫🛫é.\\", "ab" * 50_000 + "c"]
    expected = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    entropy_df = make_df_from_tuples(
        spark, enumerate(texts), "n int, text string"
    ).select("n", entropy(col("text")).alias("bits"))
    assert [bits for _, bits in values(entropy_df)] == pytest.approx(expected, abs=1e-9)


def test_keywords_match_only_whole_words_in_host(spark):
    urls = [
        "http://free-bets.example/",
        "http://CASINO24.example/",
        "http://alphabets.example/casino",
        None,
    ]
    examples_df = label_by_keywords(
        make_df_from_tuples(spark, ((url,) for url in urls), "url string")
    )
    assert dict(values(examples_df)) == dict(zip(urls, [1, 1, 0, 0]))
