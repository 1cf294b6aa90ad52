"""Tests for language identification against a per-word reference implementation."""

import math
import re
from collections import Counter
from statistics import fmean

import pytest

from aerolake.llm.language_id import train_language_model
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator, documents
from tests.support.compare import values

LENGTHS = (0, 5, 4, 3, 2, 1)


def tokenize(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def features(word, length):
    padded = f" {word} " if length > 1 else word
    return (
        [padded[i : i + length] for i in range(len(padded) - length + 1)]
        if length
        else [word]
    )


@pytest.fixture(scope="module")
def training():
    generator = TextGenerator(5)
    return [
        (f"{generator.prose(size, lang)} shared word", lang)
        for lang in SYLLABLES
        for size in (50, 9 * ord(lang[0]))
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    invalid_rows = [(None, "aa"), ("zzz zzz", None), ("zzz", "und")]
    return train_language_model(
        documents(
            spark, ((None, *row) for row in [*training, *training, *invalid_rows])
        )
    )


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify("text").alias("found")
    )
    return [tuple(row) for _, row in values(predictions_df)]


def test_scores_match_reference_backoff_model(spark, training, model):
    counts = {(lang, length): Counter() for lang in SYLLABLES for length in LENGTHS}
    for text, lang in training:
        for length in LENGTHS:
            counts[lang, length].update(
                feature for word in tokenize(text) for feature in features(word, length)
            )

    def score_word(lang, word):
        for length in LENGTHS:
            counters, lang_counts = [
                counts[other, length] for other in SYLLABLES
            ], counts[lang, length]
            if known_features := [
                feature
                for feature in features(word, length)
                if any(feature in counter for counter in counters)
            ]:
                unseen_prob = 0.1 / max(counter.total() for counter in counters)
                return fmean(
                    math.log(
                        (lang_counts[feature] / lang_counts.total() or unseen_prob)
                        / unseen_prob
                    )
                    for feature in known_features
                )
        return None

    texts = [
        "shared",
        "Word, shared!",
        "ka sch",
        "kasch oiein",
        "xxkaxx",
        "hs",
        "ka 空港",
        "verachx eaument",
        "qq z",
    ]
    for text, (lang, score) in zip(texts, predict_languages(spark, model, texts)):
        words = tokenize(text)
        logits = {
            name: sum(score_word(name, word) or 0 for word in words)
            / math.sqrt(len(words))
            for name in SYLLABLES
        }
        coverage = fmean(score_word("aa", word) is not None for word in words)
        assert lang == max(logits, key=logits.get)
        assert score == pytest.approx(
            coverage * math.exp(logits[lang]) / sum(map(math.exp, logits.values())),
            rel=1e-4,
        )


def test_predicts_language_of_unseen_texts_using_all_words(spark, model):
    generator = TextGenerator(6)
    languages = list(SYLLABLES) * 30
    texts = [generator.prose(6, lang) for lang in languages] + [
        f"{generator.prose(20_000)} {generator.prose(40_000, 'bb')}"
    ]
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        *languages,
        "bb",
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3", "\u0301"]
    for text, (lang, score) in zip(texts, predict_languages(spark, model, texts)):
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")


def test_keep_filters_by_confidence_and_language(spark, model):
    docs = documents(
        spark,
        enumerate(
            [
                TextGenerator(7).prose(30),
                TextGenerator(7).prose(30, "bb"),
                "空港",
                "123",
                None,
            ]
        ),
    )
    assert model.keep(docs).columns == docs.columns
    assert values(model.keep(docs), "doc_id") == [0, 1]
    assert values(model.keep(docs, wanted=["bb"]), "doc_id") == [1]


def test_model_trained_without_labels_predicts_undetermined(spark):
    assert predict_languages(
        spark, train_language_model(documents(spark, [(1, "ka to")])), ["ka to"]
    ) == [("und", 0)]
