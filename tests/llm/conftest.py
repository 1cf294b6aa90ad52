"""Data directory fixtures for an edge-case corpus and an empty corpus."""

import pytest
from pyspark.sql import SparkSession

from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, TextGenerator, write_corpus

EDGE_CASE_URLS = [
    None,
    "",
    "no-scheme.example.com/en/",
    "://",
    "http://example.com",
    "HTTPS://WWW.Example.COM/en/Page?q=1#top",
    "http://xexample.com/en/",
    "http://example.com:8080/en/",
    "http://shop.example.com/EN/",
    "http://net/es/",
    "http://a.example.net?next=http://b.example.com/en/",
    "http://É.example.net/fr/é\n#x",
    "http://casino.example.org/" + "a1" * 50_000,
]


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    generator = TextGenerator(0)
    prose = [(generator.prose(80, lang), lang) for lang in SYLLABLES for _ in range(8)]
    texts = [
        *prose,
        *prose[:2],
        *((text, lang) for text in EDGE_CASE_TEXTS for lang in (None, "aa")),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(n - 5, *row) for n, row in enumerate(texts)],
        labels=[
            (n, generator.choice([0, 1, None]), generator.choice([0, 1, None]))
            for n in range(-9, 70, 2)
        ],
        benchmark=[
            (0, prose[3][0][:150]),
            (1, None),
            (2, "too short"),
            (None, prose[4][0]),
        ],
        pages=[(n, url, None) for n, url in enumerate(EDGE_CASE_URLS * 2)],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))
