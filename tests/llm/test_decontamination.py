"""Tests for the containment search against a brute-force comparison of all document-item pairs."""

import pytest

from aerolake.llm.decontamination import ContainmentSearch
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents, plain_shingles
from tests.support.compare import values
from tests.support.rows import make_df_from_tuples

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def corpus():
    """Build items of 5 to 600 words, and documents with exact, edited, reformatted, split or partial copies of them."""
    generator = TextGenerator(3)
    items = [
        generator.prose(length)
        for length in (5, 6, 9, 14, 20, 21, 37, 59, 130, 600)
        for _ in range(3)
    ]
    texts = [*EDGE_CASE_TEXTS, *(generator.prose(200) for _ in range(30))]
    for item in items:
        split_pos = item.index(" ", len(item) // 3)
        split_item = f"{item[split_pos:]} {generator.prose(300)} {item[:split_pos]}"
        for variant in (
            item,
            generator.edited(item, 2),
            item.upper().replace(" ", " |\n"),
            split_item,
            item[:split_pos],
        ):
            texts.append(
                f"{generator.prose(generator.choice([0, 9, 3000]))} {variant} {generator.prose(generator.randrange(30))}"
            )
    return list(enumerate(texts)), list(
        enumerate([*items, items[9], None, "", "one two three"])
    )


@pytest.mark.parametrize(
    "block_bytes", [2**24, 8000], ids=["one block", "several blocks"]
)
def test_search_matches_brute_force(spark, corpus, block_bytes):
    docs, items = (
        [(key, plain_shingles(text)) for key, text in rows] for rows in corpus
    )
    containments = (
        (doc_id, item_id, len(a & b) / len(b))
        for doc_id, a in docs
        for item_id, b in items
        if b
    )
    expected = [row for row in containments if row[2] >= 0.8]
    search = ContainmentSearch(block_bytes=block_bytes)
    tables = documents(spark, corpus[0]), make_df_from_tuples(
        spark, corpus[1], ITEM_SCHEMA
    )
    assert values(search.find(*tables), "doc_id", "item_id", "containment") == expected
    assert set(values(search.decontaminate(*tables), "doc_id")) == dict(docs).keys() - {
        row[0] for row in expected
    }


def test_handles_nulls_and_duplicates_and_reports_match_span(spark):
    item = "what is the capital of atlantis"
    leak = f"Quiz: {item}? Nobody knows."
    docs = documents(
        spark,
        [
            (1, leak),
            (1, leak),
            (1, "a clean text with the same id"),
            (None, leak),
            (2, None),
        ],
    )
    items = make_df_from_tuples(spark, [(None, item), (None, item)], ITEM_SCHEMA)
    assert values(ContainmentSearch().find(docs, items)) == [
        (doc_id, None, 1.0, 1, 7) for doc_id in (1, 1, None)
    ]
    clean_df = ContainmentSearch().decontaminate(docs, items)
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == [
        (1, "a clean text with the same id"),
        (2, None),
    ]
    assert ContainmentSearch().decontaminate(docs, items.filter("false")).count() == 5


def test_all_item_sizes_leave_margin_for_false_negative_rate():
    assert min(map(ContainmentSearch().agreements_needed, range(1, 1100))) > 1
