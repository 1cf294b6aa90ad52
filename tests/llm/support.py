"""Builders for small edge-case corpora and reference implementations of the operators."""

import re
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from aerolake.llm.corpus import TABLE_SCHEMAS
from tests.support.rows import add_parquet_file, make_df_from_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO\tthree",
    "one two three\n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\u0301 \u0301",
    "no\xa0break\u2028line\x1cfield\x85next \x00 nul",
    "12345 !!! ### <|endoftext|> it's 'tis",
    "空港 🛫 " * 40,
    "x" * 300_000,
    "same line\n\nsame line\n \n \nsame line\r\n",
    " ".join(f"w{n * n % 7919}" for n in range(60_000)),
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "text_key",
    "label",
    "size",
    "score",
    "count",
    "task",
    "row",
    "tokens",
    "verdict",
    "lot",
    "sender",
    "a.b",
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka to mi ra su ne ho".split(),
    "bb": "sch ein ung ver ach zü".split(),
    "cc": "eau oi qué lle ment ç".split(),
}


class TextGenerator(Random):
    """Generates random text in which a few short words occur frequently."""

    def words(self, count: int, lang: str = "aa") -> list[str]:
        return [
            "".join(self.choices(SYLLABLES[lang], k=self.choice([1, 1, 2, 3, 4])))
            for _ in range(count)
        ]

    def prose(self, count: int, lang: str = "aa") -> str:
        words = self.words(count, lang)
        return " ".join(
            " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
        )

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            i = self.randrange(len(words))
            words[i : i + self.randrange(2)] = self.words(self.randrange(2))
        return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples.

    Includes extra columns with conflicting names, which must not affect operator results.
    """
    df = make_df_from_tuples(
        spark,
        ((*row, None)[:3] for row in rows),
        "doc_id bigint, text string, lang string",
    )
    return df.coalesce(3).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        add_parquet_file(
            data_dir / f"{name}.parquet",
            (dict(zip(schema.names, row)) for row in tables.get(name, ())),
            schema,
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def shingle_set(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_similar_pairs(
    texts: dict[int, str | None], threshold_pct: int = 80, width: int = 5
) -> set[tuple[int, int]]:
    doc_shingles = sorted(
        (doc_id, shingle_set(text, width)) for doc_id, text in texts.items()
    )
    return {
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(doc_shingles, 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    }


def find_connected_components(
    ids: Iterable[int], edges: set[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
