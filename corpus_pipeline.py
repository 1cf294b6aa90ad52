"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All but the last are filters that preserve the input columns. Null and empty texts are dropped
in the first stage, and duplicate rows in the third. Every stage accepts empty input.

Usage: ``spark-submit corpus_pipeline.py DATA OUTPUT``
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm.corpus import read_corpus
from aerolake.llm.decontamination import ContainmentSearch
from aerolake.llm.jobs import pack_documents
from aerolake.llm.language_id import train_language_model
from aerolake.llm.near_duplicates import JaccardJoin
from aerolake.llm.quality_rules import DivergenceRules, build_language_profiles
from aerolake.session import build_session, stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are confidently classified as one of the corpus's labelled languages.

    If there are no labels to train on, only texts that contain no letters are dropped.
    """
    model = train_language_model(docs)
    return (
        model.keep(docs)
        if model.languages
        else docs.filter(docs["text"].rlike(r"\p{L}"))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and match their language profile, or the nearest one if unlabelled."""
    return DivergenceRules(build_language_profiles(docs)).keep(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. Texts without words are never clustered."""
    return JaccardJoin().deduplicate(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return ContainmentSearch().decontaminate(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks, with their IDs and positions in the packed sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session("corpus pipeline"), data_dir).write.parquet(output)
