"""Jobs that run this package's operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from aerolake.llm.corpus import read_corpus
from aerolake.llm.decontamination import ContainmentSearch
from aerolake.llm.language_id import train_language_model
from aerolake.llm.near_duplicates import JaccardJoin
from aerolake.llm.packing import SequencePacker, resolve_tokenizer_path
from aerolake.llm.quality_classifier import train_quality_classifier
from aerolake.llm.quality_rules import DivergenceRules, build_language_profiles
from aerolake.llm.sampling import in_fold, with_labels
from aerolake.llm.sharding import shuffle_into_shards
from aerolake.llm.toxicity import train_toxicity_model
from aerolake.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_keywords,
    train_url_model,
)

# Tokenizer vocabulary and end-of-document token id used for sequence packing.
VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# Curated allow/block rules for hosts and paths.
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

SHARDS = 40
# Storage overhead per document, in addition to its text.
_RECORD_OVERHEAD_BYTES = 16


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination by pairing each document with every benchmark item it contains."""
    docs, benchmark_items = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ContainmentSearch().find(docs, benchmark_items)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of them from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 0, 5)
    model = train_toxicity_model(
        _load_training_texts(spark, data_dir, "toxic", held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), threshold=0.5)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk with a checksum of its token ids."""
    return pack_documents(read_corpus(spark, data_dir, "documents")).drop("token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 25% of them from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 2, 4)
    model = train_quality_classifier(
        _load_training_texts(spark, data_dir, "quality", held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), threshold=0.7)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 2, 4)
    prediction = train_language_model(docs.filter(~held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base quality rules and its language's reference distributions."""
    docs = read_corpus(spark, data_dir, "documents")
    verdict = DivergenceRules(build_language_profiles(docs)).assess("text", "lang")
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs with the curated rules, falling back to a tree model trained on keyword-labelled hosts."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, URL_RULES, train_url_model(label_by_keywords(pages))
    ).drop("url")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near duplicates, identified by its minimum ``doc_id``."""
    return JaccardJoin().components(read_corpus(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards of equal row count and return each document's shard, size and checksum.

    ``grown_shard`` is null because shuffling does not guarantee stable assignments when a shard is added.
    """
    sharded = shuffle_into_shards(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    return sharded.withColumn("text", coalesce("text", lit(""))).selectExpr(
        "doc_id",
        f"bigint(octet_length(text)) + {_RECORD_OVERHEAD_BYTES} AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents with the production vocabulary, adding a CRC-32 of each chunk's token ids."""
    chunks = (
        SequencePacker()
        .pack(docs, resolve_tokenizer_path(VOCABULARY), END_ID)
        .withColumn("ids_crc32", crc32("token_ids"))
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_cost",
        "token_ids",
    )


def _load_training_texts(
    spark: SparkSession, data_dir: str, label: str, held_out: Column
) -> DataFrame:
    docs, labels = (
        read_corpus(spark, data_dir, name).filter(~held_out)
        for name in ("documents", "labels")
    )
    return with_labels(docs, labels, label)


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
