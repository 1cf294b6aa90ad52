"""Allow or block URLs by rule, falling back to gradient-boosted trees on lexical features.

A URL's host is the text after its first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased. Its path
is the text after that up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. No Python runs on
the executors, and classification requires no shuffle, so hot hosts do not cause skew.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from aerolake.llm.sampling import sample_rows
from aerolake.session import stage

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 200_000

# Host keywords that indicate adult, gambling, drug, advertising and fraud sites.
BLOCKLIST_WORDS = (
    "adult escort porn xxx bet bets betting casino poker pills viagra ads adserver tracker malware phishing spam warez"
).split()

# URL components that are target-encoded by their block rate, as (source column, regex).
_AFFIXES = {
    "top_level_domain": ("host", r"(?:^|\.)([^.]*)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*\.[^.]*)\z"),
    "file_suffix": ("path", r"\.([^./]*)\z"),
    "first_folder": ("path", r"^/([^/]*)/"),
}
# Pseudo-count that smooths each affix's block rate toward the overall rate.
_PRIOR_URLS = 10
_FOLDS = 5


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """The fitted GBT model (None if all examples had the same label), affix counts and overall block rate."""

    trees: GBTClassificationModel | None
    affixes: DataFrame
    blocked_share: float

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``block_score``, between 0 and 1. Requires ``url``, ``host`` and ``path`` columns."""
        if self.trees is None:
            return df.withColumn("block_score", lit(self.blocked_share))
        scored_df = self.trees.transform(
            _with_features(df, self.affixes, self.blocked_share)
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("block_score")
        )


def extract_host(url: Column | str) -> Column:
    """Extract the URL's host, with ASCII letters lowercased."""
    return translate(
        _extract_or_empty(url, r"://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    """Extract the URL's path."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a ``(name, verdict)`` struct for the longest matching rule, or null. Ties go to the first rule."""
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
    return matched_rule


def label_by_keywords(
    pages_df: DataFrame, keywords: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Build ``(url, label)`` examples when reviewed ones are unavailable: 1 if a host word is a keyword, else 0."""
    host_words = split(extract_host("url"), "[^a-z]+")
    return pages_df.select(
        "url",
        exists(host_words, lambda word: word.isin(*keywords))
        .cast("int")
        .alias("label"),
    )


def train_url_model(
    examples_df: DataFrame,
    trees: int = 15,
    max_depth: int = 4,
    max_urls: int = MAX_TRAINING_URLS,
) -> UrlModel:
    """Train a GBT classifier on a sample of at most ``max_urls`` deduplicated ``(url, label)`` rows; 1 means block.

    Rows with nulls are dropped, and a URL with conflicting labels counts as blocked. Affix block rates are computed
    out-of-fold to prevent target leakage. With no examples, the model allows every URL.
    """
    deduped_df = (
        examples_df.select("url", "label")
        .dropna()
        .groupBy("url")
        .agg(F.max("label").cast("double").alias("label"))
    )
    sample_df = _with_host_and_path(
        sample_rows(deduped_df, max_urls, "url")
    ).withColumn("fold", pmod(F.hash("url"), _FOLDS))
    block_rate = sample_df.agg(zeroifnull(avg("label"))).first()[0]
    affix_labels_df = sample_df.select(
        explode(array(*_affix_keys().values())).alias("affix"), "fold", "label"
    )

    def sum_out_of_fold(value_sql: str) -> Column:
        return array(
            *(
                expr(f"sum(if(fold = {fold}, 0, {value_sql}))")
                for fold in range(_FOLDS + 1)
            )
        )

    count_exprs = sum_out_of_fold("label").alias("blocked"), sum_out_of_fold("1").alias(
        "urls"
    )
    affix_counts_df = stage(affix_labels_df.groupBy("affix").agg(*count_exprs))
    if block_rate in (0, 1):
        return UrlModel(None, affix_counts_df, block_rate)
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    )
    train_df = _with_features(
        sample_df, affix_counts_df, block_rate, col("fold")
    ).select("url", "features", "label")
    # Each level of each tree scans the sample, so coalesce it to a few partitions and sort for a deterministic order.
    train_df = (
        stage(train_df)
        .coalesce(examples_df.sparkSession.sparkContext.defaultParallelism)
        .sortWithinPartitions("url")
    )
    return UrlModel(classifier.fit(train_df), affix_counts_df, block_rate)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row's ``url``.

    If no rule matches, as with null and empty URLs, ``rule`` is null and URLs scoring at least ``threshold`` are
    blocked. Existing columns with these five names are replaced; other columns and the row count are preserved.
    """
    output_cols = ["host", "path", "rule", "verdict", "block_score"]
    scored_df = model.with_score(
        _with_host_and_path(
            pages_df.drop(*output_cols).select(struct("*").alias("page"), "url")
        )
    )
    rule = match_longest_rule(col("host"), col("path"), rules)
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    classified_df = scored_df.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], model_verdict)}
    )
    return classified_df.select("page.*", *output_cols)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the features derived from the URL string alone, keyed by name."""
    url = coalesce(url, lit(""))
    query = _extract_or_empty(url, r"^[^?#]*\?([^#]*)")

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "first_label_length": length(substring_index(host, ".", 1)),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits, using run lengths of the sorted characters as counts."""
    runs = regexp_extract_all(
        array_join(sort_array(split(text, "")), ""), lit(r"(?s)(.)\1*+"), 0
    )
    weighted_log_sum = aggregate(
        runs, lit(0.0), lambda acc, run: acc + length(run) * log2(length(run))
    )
    return when(
        length(text) > 0, log2(length(text)) - weighted_log_sum / length(text)
    ).otherwise(0.0)


def _extract_or_empty(text: Column | str, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))


def _with_host_and_path(df: DataFrame) -> DataFrame:
    return df.withColumns({"host": extract_host("url"), "path": extract_path("url")})


def _affix_keys() -> dict[str, Column]:
    return {
        name: xxhash64(lit(name), _extract_or_empty(column, pattern))
        for name, (column, pattern) in _AFFIXES.items()
    }


def _with_features(
    df: DataFrame,
    affix_counts_df: DataFrame,
    prior: float,
    holdout_fold: Column | None = None,
) -> DataFrame:
    """Add the ``features`` vector. Affix counts are safe to broadcast: a few narrow rows per URL of a bounded sample."""
    fold = lit(_FOLDS) if holdout_fold is None else holdout_fold
    blocked_count, url_count = (
        zeroifnull(get(name, fold)) for name in ("blocked", "urls")
    )
    for name, join_key in _affix_keys().items():
        joined_df = df.withColumn("affix", join_key).join(
            broadcast(affix_counts_df), "affix", "left"
        )
        df = joined_df.select(
            *df.columns,
            ((blocked_count + _PRIOR_URLS * prior) / (url_count + _PRIOR_URLS)).alias(
                name
            ),
        )
    features = [
        *lexical_features(col("url"), col("host"), col("path")).values(),
        *map(col, _AFFIXES),
    ]
    return df.withColumn(
        "features",
        array_to_vector(array(*(feature.cast("double") for feature in features))),
    )
