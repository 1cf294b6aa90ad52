"""Quality rules that reject documents whose distributions diverge from their language's reference profile.

Two histograms are compared with the profile by Jensen-Shannon distance: character classes, and frequencies of the
language's most common words. The first catches symbol-heavy and all-caps text, and the second catches keyword lists.
Two base rules apply first: a document needs at least ten words, and at most 20% of them may be in repeated n-grams.
Words are delimited by ASCII whitespace.
"""

import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from aerolake.llm import arrays
from aerolake.llm.corpus import text_key
from aerolake.llm.language_id import collect_languages
from aerolake.llm.words import (
    TokenizedTexts,
    map_texts,
    per_text,
    sanitize_utf8,
    tokenize_on_whitespace,
)
from aerolake.operators.keyed import top_per_key
from aerolake.session import stage

# Characters counted as symbols, and the full set of character classes.
SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "other letter",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

_RULE_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reference string, character_distance double, word_distance double"
)
# A text that accounts for more than this fraction of the rows is counted only once when building profiles.
_DOMINANT_SHARE = 0.001
# Number of steps used to quantize a document's character class shares before taking the median.
_SHARE_STEPS = 250


class LanguageProfile(NamedTuple):
    """A language's character class and common word distributions. The last word share covers all other words."""

    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class DivergenceRules:
    """Per-language reference profiles and distance thresholds. Distances use base 2, so they range from 0 to 1.

    Small samples diverge from their source distribution through sampling noise alone. Distances are therefore not
    computed below the minimum length. Otherwise, the squared threshold is raised by ``chance_allowance`` times the
    divergence expected from noise.
    """

    references: dict[str, LanguageProfile]
    max_character_distance: float = 0.25
    max_word_distance: float = 0.2
    min_characters: int = 100
    min_words: int = 30
    chance_allowance: float = 1.5

    def assess(self, text: Column | str, lang: Column | str) -> Column:
        """Return a struct of whole-text counts, distances, ``base_failed`` and the overall result ``kept``.

        ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
        one, and ``n_repeat_words`` counts words in repeated 5-grams. A null text has no words and fails. If the
        language is null or has no profile, the nearest profile is used, with ties going to the first. A distance
        that is not computed is null and never rejects a text, so without profiles only the base rules apply.
        """
        return per_text(self._assess, _RULE_RESULT_SCHEMA, text, sanitize_utf8(lang))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to documents that pass the rules based on ``text`` and ``lang``, preserving all columns."""

        def is_kept(texts: pa.Array, langs: pa.Array) -> pa.Array:
            return self._assess(texts, langs).field("kept")

        return docs.where(per_text(is_kept, "boolean", "text", sanitize_utf8("lang")))

    def _assess(self, texts: pa.Array, langs: pa.Array) -> pa.StructArray:
        words = tokenize_on_whitespace(texts)
        class_counts = _count_character_classes(texts)
        repeat_counts = _count_repeated_words(words)
        base_failed = _fails_base_rules(words.counts, repeat_counts)
        reference_langs, distances, threshold_ratios = self._compare(
            words, class_counts, langs
        )
        return arrays.to_struct_array(
            n_words=words.counts,
            word_chars=words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
            n_symbols=class_counts[:, CHARACTER_CLASSES.index("symbol")],
            n_dup_lines=np.fromiter(
                map(_count_duplicate_lines, arrays.strings(texts.cast(pa.binary()))),
                np.int64,
            ),
            n_repeat_words=repeat_counts,
            base_failed=base_failed,
            kept=~base_failed & ~(threshold_ratios > 1),
            reference=pa.array(reference_langs, pa.string()),
            character_distance=pa.array(distances[0], from_pandas=True),
            word_distance=pa.array(distances[1], from_pandas=True),
        )

    def _compare(
        self, words: TokenizedTexts, class_counts: np.ndarray, langs: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's reference language, both distances, and the larger distance-to-threshold ratio."""
        langs, vocab, doc_indices = (
            arrays.strings(langs),
            _normalize_vocabulary(words),
            arrays.counts_to_segment_ids(words.counts),
        )
        lacks_profile = np.array([lang not in self.references for lang in langs])
        reference_langs = np.full(len(langs), None)
        distances = np.full((2, len(langs)), np.nan)
        threshold_ratios = np.full(len(langs), np.nan)
        for lang in sorted(
            self.references.keys() if lacks_profile.any() else set(langs)
        ):
            class_shares, common_words, word_shares = self.references[lang]
            word_bins = (
                pc.index_in(vocab, pa.array(common_words, pa.string()))
                .fill_null(len(common_words))
                .to_numpy()
            )
            word_counts = arrays.crosstab(
                doc_indices, word_bins[words.codes], (len(langs), len(word_shares))
            )
            lang_distances, ratios = zip(
                self._distance(
                    class_counts,
                    class_shares,
                    self.min_characters,
                    self.max_character_distance,
                ),
                self._distance(
                    word_counts, word_shares, self.min_words, self.max_word_distance
                ),
            )
            max_ratios = np.fmax(*ratios)
            use_profile = (langs == lang) | lacks_profile & (
                np.equal(reference_langs, None) | (max_ratios < threshold_ratios)
            )
            reference_langs[use_profile], threshold_ratios[use_profile] = (
                lang,
                max_ratios[use_profile],
            )
            distances[:, use_profile] = np.array(lang_distances)[:, use_profile]
        return reference_langs, distances, threshold_ratios

    def _distance(
        self, counts: np.ndarray, shares: np.ndarray, min_samples: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        num_samples = np.maximum(counts.sum(axis=1), 1)
        distance = np.where(
            num_samples >= min_samples,
            jensen_shannon_distance(counts / num_samples[:, None], shares),
            np.nan,
        )
        noise_divergence = (len(shares) - 1) / (8 * np.log(2) * num_samples)
        return distance, distance / np.sqrt(
            threshold**2 + self.chance_allowance * noise_divergence
        )


def build_language_profiles(
    docs: DataFrame, num_common_words: int = 20
) -> dict[str, LanguageProfile]:
    """Build a reference profile per ``lang`` from the ``text`` of all documents that pass the base rules.

    Character classes use the median share, which is robust to low-quality outliers. Rows without a language are
    ignored unless no row has one, in which case they all form a single profile. Ties among the most common words are
    broken alphabetically. Duplicates count once per occurrence unless they would dominate the corpus.
    """
    schema = "lang string, kind string, step bigint, word string, count bigint"
    partial_counts = map_texts(_deduplicate_dominant_texts(docs), _count_items, schema)
    totals = partial_counts.groupBy("lang", "kind", "step", "word").agg(
        F.sum("count").alias("count")
    )
    top_counts = stage(
        top_per_key(
            totals, ["lang", "kind", "step"], [desc("count"), "word"], num_common_words
        )
    )
    counts_by_lang = {
        lang: defaultdict(dict) for lang in collect_languages(top_counts, "lang")
    }
    for lang, kind, step, word, count, _ in sorted(
        top_counts.collect(), key=lambda row: row["rank"]
    ):
        counts_by_lang[lang][kind][word or step] = count
    if len(counts_by_lang) > 1:
        counts_by_lang.pop("", None)

    def build_profile(counts: dict[str, dict]) -> LanguageProfile:
        medians = (
            np.array([_median_step(counts[name]) for name in CHARACTER_CLASSES])
            + 1 / _SHARE_STEPS
        )
        word_counts = list(counts["word"].values())
        total = counts["total"][None]
        return LanguageProfile(
            medians / medians.sum(),
            list(counts["word"]),
            np.array([*word_counts, total - sum(word_counts)]) / total,
        )

    return {lang: build_profile(counts) for lang, counts in counts_by_lang.items()}


def jensen_shannon_distance(
    distributions: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``distributions`` and ``reference``."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    return np.sqrt(
        (
            entropy((distributions + reference) / 2)
            - (entropy(distributions) + entropy(reference)) / 2
        ).clip(0, 1)
    )


def _deduplicate_dominant_texts(docs: DataFrame) -> DataFrame:
    """Return ``(lang, text)`` with dominant texts deduplicated.

    There are at most ``1 / _DOMINANT_SHARE`` dominant texts, so their hashes are safe to collect to the driver.
    """
    texts = docs.select(sanitize_utf8("lang").alias("lang"), "text")
    dominant_keys = (
        texts.groupBy(text_key())
        .count()
        .where(col("count") > max(_DOMINANT_SHARE * texts.count(), 1))
    )
    is_dominant = xxhash64("text").isin(
        [row["text_key"] for row in dominant_keys.collect()]
    )
    return texts.where(~is_dominant).union(texts.where(is_dominant).distinct())


def _count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-language word counts, their total, and document counts by quantized share of each character class."""
    for batch in batches:
        words = tokenize_on_whitespace(batch["text"])
        class_counts = _count_character_classes(batch["text"])
        passes_base_rules = ~_fails_base_rules(
            words.counts, _count_repeated_words(words)
        )
        langs = arrays.strings(batch["lang"])
        vocab = _normalize_vocabulary(words).dictionary_encode()
        normalized_codes = vocab.indices.to_numpy()[words.codes]
        for lang in set(langs[passes_base_rules]):
            doc_mask = passes_base_rules & (langs == lang)
            word_counts = np.bincount(
                normalized_codes[np.repeat(doc_mask, words.counts)],
                minlength=len(vocab.dictionary),
            )
            used_codes = np.flatnonzero(
                word_counts * pc.binary_length(vocab.dictionary).to_numpy()
            )
            yield _build_count_batch(
                lang,
                "word",
                word_counts[used_codes],
                word=vocab.dictionary.take(used_codes),
            )
            yield _build_count_batch(lang, "total", word_counts.sum(keepdims=True))
            shares = class_counts[doc_mask].T / class_counts[doc_mask].sum(axis=1)
            for name, steps in zip(
                CHARACTER_CLASSES, np.rint(shares * _SHARE_STEPS).astype(np.int64)
            ):
                steps, doc_counts = np.unique(steps, return_counts=True)
                yield _build_count_batch(lang, name, doc_counts, step=steps)


def _build_count_batch(
    lang: str, kind: str, counts: np.ndarray, **key_columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    num_rows = len(counts)
    columns = {
        "step": pa.nulls(num_rows, pa.int64()),
        "word": pa.nulls(num_rows, pa.string()),
    } | key_columns
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, num_rows),
            "kind": pa.repeat(kind, num_rows),
            **columns,
            "count": counts,
        }
    )


def _median_step(histogram: dict[int, int]) -> float:
    return np.quantile(
        list(histogram), 0.5, method="inverted_cdf", weights=list(histogram.values())
    )


def _normalize_vocabulary(words: TokenizedTexts) -> pa.Array:
    """Lowercase the vocabulary and strip leading and trailing punctuation."""
    return pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)


def _fails_base_rules(word_counts: np.ndarray, repeat_counts: np.ndarray) -> np.ndarray:
    return (word_counts < MIN_WORDS) | (
        100 * repeat_counts > MAX_REPEAT_PERCENT * word_counts
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    hashes, window_counts = arrays.window_hashes(
        arrays.mix64(words.codes), words.counts, REPEAT_WINDOW
    )
    hashes += np.repeat(arrays.mix64(np.arange(len(window_counts))), window_counts)
    sorted_hashes = np.sort(hashes)
    is_repeated = arrays.flags(
        pc.is_in(
            hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        )
    )
    starts = arrays.ranges(arrays.counts_to_offsets(words.counts)[:-1], window_counts)[
        is_repeated
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return arrays.segment_sums(is_covered, words.counts)


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    codepoints, lengths = arrays.code_points(texts)
    class_ids = arrays.map_characters(
        codepoints, lambda char: CHARACTER_CLASSES.index(_classify_character(char))
    )
    return arrays.crosstab(
        arrays.counts_to_segment_ids(lengths),
        class_ids,
        (len(texts), len(CHARACTER_CLASSES)),
    )


def _classify_character(char: str) -> str:
    if char in SYMBOLS:
        return "symbol"
    if char.isspace():
        return "space"
    category = unicodedata.category(char)
    class_by_major_category = {
        "L": "other letter",
        "M": "other letter",
        "N": "digit",
        "P": "punctuation",
    }
    return {"Ll": "lower", "Lu": "upper"}.get(category) or class_by_major_category.get(
        category[0], "other"
    )
