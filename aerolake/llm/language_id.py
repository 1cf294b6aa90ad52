"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its longest known n-grams, backing off to shorter ones if none match. The predicted language has
the highest total score over the text's words (Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification", 2016).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from aerolake.llm import arrays
from aerolake.llm.sampling import sample_texts
from aerolake.llm.words import map_texts, per_text, tokenize_normalized

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
MAX_TRAINING_BYTES = 16 * 2**20

_WHOLE_WORDS = 0
# Pseudo-count for a feature unseen in a language, relative to the size of the largest training corpus.
_UNSEEN_COUNT = 0.1


class _FrequencyTable(NamedTuple):
    """Sorted (feature, language) entries, each with its log-frequency gain over an unseen feature."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


class LanguageModel(NamedTuple):
    """Sorted language codes and frequency tables in backoff order: whole words, then n-grams from longest to shortest."""

    languages: list[str]
    tables: dict[int, _FrequencyTable]

    def identify(self, text: Column | str) -> Column:
        """Predict the language from the full text, returning a struct of ``lang`` and ``score``.

        The score, from 0 to 1, is the top language's normalized likelihood (damped because words are not independent)
        times the fraction of words that matched a known feature. Ties resolve to the first language. Null texts and
        texts without letters return ``und`` with score 0, as do all texts if the model has no languages.
        """
        return per_text(self._identify, "lang string, score double", text)

    def keep(
        self, docs: DataFrame, min_score: float = 0.5, wanted: list[str] | None = None
    ) -> DataFrame:
        """Filter to documents in a ``wanted`` language (default: any) scoring at least ``min_score``, keeping all columns."""
        allowed_languages = pa.array(
            self.languages if wanted is None else wanted, pa.string()
        )

        def passes_filter(texts: pa.Array) -> pa.Array:
            lang, score = self._identify(texts).flatten()
            return pc.and_(
                pc.is_in(lang, allowed_languages), pc.greater_equal(score, min_score)
            )

        return docs.filter(per_text(passes_filter, "boolean", "text"))

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        if not self.languages:
            return arrays.to_struct_array(
                lang=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        words = tokenize_normalized(texts)
        gains, is_scored = self._word_gains(words.vocabulary)
        word_counts = np.maximum(words.counts, 1)
        logits = np.array(
            [words.totals(language_gains) for language_gains in gains]
        ) / np.sqrt(word_counts)
        score = (
            words.totals(is_scored)
            / word_counts
            / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        )
        has_letter = arrays.flags(pc.match_substring_regex(texts, r"\pL"))
        language_ids = np.where(has_letter, logits.argmax(axis=0), len(self.languages))
        return arrays.to_struct_array(
            lang=pa.array([*self.languages, UNDETERMINED]).take(language_ids),
            score=score * has_letter,
        )

    def _word_gains(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language word scores and a mask of the words that matched a whole-word or n-gram feature."""
        gains = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        is_scored = np.zeros(len(vocabulary), bool)
        for length, table in self.tables.items():
            unscored_ids = np.flatnonzero(~is_scored)
            features, counts = _extract_features(vocabulary.take(unscored_ids), length)
            sort_order = np.argsort(features)
            feature_idx, table_idx = arrays.find_sorted_matches(
                table.features, features[sort_order]
            )
            word_ids = unscored_ids[
                arrays.counts_to_segment_ids(counts)[sort_order[feature_idx]]
            ]
            match_counts = np.bincount(
                word_ids[np.diff(feature_idx, prepend=-1) > 0],
                minlength=len(vocabulary),
            )
            flat_idx = (
                table.languages[table_idx].astype(np.intp) * len(vocabulary) + word_ids
            )
            np.add.at(
                gains.ravel(),
                flat_idx,
                table.gains[table_idx] / match_counts[word_ids].astype(np.float32),
            )
            is_scored |= match_counts > 0
        return gains, is_scored


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = 5,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Train a language identification model, reading only the ``text`` and ``lang`` columns.

    The model stores every word and n-gram from a sample of untruncated texts, balanced across languages and capped
    at ``max_training_bytes``. Rows with a null text or language are dropped, and duplicate rows count once.
    """
    labelled = docs.select("text", col("lang").alias("label")).filter(
        col("label") != UNDETERMINED
    )
    sample = sample_texts(labelled, max_training_bytes)
    languages = collect_languages(sample, "label")
    lengths = [_WHOLE_WORDS, *range(max_ngram_length, 0, -1)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_ids = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            for language_id in np.unique(language_ids):
                words = tokenize_normalized(
                    batch["text"].filter(language_ids == language_id)
                )
                for length in lengths:
                    features, counts = _extract_features(words.vocabulary, length)
                    unique_features, inverse = np.unique(features, return_inverse=True)
                    occurrences = np.bincount(
                        inverse, np.repeat(np.bincount(words.codes), counts)
                    ).astype(np.int64)
                    keys = {"length": length, "language": language_id}
                    columns = {
                        name: np.full(len(unique_features), value, np.int16)
                        for name, value in keys.items()
                    }
                    yield pa.record_batch(
                        {
                            **columns,
                            "feature": unique_features.view(np.int64),
                            "count": occurrences,
                        }
                    )

    partial_counts = map_texts(
        sample,
        count_features,
        "length short, language short, feature bigint, count bigint",
    )
    totals = (
        partial_counts.groupBy("length", "language", "feature").sum("count").toArrow()
    )
    length, *columns = (column.to_numpy() for column in totals.columns)
    return LanguageModel(
        languages,
        {
            n: _build_frequency_table(*(column[length == n] for column in columns))
            for n in lengths
        },
    )


def collect_languages(df: DataFrame, column: str) -> list[str]:
    """Collect a column's sorted distinct language codes. Raise ``ValueError`` if there are more than ``MAX_LANGUAGES``."""
    languages = sorted(
        row[0] for row in df.select(column).distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    return languages


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of whole words or character n-grams (space-padded for n > 1), and the feature count per word."""
    if length == _WHOLE_WORDS:
        return arrays.hash_strings(words), np.ones(len(words), np.int64)
    padded = pc.binary_join_element_wise("", words, "", " ") if length > 1 else words
    code_points, word_lengths = arrays.code_points(padded)
    return arrays.window_hashes(code_points.astype(np.uint64), word_lengths, length)


def _build_frequency_table(
    languages: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> _FrequencyTable:
    totals = np.bincount(languages, counts)
    gains = np.log(counts / totals[languages] * totals.max(initial=1) / _UNSEEN_COUNT)
    order = np.lexsort([languages, features.view(np.uint64)])
    return _FrequencyTable(
        features.view(np.uint64)[order],
        languages[order],
        gains[order].astype(np.float32),
    )
