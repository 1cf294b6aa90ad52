"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL updates."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.llm.arrays import code_points, map_characters, mix64, window_hashes
from aerolake.llm.linear import SparseFeatures, Ftrl, LinearModel, hashed_features
from aerolake.llm.sampling import sample_texts
from aerolake.llm.words import TokenizedTexts, tokenize_on_whitespace

MAX_TRAINING_BYTES = 32 * 2**20


def train_quality_classifier(
    examples: DataFrame,
    max_ngram: int = 2,
    learner: Ftrl = Ftrl(),
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> LinearModel:
    """Fit a model on ``(text, label)`` rows, where 1 means high quality. Use its ``score`` on any text column.

    Trains on a stratified sample of whole texts of up to ``max_training_bytes``, half per label, reweighted to the
    original class proportions. Rows with a null text or label are skipped, duplicates count once, and other columns
    are not read. With a single class, every score is biased towards it; with no examples, every score is 0.5.
    """
    featurize = partial(ngram_features, longest=max_ngram, bits=learner.bits)
    return learner.fit(sample_texts(examples, max_training_bytes), featurize)


def ngram_features(texts: pa.Array, longest: int, bits: int) -> list[SparseFeatures]:
    """Return hashed n-gram features of the raw words and of their shapes, which generalize to unseen words."""
    words = tokenize_on_whitespace(texts)
    return [
        hashed_features(*window_hashes(token_hashes, words.counts, n), bits)
        for token_hashes in (words.hashes(), _hash_word_shapes(words))
        for n in range(1, longest + 1)
    ]


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's first and last character shapes, its log2 length bucket, and whether it equals the next word."""
    codepoints, lengths = code_points(words.vocabulary)
    ends = np.cumsum(lengths)
    first, last = (
        map_characters(codepoints[idx], _character_shape).astype(np.uint64)
        for idx in (ends - lengths, ends - 1)
    )
    length_bucket = np.log2(lengths).astype(np.uint64)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[:-1] = words.codes[:-1] == words.codes[1:]
    is_repeated[np.cumsum(words.counts)[words.counts > 0] - 1] = False
    return mix64(first << 32 | last << 8 | length_bucket)[words.codes] + is_repeated


def _character_shape(char: str) -> int:
    return ord(
        "A"
        if char.isupper()
        else "a" if char.isalpha() else "0" if char.isnumeric() else char
    )
