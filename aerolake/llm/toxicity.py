"""Toxicity scoring with weak supervision.

Noisy labeling functions vote on every text. A generative label model estimates their accuracies and correlations
from their agreement, and assigns each text a probability of being toxic. A linear classifier is then trained on
these soft labels, so it generalizes to words that no labeling function covers.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from aerolake.llm.arrays import hash_strings, mix64
from aerolake.llm.label_model import LabelModel, fit_label_model
from aerolake.llm.linear import SparseFeatures, Ftrl, LinearModel, hashed_features
from aerolake.llm.sampling import stratified_sample, index_texts, sample_texts
from aerolake.llm.voters import LEXICONS, PATTERNS, LabelingFunctionSet, mine_lexicon
from aerolake.llm.words import per_text, tokenize_normalized

MAX_SEED_BYTES = 16 * 2**20
MAX_TRAINING_BYTES = 32 * 2**20
_STEM_LENGTH = 5


class ToxicityModel(NamedTuple):
    """The labeling functions, the fitted label model, and the classifier trained on its soft labels."""

    panel: LabelingFunctionSet
    label_model: LabelModel
    classifier: LinearModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic. Null is scored as an empty string."""
        return self.classifier.score(text)

    def report(self) -> list[dict]:
        """Return each labeling function's estimated accuracy and, if it has one, its parent and their correlation."""
        names = self.panel.names()
        correlations = self.label_model.correlations()
        entries = [
            {"voter": name, "accuracy": float(accuracy)}
            for name, accuracy in zip(names, self.label_model.accuracies())
        ]
        for child, parent in enumerate(self.label_model.parents):
            if parent != child:
                entries[child].update(
                    depends_on=names[parent],
                    correlation=float(correlations[child, parent]),
                )
        return entries


def train_toxicity_model(
    texts: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    learner: Ftrl = Ftrl(bits=20),
    max_seed_bytes: int = MAX_SEED_BYTES,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on ``(text, label)`` rows, where 1 means toxic and any or all labels may be null.

    Labeled texts anchor the label model, and a sample of at most ``max_seed_bytes`` of them is used to mine an extra
    lexicon. The label model is fitted on the votes for all texts. The classifier is trained on a stratified sample of
    at most ``max_training_bytes``, half of which the label model predicts to be toxic.

    Null texts are dropped, duplicate rows count once, and other columns are ignored. With no texts, every score
    is 0.5.
    """
    texts = texts.select("text", col("label").cast("int"))
    lexicons = {**lexicons, "mined": mine_lexicon(sample_texts(texts, max_seed_bytes))}
    labeling_fns = LabelingFunctionSet(
        {**lexicons, "all lexicons": " ".join(lexicons.values())}, patterns
    )
    vote_masks = 1 << np.arange(len(labeling_fns.names()))

    def compute_packed_votes(batch: pa.Array) -> pa.Array:
        return pa.array(
            labeling_fns.vote(batch, tokenize_normalized(batch)) @ vote_masks
        )

    votes_df = index_texts(
        texts.withColumn("votes", per_text(compute_packed_votes, "bigint", "text"))
    )
    label_model = fit_label_model(votes_df, len(vote_masks))

    @arrow_udf("double")
    def compute_posterior(votes: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(votes.to_numpy()))

    labeled_df = votes_df.withColumn(
        "label", coalesce("label", compute_posterior("votes"))
    )
    train_df = stratified_sample(
        labeled_df.withColumn("likely", col("label") >= 0.5),
        texts,
        max_training_bytes,
        "likely",
    )
    return ToxicityModel(
        labeling_fns,
        label_model,
        learner.fit(
            train_df, partial(_extract_features, panel=labeling_fns, bits=learner.bits)
        ),
    )


def _extract_features(
    texts: pa.Array, panel: LabelingFunctionSet, bits: int
) -> list[SparseFeatures]:
    """Return sparse features for hashed words, hashed stems and labeling function votes."""
    words = tokenize_normalized(texts)
    stem_hashes = mix64(
        hash_strings(pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LENGTH))
    )[words.codes]
    votes = panel.vote(texts, words)
    vote_features = SparseFeatures(
        1 + np.nonzero(votes)[1], np.ones(votes.sum(), np.float32), votes.sum(axis=1)
    )
    return [
        hashed_features(words.hashes(), words.counts, bits),
        hashed_features(stem_hashes, words.counts, bits),
        vote_features,
    ]
