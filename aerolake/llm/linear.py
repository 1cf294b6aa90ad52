"""Logistic regression on hashed text features, trained with follow-the-regularised-leader (FTRL) updates.

The optimizer is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Its updates are
sequential, so each round trains on every shard independently and in parallel, and Spark then averages each feature's
state over the shards that updated it. Only this fixed-size state is collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, octet_length, pmod, xxhash64, zeroifnull

from aerolake.llm.arrays import (
    to_list_array,
    unique_per_segment,
    counts_to_offsets,
    counts_to_segment_ids,
    segment_sums,
    slice_by_bytes,
)
from aerolake.llm.words import per_text, sanitize_utf8
from aerolake.session import stage

# Feature 0 is the intercept. Hashed feature ids start after the range reserved for caller-defined features.
RESERVED_FEATURES = 256

_SHARD_SCHEMA = "targets array<double>, weights array<double>, counts array<bigint>, features array<int>, values array<float>"


class SparseFeatures(NamedTuple):
    """Concatenated sparse vectors for a batch of texts. ``counts`` holds the number of entries per text."""

    ids: np.ndarray
    values: np.ndarray
    counts: np.ndarray


Featurizer = Callable[[pa.Array], list[SparseFeatures]]


def hashed_features(
    hashes: np.ndarray, counts: np.ndarray, bits: int
) -> SparseFeatures:
    """Build hashed features from the square root of relative term frequency, so norms do not depend on text length."""
    ids, occurrences, distinct_counts = unique_per_segment(
        (hashes >> (64 - bits)).astype(np.int32), counts
    )
    frequencies = occurrences.astype(np.float32) / np.repeat(
        counts.astype(np.float32), distinct_counts
    )
    return SparseFeatures(
        ids + RESERVED_FEATURES, np.sqrt(frequencies), distinct_counts
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class LinearModel(NamedTuple):
    """A trained logistic regression model with one weight per feature."""

    featurize: Featurizer
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null and empty texts are scored by the intercept alone."""
        return per_text(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Score a batch with one sparse dot product per text. This is the executor-side part of :meth:`score`."""
        products = (
            segment_sums(self.weights[group.ids] * group.values, group.counts)
            for group in self.featurize(texts)
        )
        return sigmoid(self.weights[0] + sum(products))


@dataclass(frozen=True)
class Ftrl:
    """FTRL trainer. ``alpha`` and ``beta`` control the per-feature learning rate, and ``l1`` makes weights sparse."""

    bits: int = 18
    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    rounds: int = 3
    passes_per_round: int = 2
    shard_bytes: int = 4 * 2**20

    def fit(self, train_df: DataFrame, featurize: Featurizer) -> LinearModel:
        """Train on ``(text, label, weight)`` rows. Soft labels are supported. With no rows, all scores are 0.5."""
        shards = self._shards(train_df, featurize)
        state = np.zeros((2, RESERVED_FEATURES + 2**self.bits), np.float32)
        for _ in range(self.rounds):
            state = self._round(shards, state)
        return LinearModel(featurize, self.weights(*state))

    def weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sum ``z`` and the L2 ``norm`` of past gradients."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + norm) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, shard: dict[str, np.ndarray]) -> None:
        """Update ``state`` (rows ``z`` and ``norm``) in place from a shard, one example at a time."""
        z, norm = state
        offsets = counts_to_offsets(shard["counts"])[1:-1]
        vectors = list(
            zip(
                np.split(shard["features"].astype(np.intp), offsets),
                np.split(shard["values"], offsets),
            )
        )
        for _ in range(self.passes_per_round):
            for (ids, values), target, weight in zip(
                vectors, shard["targets"].tolist(), shard["weights"].tolist()
            ):
                old_z, old_norm = z[ids], norm[ids]
                weights = self.weights(old_z, old_norm)
                gradient = weight * (sigmoid(weights @ values) - target) * values
                norm[ids] = new_norm = np.sqrt(
                    old_norm * old_norm + gradient * gradient
                )
                z[ids] = old_z + gradient - (new_norm - old_norm) / self.alpha * weights

    def _round(self, shards: DataFrame, initial_state: np.ndarray) -> np.ndarray:
        def train_on_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in zip(*batch.columns):
                    state = initial_state.copy()
                    self.learn(
                        state,
                        {
                            name: cell.values.to_numpy()
                            for name, cell in zip(batch.schema.names, row)
                        },
                    )
                    updated = np.flatnonzero((state != initial_state).any(axis=0))
                    yield pa.record_batch(
                        {
                            "feature": updated,
                            "z": state[0, updated],
                            "norm": state[1, updated],
                        }
                    )

        updates = shards.mapInArrow(
            train_on_shards, "feature bigint, z float, norm float"
        )
        averaged = (
            updates.groupBy("feature")
            .agg(avg("z").cast("float"), avg("norm").cast("float"))
            .toArrow()
        )
        feature_ids, *averages = (column.to_numpy() for column in averaged.columns)
        new_state = initial_state.copy()
        new_state[:, feature_ids] = averages
        return new_state

    def _shards(self, train_df: DataFrame, featurize: Featurizer) -> DataFrame:
        """Return one row per shard, containing its vectorized examples in pseudorandom order."""
        examples = train_df.select(
            sanitize_utf8("text").alias("text"),
            col("label").cast("double"),
            col("weight").cast("double"),
        ).withColumn("lot", xxhash64("text", "label"))
        total_bytes, mean_weight = examples.agg(
            zeroifnull(F.sum(octet_length("text") + 1)), avg("weight")
        ).first()

        def vectorize_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("lot")
            shard = {
                "targets": table["label"].to_numpy(),
                "weights": table["weight"].to_numpy() / mean_weight,
            }
            shard |= vectorize_texts(table["text"].combine_chunks(), featurize)
            return pa.table(
                {
                    name: to_list_array(values, np.array([len(values)]))
                    for name, values in shard.items()
                }
            )

        shard_id = pmod("lot", max(math.ceil(total_bytes / self.shard_bytes), 1))
        return stage(
            examples.withColumn("shard", shard_id)
            .groupBy("shard")
            .applyInArrow(vectorize_shard, _SHARD_SCHEMA)
        )


def vectorize_texts(texts: pa.Array, featurize: Featurizer) -> dict[str, np.ndarray]:
    """Build sparse vectors (``counts``, ``features``, ``values``), adding the intercept and summing duplicate features."""
    vectors = []
    for chunk in slice_by_bytes(texts):
        ones = np.ones(len(texts[chunk]), np.int64)
        feature_groups = [
            SparseFeatures(ones - 1, ones, ones),
            *featurize(texts[chunk]),
        ]
        packed_keys = np.concatenate(
            [
                counts_to_segment_ids(group.counts) << 32 | group.ids
                for group in feature_groups
            ]
        )
        packed_keys, inverse = np.unique(packed_keys, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate([group.values for group in feature_groups])
        )
        vectors.append(
            (
                np.bincount(packed_keys >> 32),
                packed_keys.astype(np.int32),
                values.astype(np.float32),
            )
        )
    return dict(
        zip(("counts", "features", "values"), map(np.concatenate, zip(*vectors)))
    )
