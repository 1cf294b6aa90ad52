"""Generative label model for noisy labeling functions (voters), each of which votes positive or abstains.

Votes follow a dependency tree conditioned on the latent class: each voter depends on the class and on at most one
other voter, which avoids double-counting correlated voters. Expectation maximisation (EM) fits the class prior, the
tree structure (Chow-Liu) and its conditional probability tables. The E-step runs in Spark, and only a small matrix of
joint counts is collected to the driver. Each row's votes are packed into a bigint bitmask.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolake.llm.linear import sigmoid
from aerolake.session import stage

MAX_LABELING_FUNCTIONS = 63
# Additive smoothing applied to every cell of a count table.
_PSEUDO_COUNT = 0.1


class LabelModel(NamedTuple):
    """``joint[c, i, a, j, b]`` counts the rows of class ``c`` where voter ``i`` votes ``a`` and ``j`` votes ``b``.

    ``parents`` holds each voter's parent index in the dependency forest. A root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote bitmask."""
        voter_ids = np.arange(len(self.parents))
        vote_matrix = unpack_votes(votes, len(voter_ids))
        counts = self.joint[:, voter_ids, :, self.parents, :]
        marginals = counts.sum(axis=3, keepdims=True)
        tables = (
            np.where(
                (self.parents == voter_ids)[:, None, None, None], marginals, counts
            )
            + _PSEUDO_COUNT
        )
        log_probs = np.log(tables / tables.sum(axis=2, keepdims=True))
        log_ratio = (log_probs[:, 1] - log_probs[:, 0])[
            voter_ids, vote_matrix, vote_matrix[:, self.parents]
        ].sum(axis=1)
        negatives, positives = marginals[0].sum(axis=(1, 2)) + _PSEUDO_COUNT
        return sigmoid(np.log(positives / negatives) + log_ratio)

    def accuracies(self) -> np.ndarray:
        """Return each voter's estimated precision: the fraction of its positive votes that are correct."""
        vote_counts = (
            np.diagonal(self.joint[:, :, 1, :, 1], axis1=1, axis2=2) + _PSEUDO_COUNT
        )
        return vote_counts[1] / vote_counts.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between voters after conditioning on the class."""
        pair_counts = self.joint[:, :, 1, :, 1]
        class_counts = self.joint.sum(axis=(2, 4)) + _PSEUDO_COUNT
        vote_counts = np.diagonal(pair_counts, axis1=1, axis2=2)
        covariance = (
            pair_counts
            - vote_counts[:, :, None] * vote_counts[:, None, :] / class_counts
        ).sum(axis=0)
        stddev = np.sqrt(np.maximum(np.diagonal(covariance), 1e-12))
        return covariance / np.outer(stddev, stddev)


def unpack_votes(votes: np.ndarray, voters: int) -> np.ndarray:
    """Unpack vote bitmasks into a binary matrix with one column per voter."""
    return votes[:, None] >> np.arange(voters) & 1


def fit_label_model(
    votes_df: DataFrame, voters: int, max_steps: int = 50, tolerance: float = 1e-3
) -> LabelModel:
    """Fit the model to all ``(votes, label)`` rows with EM, treating the class as latent where the label is null.

    Initialization uses the labelled rows if they cover both classes, and each row's vote count otherwise. The fit
    converges when no joint count changes by more than ``tolerance`` times the number of rows.
    """
    if not 0 < voters <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELING_FUNCTIONS} voters")
    pattern_counts = stage(votes_df.groupBy("votes", "label").count())
    joint = _expected_counts(pattern_counts.filter("label IS NOT NULL"), voters, None)
    if not joint.any(axis=(1, 2, 3, 4)).all():
        joint = _expected_counts(pattern_counts, voters, None)
    for _ in range(max_steps):
        prev_joint = joint
        joint = _expected_counts(
            pattern_counts, voters, LabelModel(joint, _learn_dependency_forest(joint))
        )
        if np.abs(joint - prev_joint).max() <= tolerance * joint[:, 0, :, 0, :].sum():
            break
    return LabelModel(joint, _learn_dependency_forest(joint))


def _expected_counts(
    pattern_counts: DataFrame, voters: int, model: LabelModel | None
) -> np.ndarray:
    """Compute expected joint counts (the E-step), weighting each unlabelled row by its class posterior."""
    joint = np.zeros((2, voters, 2, voters, 2))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, label, row_counts = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            posterior = (
                1 - 0.5 ** np.bitwise_count(votes)
                if model is None
                else model.posterior(votes)
            )
            p_positive = np.where(np.isnan(label), posterior, label)
            one_hot = (
                (unpack_votes(votes, voters)[:, :, None] == [0, 1])
                .reshape(len(votes), -1)
                .astype(float)
            )
            counts = np.ravel(
                [
                    (one_hot.T * row_counts * prob) @ one_hot
                    for prob in (1 - p_positive, p_positive)
                ]
            )
            yield pa.record_batch({"cell": np.arange(len(counts)), "rows": counts})

    totals = (
        pattern_counts.mapInArrow(compute_partial_counts, "cell bigint, rows double")
        .groupBy("cell")
        .sum("rows")
        .toArrow()
    )
    joint.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return joint


def _learn_dependency_forest(joint: np.ndarray) -> np.ndarray:
    """Learn the forest that maximises class-conditional mutual information, with a two-parameter BIC penalty per edge."""
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=2, keepdims=True)
    class_counts = joint.sum(axis=(2, 4), keepdims=True)
    lift = np.divide(
        joint * class_counts,
        marginal_i * marginal_j,
        out=np.ones_like(joint),
        where=joint * marginal_i * marginal_j > 0,
    )
    gain = (joint * np.log(lift)).sum(axis=(0, 2, 4)) - np.log(
        max(class_counts[:, 0, 0, 0, 0].sum(), 2)
    )

    parents = np.arange(len(gain))
    best_gain = np.zeros(len(gain))
    is_unvisited = np.ones(len(gain), bool)
    while is_unvisited.any():
        node = np.where(is_unvisited, best_gain, -1).argmax()
        is_unvisited[node] = False
        improves = is_unvisited & (gain[node] > best_gain)
        parents[improves], best_gain[improves] = node, gain[node, improves]
    return parents
