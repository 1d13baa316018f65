"""A second-order factorisation machine (Rendle, 2010) for sparse rows, with a logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from specimenflow.llm.words import RaggedArray


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values per row. Each row has at least one feature and no duplicates."""

    features: RaggedArray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        values = RaggedArray(self.values, self.features.offsets)
        return SparseRows(self.features.take(indices), values.take(indices).values)

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, self.features.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one parameter column per feature: its linear weight, then its latent factors.

    The interaction weight of two features is the inner product of their factors.
    """

    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        terms = self._terms(rows)
        return _predict_probabilities(rows, terms, rows.row_sums(terms))

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean loss, with one column per stored value in ``rows``."""
        terms = self._terms(rows)
        row_indices = rows.features.owners()
        sums = rows.row_sums(terms)
        errors = (_predict_probabilities(rows, terms, sums) - labels) / len(labels)
        grads = sums[:, row_indices] - terms
        grads[0] = 1
        return grads * (errors[row_indices] * rows.values)

    def _terms(self, rows: SparseRows) -> np.ndarray:
        return self.parameters.take(rows.features.values, axis=1) * rows.values


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.05,
) -> FactorizationMachine:
    """Fit the model with mini-batch AdaGrad. Training is deterministic for a given input.

    ``penalties`` holds each feature's L2 penalty, applied only when the feature is in the batch.
    Unseen features keep zero parameters, so an empty training set gives probabilities of 0.5.
    """
    rng = np.random.default_rng(0)
    parameters = np.zeros((1 + rank, len(penalties)), np.float32)
    seen_features = np.unique(rows.features.values)
    parameters[1:, seen_features] = rng.normal(0, 0.01, (rank, len(seen_features)))
    model = FactorizationMachine(parameters)
    accumulator = np.full_like(parameters, 1e-4)
    for _ in range(steps if len(labels) else 0):
        indices = rng.integers(len(labels), size=batch_size)
        batch = rows.take(indices)
        feature_ids, inverse = np.unique(batch.features.values, return_inverse=True)
        grads = np.stack(
            [np.bincount(inverse, g) for g in model.gradient(batch, labels[indices])]
        )
        batch_params = parameters.take(feature_ids, axis=1)
        grads += penalties[feature_ids] * batch_params
        accumulator[:, feature_ids] = sum_squares = (
            accumulator.take(feature_ids, axis=1) + grads**2
        )
        parameters[:, feature_ids] = batch_params - learning_rate * grads / np.sqrt(
            sum_squares
        )
    return model


def _predict_probabilities(
    rows: SparseRows, terms: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Predict in linear time, computing pairwise terms as (squared sum - sum of squares) / 2."""
    interactions = (
        (sums[1:] ** 2).sum(axis=0) - rows.row_sums((terms[1:] ** 2).sum(axis=0))
    ) / 2
    return (1 + np.tanh((sums[0] + interactions).astype(float) / 2)) / 2
