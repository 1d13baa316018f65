"""An interpolated Kneser-Ney character language model, stored as sorted arrays of n-gram hashes.

Follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling".
N-grams are rows of a matrix of code points.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from specimenflow.llm.words import ODD_MULTIPLIER, find_sorted

CODE_POINTS = 0x110000


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= ODD_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class _SortedTable:
    hashes: np.ndarray
    values: np.ndarray

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        indices, is_present = find_sorted(self.hashes, hash_ngrams(ngrams))
        return np.where(is_present, self.values[indices], default)


@dataclass(frozen=True)
class PrunedNgrams:
    """The retained n-grams of one order and their counts, with statistics from before pruning.

    ``totals`` holds each n-gram's context count. ``once`` and ``twice`` are the numbers of n-grams
    with a count of 1 and 2, respectively.
    """

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    once: int
    twice: int


class CharacterModel:
    """A character language model built from distinct highest-order n-grams and their counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        # Discounted n-gram probabilities and context backoff weights per order, unigrams first.
        self._orders: list[tuple[_SortedTable, _SortedTable]] = []
        while ngrams.shape[1]:
            self._orders.insert(0, _discount_counts(ngrams, counts))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            suffixes = hash_ngrams(ngrams[:, 1:])
            _, first_indices, counts = np.unique(
                suffixes, return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]

    @classmethod
    def pruned(cls, orders: Iterable[PrunedNgrams]) -> CharacterModel:
        """Build a model from the pruned n-grams of each order, unigrams first.

        Retained n-grams keep their full discounted probability; the pruned mass goes to backoff.
        """
        model = cls.__new__(cls)
        model._orders = [_discount_pruned_counts(stats) for stats in orders]
        return model

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its preceding context."""
        result = np.full(len(ngrams), 1 / CODE_POINTS)
        for order, (probs, backoff_weights) in enumerate(self._orders, start=1):
            suffixes = ngrams[:, -order:]
            result = (
                probs.get(suffixes, 0.0)
                + backoff_weights.get(suffixes[:, :-1], 1.0) * result
            )
        return result


def _discount_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[_SortedTable, _SortedTable]:
    n1 = np.count_nonzero(counts == 1)
    n2 = np.count_nonzero(counts == 2)
    _, context_ids = np.unique(hash_ngrams(ngrams[:, :-1]), return_inverse=True)
    context_totals = np.bincount(context_ids, counts)[context_ids]
    return _discount_pruned_counts(PrunedNgrams(ngrams, counts, context_totals, n1, n2))


def _discount_pruned_counts(stats: PrunedNgrams) -> tuple[_SortedTable, _SortedTable]:
    discount = (
        stats.once / (stats.once + 2 * stats.twice)
        if stats.once and stats.twice
        else 0.75
    )
    contexts, first_indices, context_ids = np.unique(
        hash_ngrams(stats.grams[:, :-1]), return_index=True, return_inverse=True
    )
    context_totals = stats.totals[first_indices]
    pruned_counts = context_totals - np.bincount(context_ids, stats.counts)
    hashes = hash_ngrams(stats.grams)
    sort_idx = np.argsort(hashes)
    probs = (stats.counts - discount) / stats.totals
    backoff_weights = (
        discount * np.bincount(context_ids) + pruned_counts
    ) / context_totals
    return _SortedTable(hashes[sort_idx], probs[sort_idx]), _SortedTable(
        contexts, backoff_weights
    )
