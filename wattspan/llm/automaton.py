"""An interpolated n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each history seen in training is a state, and each n-gram is an outgoing arc of its history's state.
If a token has no arc, the automaton backs off along failure arcs to shorter histories until one
matches. The root has an arc for every token. Weights are base-10 logarithms.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

_ROOT = 0
_LANE_TOKENS = 256


class NGrams(NamedTuple):
    """The n-grams of one order. ``prefix`` and ``suffix`` are row indices into the (n-1)-grams."""

    count: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    label: np.ndarray


class BackoffAutomaton:
    """States and arcs for a set of n-grams, such as those reachable from a batch of texts.

    Token labels start at 0. ``interpolation_weights`` holds the weight of each higher order's
    maximum-likelihood estimate (Jelinek and Mercer, 1980). The remainder is the failure weight,
    assigned to the next lower order. ``eos_label`` ends a text and transitions to the start state.
    """

    def __init__(
        self,
        counts: np.ndarray,
        probabilities: np.ndarray,
        higher_orders: Iterable[NGrams],
        interpolation_weights: Sequence[float],
        eos_label: int,
    ):
        self._n_labels = len(counts)
        self._boundary = eos_label
        self._memory = len(interpolation_weights)
        self._failures = np.array([_ROOT], np.int32)
        self._failure_weights = np.zeros(1)
        weight_iter = iter(interpolation_weights)
        states = self._add_states(
            counts, np.full(len(counts), _ROOT, np.int32), next(weight_iter, None)
        )
        start_state = states[eos_label]
        arcs = [(np.arange(len(counts)), np.log10(probabilities), states)]

        for ngrams, weight in zip(higher_orders, interpolation_weights):
            mle = ngrams.count / np.maximum(counts[ngrams.prefix], 1)
            probabilities = weight * mle + (1 - weight) * probabilities[ngrams.suffix]
            keys = self._keys(states[ngrams.prefix], ngrams.label)
            counts, seen = ngrams.count, ngrams.count > 0
            states = self._add_states(
                counts, states[ngrams.suffix], next(weight_iter, None)
            )
            targets = np.where(ngrams.label == eos_label, start_state, states)
            arcs.append((keys[seen], np.log10(probabilities[seen]), targets[seen]))

        keys, self._weights, self._targets = (
            np.concatenate(column) for column in zip(*arcs)
        )
        self._arcs = pd.Index(keys)

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token in concatenated texts, scored left to right.

        The token stream is split into fixed-size lanes for vectorized traversal. A state depends
        only on the last few tokens, so each lane recovers its initial state by replaying them.
        """
        n_lanes = -(-len(labels) // _LANE_TOKENS)
        padding = (self._memory, n_lanes * _LANE_TOKENS - len(labels))
        padded = np.pad(labels, padding, constant_values=self._boundary)
        states = np.full(n_lanes, _ROOT)
        weights = np.empty((self._memory + _LANE_TOKENS, n_lanes))
        for step in range(len(weights)):
            states, weights[step] = self._advance(
                states, padded[step::_LANE_TOKENS][:n_lanes]
            )
        return weights[self._memory :].T.ravel()[: len(labels)]

    def _advance(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = np.zeros(len(states))
        arcs = self._arcs.get_indexer(self._keys(states, labels))
        while len(unmatched := np.flatnonzero(arcs < 0)):
            weights[unmatched] += self._failure_weights[states[unmatched]]
            states[unmatched] = self._failures[states[unmatched]]
            arcs[unmatched] = self._arcs.get_indexer(
                self._keys(states[unmatched], labels[unmatched])
            )
        return self._targets[arcs], weights + self._weights[arcs]

    def _add_states(
        self,
        counts: np.ndarray,
        suffix_states: np.ndarray,
        interpolation_weight: float | None,
    ) -> np.ndarray:
        """Return each n-gram's target state: a new state if it is a history, else its suffix's."""
        if interpolation_weight is None:
            return suffix_states
        seen = counts > 0
        states = np.where(
            seen,
            len(self._failures) + np.cumsum(seen, dtype=np.int32) - 1,
            suffix_states,
        )
        self._failures = np.append(self._failures, suffix_states[seen])
        failure_weights = np.full(seen.sum(), np.log10(1 - interpolation_weight))
        self._failure_weights = np.append(self._failure_weights, failure_weights)
        return states

    def _keys(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_labels + labels
