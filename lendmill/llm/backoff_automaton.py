"""A smoothed n-gram model as a weighted automaton with failure arcs.

Every history that occurred in training is a state, and every n-gram an arc weighted with its log
probability. A state's failure arc leads to the history without its oldest word and carries the
backoff weight. It is taken only if no arc matches. See Allauzen, Mohri and Roark, "Generalized
Algorithms for Constructing Statistical Language Models" (ACL 2003).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lendmill.llm.arrays import find, lengths_to_offsets

ROOT = 0
_LANE_TOKENS = 64


@dataclass(frozen=True)
class NGrams:
    """The n-grams of one order, with their ``count`` in the training texts and last ``word``.

    ``history`` and ``suffix`` are indices into the next lower order, pointing to the n-gram without
    its last or first word, respectively. For unigrams, both are 0, the empty n-gram.
    """

    count: np.ndarray
    word: np.ndarray
    history: np.ndarray
    suffix: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation whose weight depends on the count of the history ``h``.

    ``P(w | h) = (c(hw) + b * P(w | shorter h)) / (c(h) + b)`` with ``b = scale * c(h) ** growth``.
    As in Witten-Bell smoothing, ``b`` reflects the number of distinct words after ``h``, estimated
    here with Heaps' law so the model needs only raw n-gram counts. Unigrams use add-one smoothing.
    """

    scale: float = 4.0
    growth: float = 0.8

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return each history's backoff weight: the probability mass left for the lower order."""
        prior = self.scale * np.maximum(history_counts, 1) ** self.growth
        return prior / (history_counts + prior)


@dataclass(frozen=True)
class BackoffAutomaton:
    """An n-gram automaton with log10 weights and arcs sorted by ``source * words + word``."""

    words: int
    end_word: int
    arc_keys: np.ndarray
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray
    unknown_weight: float

    @classmethod
    def build(
        cls,
        orders: Sequence[NGrams],
        end_word: int,
        unigram_denominator: int,
        smoothing: Smoothing,
    ) -> Self:
        """Build the automaton from two or more n-gram orders. The first lists every word by id.

        ``end_word`` is the end-of-text token and the history of the next text's first word.
        ``unigram_denominator`` normalizes add-one counts: tokens + vocabulary size + 1 for unknowns.
        """
        vocab_size = len(orders[0].word)
        histories = orders[:-1]
        state_offsets = lengths_to_offsets(
            [1, *(len(ngrams.word) for ngrams in histories)]
        )
        backoffs = [smoothing.backoff(ngrams.count) for ngrams in histories]
        probability = (orders[0].count + 1) / unigram_denominator

        arcs = []
        for level, ngrams in enumerate(orders):
            if level:
                backoff_weight = backoffs[level - 1][ngrams.history]
                relative_freq = ngrams.count / np.maximum(
                    orders[level - 1].count[ngrams.history], 1
                )
                probability = (
                    1 - backoff_weight
                ) * relative_freq + backoff_weight * probability[ngrams.suffix]
            observed = np.flatnonzero(ngrams.count)
            keys = (
                state_offsets[level] + ngrams.history[observed]
            ) * vocab_size + ngrams.word[observed]
            sort_order = np.argsort(keys)
            observed = observed[sort_order]
            if level < len(histories):
                target = state_offsets[level + 1] + observed
            else:
                target = state_offsets[level] + ngrams.suffix[observed]
            target[ngrams.word[observed] == end_word] = state_offsets[1] + end_word
            arcs.append(
                (
                    keys[sort_order],
                    np.log10(probability[observed]),
                    target.astype(np.int32),
                )
            )

        suffix_states = [
            state_offsets[level] + ngrams.suffix
            for level, ngrams in enumerate(histories)
        ]
        return cls(
            vocab_size,
            end_word,
            *map(np.concatenate, zip(*arcs)),
            failure_weight=np.log10(np.concatenate([[1.0], *backoffs])),
            failure_target=np.concatenate([[ROOT], *suffix_states]),
            unknown_weight=-np.log10(unigram_denominator),
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the new states and accumulated weights."""
        targets = np.full(len(states), ROOT)
        weights = np.zeros(len(states))
        active = np.arange(len(states))
        while len(active):
            arc = find(self.arc_keys, states * self.words + words[active])
            found = arc >= 0
            targets[active[found]] = self.arc_target[arc[found]]
            weights[active[found]] += self.arc_weight[arc[found]]
            weights[active[~found & (states == ROOT)]] += self.unknown_weight

            needs_backoff = ~found & (states != ROOT)
            active = active[needs_backoff]
            states = states[needs_backoff]
            weights[active] += self.failure_weight[states]
            states = self.failure_target[states]
        return targets, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in texts terminated by ``end_word``.

        Tokens are processed left to right in vectorized lanes. A state depends only on the last few
        words, so each lane starts that many tokens early to reach the correct initial state.
        """
        context_size = self._longest_history()
        padded = np.pad(
            tokens,
            (context_size, -len(tokens) % _LANE_TOKENS),
            constant_values=self.end_word,
        )
        lanes = sliding_window_view(padded, context_size + _LANE_TOKENS)[::_LANE_TOKENS]
        states = np.full(len(lanes), ROOT)
        weights = np.empty(lanes.T.shape)
        for position, words in enumerate(lanes.T):
            states, weights[position] = self.step(states, words)
        return weights[context_size:].T.ravel()[: len(tokens)]

    def _longest_history(self) -> int:
        state, length = len(self.failure_target) - 1, 0
        while state != ROOT:
            state = self.failure_target[state]
            length = length + 1
        return length
