"""An n-gram language model represented as a weighted automaton with failure arcs.

Each state is a history seen in training. An arc consumes a token observed after that history, is weighted
by the token's smoothed log-probability, and leads to the longest known suffix of the extended history.
For any other token, the state's failure arc backs off to the history without its oldest word and is
weighted by the probability mass reserved by smoothing. Based on Allauzen, Mohri and Roark, "Generalized
Algorithms for Constructing Statistical Language Models" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelcast.llm.arrays import GOLDEN_GAMMA, HashIndex, combine_hashes

# An n-gram's id is a hash. The lowest bit flags a unigram, and the next bit is reserved for callers.
IS_TOKEN, SPARE_BIT = np.uint64(1), np.uint64(2)
_NGRAM_HASH_MASK = ~np.uint64(0xFF)
_ROOT_STATE = -1
_TOKENS_PER_LANE = 64


def to_token_ids(hashes: np.ndarray) -> np.ndarray:
    return hashes & ~SPARE_BIT | IS_TOKEN


# End-of-text token. It also serves as the initial history of the next text.
END_TOKEN = to_token_ids(GOLDEN_GAMMA)


def _extend_ngrams(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return combine_hashes(histories, tokens) & _NGRAM_HASH_MASK


def iter_ngrams(
    tokens: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``, yield the n-gram id ending at each token and whether it lies within one text."""
    ngram_ids = tokens
    is_within_text = np.ones(len(tokens), bool)
    yield ngram_ids, is_within_text
    for length in range(2, order + 1):
        ngram_ids = _extend_ngrams(np.roll(ngram_ids, 1), tokens)
        is_within_text = np.append(
            False, (is_within_text & ((tokens != END_TOKEN) | (length == 2)))[:-1]
        )
        yield ngram_ids, is_within_text


@dataclass(frozen=True)
class Smoothing:
    """Parameters for ``P(w | h) = (c(hw) + a P(w | shorter h)) / (c(h) + a)``, where ``a = strength * c(h) ** growth``.

    This is a Dirichlet prior that grows like a history's number of distinct continuations under Heaps' law,
    so it approximates Witten-Bell smoothing using only raw counts. Unigrams use add-one smoothing, with
    one extra pseudocount shared by all out-of-vocabulary words.
    """

    strength: float = 8.0
    growth: float = 0.8

    def backoff_share(self, counts: np.ndarray) -> np.ndarray:
        return self.strength / (counts ** (1 - self.growth) + self.strength)


class BackoffAutomaton:
    """The states and arcs reachable by a sequence of ``tokens``, built from the training counts of its n-grams.

    ``names`` holds the ids of the n-grams seen in training, in ascending order. Each is an arc and, if shorter
    than ``order``, also a state. The last element of every array represents the empty history and the
    out-of-vocabulary word.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        names: np.ndarray,
        counts: np.ndarray,
        unigram_total: int,
        order: int,
        smoothing: Smoothing,
    ):
        self.order, self._index = order, HashIndex(names)
        self._names = np.append(names, END_TOKEN)
        self._counts = np.append(counts, 0)
        self._targets = np.append(np.arange(len(names)), _ROOT_STATE).astype(np.int32)
        self._failures = np.full(len(names) + 1, _ROOT_STATE, np.int32)
        probs = (self._counts + 1) / unigram_total
        backoff_weights = smoothing.backoff_share(self._counts)
        start_state = self._index.find(np.array([END_TOKEN]))[0]
        lower_order_arcs = None
        for length, (ngram_ids, _) in enumerate(iter_ngrams(tokens, order), 1):
            arcs = self._index.find(ngram_ids)
            if length > 1:
                positions = np.flatnonzero(arcs[1:] >= 0) + 1
                arc = arcs[positions]
                history = lower_order_arcs[positions - 1]
                suffix = lower_order_arcs[positions]
                backoff = backoff_weights[history]
                probs[arc] = (1 - backoff) * self._counts[arc] / self._counts[
                    history
                ].clip(1) + backoff * probs[suffix]
                self._failures[arc] = suffix
            if length == order:
                self._targets[arcs] = self._failures[arcs]
            if length > 1:
                self._targets[arcs[(tokens == END_TOKEN) & (arcs >= 0)]] = start_state
            lower_order_arcs = arcs
        self._weights = np.log10(probs, out=probs)
        self._failure_weights = np.log10(backoff_weights, out=backoff_weights)

    def counts_of(self, tokens: np.ndarray) -> np.ndarray:
        return self._counts[self._index.find(tokens)]

    def advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off until an arc accepts it. Returns the next states and weights."""
        next_states = np.empty_like(states)
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            at_root = states == _ROOT_STATE
            arcs = self._index.find(
                np.where(at_root, tokens, _extend_ngrams(self._names[states], tokens))
            )
            needs_backoff = (arcs < 0) & ~at_root
            weights[pending] += self._weights[arcs] * ~needs_backoff
            next_states[pending] = self._targets[arcs]
            pending = pending[needs_backoff]
            states = states[needs_backoff]
            tokens = tokens[needs_backoff]
            weights[pending] += self._failure_weights[states]
            states = self._failures[states]
        return next_states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the tokens before it.

        The sequence is split into vectorized lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane warms up on that many preceding tokens to reach the correct state.
        """
        warmup = self.order - 1
        num_lanes = -(-len(tokens) // _TOKENS_PER_LANE)
        padded = np.concatenate(
            [np.full(warmup, END_TOKEN), tokens, np.full(_TOKENS_PER_LANE, END_TOKEN)]
        )
        states = np.full(num_lanes, _ROOT_STATE, np.int32)
        weights = np.empty((warmup + _TOKENS_PER_LANE, num_lanes))
        for step in range(len(weights)):
            states, weights[step] = self.advance(
                states, padded[step::_TOKENS_PER_LANE][:num_lanes].copy()
            )
        return weights[warmup:].T.ravel()[: len(tokens)]
