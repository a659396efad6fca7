"""A linear-chain conditional random field with binary tags (Lafferty, McCallum and Pereira, 2001).

The score of a tag sequence is the sum of the feature weights at its positive positions, plus one transition weight
for each pair of adjacent tags. Features are hashed into a fixed-size table. Computation is vectorized across the
sequences in a batch, so NumPy is called once per time step of the longest sequence, not once per position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from martwright.llm.learning import minimize_lbfgs

# Clipping bound in nats. Probabilities saturate in double precision by this point, and odds products cannot overflow.
_MAX_LOG_ODDS = 60.0


class HashedFeatures(NamedTuple):
    """Concatenated feature ``hashes`` of consecutive positions, and the feature ``counts`` (all positive) of each."""

    hashes: np.ndarray
    counts: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-feature values by position."""
        return (
            np.add.reduceat(values, np.cumsum(self.counts) - self.counts)
            if len(values)
            else values
        )


@dataclass(frozen=True, eq=False)
class ChainCrf:
    """A CRF with feature ``weights``, whose length is a power of two, and a matrix of tag ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, features: HashedFeatures) -> np.ndarray:
        """Return the emission score of the positive tag at each position."""
        return features.total(self.weights[features.hashes & (len(self.weights) - 1)])

    def marginals(self, emissions: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return the probability of the positive tag at each position, using the forward-backward algorithm."""
        lattice = _Lattice(lengths)
        forward, backward = lattice.messages(
            _clipped_exp(lattice.pack(emissions)), np.exp(self.transitions)
        )
        return (1 - 1 / (1 + forward * backward))[lattice.place]

    def viterbi(self, emissions: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Decode the most probable tags for each sequence. Ties resolve to the negative tag."""
        lattice = _Lattice(lengths)
        margin = lattice.pack(emissions)
        backpointers = np.zeros((2, len(margin)), bool)
        score_from_neg = self.transitions[0][:, None]
        for prev, curr in lattice.steps:
            score_from_pos = margin[prev] + self.transitions[1][:, None]
            backpointers[:, curr] = score_from_pos > score_from_neg
            best_score = np.maximum(score_from_pos, score_from_neg)
            margin[curr] += best_score[1] - best_score[0]
        tags = margin > 0
        for prev, curr in reversed(lattice.steps):
            tags[prev] = np.where(
                tags[curr], backpointers[1, curr], backpointers[0, curr]
            )
        return tags[lattice.place]


def fit_crf(
    features: HashedFeatures,
    tags: np.ndarray,
    lengths: Sequence[int],
    bits: int,
    penalty: float,
) -> ChainCrf:
    """Fit a CRF with ``2 ** bits`` weights by maximizing the log-likelihood of ``tags`` with an L2 ``penalty``."""
    buckets = features.hashes & (2**bits - 1)
    is_used = np.zeros(2**bits, bool)
    is_used[buckets] = True
    weight_indices = (np.cumsum(is_used, dtype=np.int32) - 1)[buckets]
    lattice = _Lattice(lengths)
    prev, curr = lattice.neighbours
    packed_tags = lattice.pack(tags).astype(int)
    observed_transitions = np.bincount(
        2 * packed_tags[prev] + packed_tags[curr], minlength=4
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = np.exp(params[:4].clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)).reshape(
            2, 2
        )
        emissions = features.total(params[4:].take(weight_indices)).clip(
            -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        odds = _clipped_exp(lattice.pack(emissions))
        forward, backward = lattice.messages(odds, potentials)
        alpha = forward[prev]
        beta = (odds * backward)[curr]
        log_partition = (
            np.log(potentials[0, 0] + potentials[1, 0] * alpha).sum()
            + np.log1p(forward[lattice.ends]).sum()
        )
        loss = log_partition - emissions[tags].sum() - observed_transitions @ params[:4]

        inv_z = 1 / (
            potentials[0, 0]
            + potentials[0, 1] * beta
            + alpha * (potentials[1, 0] + potentials[1, 1] * beta)
        )
        expected_transitions = potentials.ravel() * [
            inv_z.sum(),
            inv_z @ beta,
            inv_z @ alpha,
            inv_z @ (alpha * beta),
        ]
        residuals = (1 - 1 / (1 + forward * backward))[lattice.place] - tags
        weight_gradient = np.bincount(
            weight_indices, np.repeat(residuals, features.counts), len(params) - 4
        )
        gradient = np.concatenate(
            [expected_transitions - observed_transitions, weight_gradient]
        )
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    fitted_params = minimize_lbfgs(objective, 4 + int(is_used.sum()))
    weights = np.zeros(2**bits, np.float32)
    weights[is_used] = fitted_params[4:]
    return ChainCrf(weights, fitted_params[:4].reshape(2, 2))


def _clipped_exp(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))


class _Lattice:
    """A packed, time-major layout for a batch of sequences, with the longest sequence first in each time step."""

    def __init__(self, lengths: Sequence[int]):
        lengths = np.asarray(lengths, np.int64)
        lengths = lengths[lengths > 0]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = np.cumsum(batch_sizes) - batch_sizes
        self._step = np.arange(lengths.sum()) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        self.place = offsets[self._step] + np.repeat(
            np.argsort(np.argsort(-lengths)), lengths
        )
        self.ends = self.place[np.cumsum(lengths) - 1]
        self.steps = [
            (slice(prev_start, prev_start + size), slice(curr_start, curr_start + size))
            for prev_start, curr_start, size in zip(
                offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist()
            )
        ]

    @property
    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """The packed indices of each position that has a successor, and of that successor."""
        successors = np.flatnonzero(self._step)
        return self.place[successors - 1], self.place[successors]

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Reorder per-position values from sequence order into the packed layout."""
        packed = np.empty(len(values))
        packed[self.place] = values
        return packed

    def messages(
        self, odds: np.ndarray, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward and backward messages as positive-to-negative ratios, which need no rescaling."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = potentials.tolist()
        forward = odds.copy()
        backward = np.ones(len(odds))
        for prev, curr in self.steps:
            alpha = forward[prev]
            forward[curr] *= (neg_to_pos + pos_to_pos * alpha) / (
                neg_to_neg + pos_to_neg * alpha
            )
        for prev, curr in reversed(self.steps):
            beta = odds[curr] * backward[curr]
            backward[prev] = (pos_to_neg + pos_to_pos * beta) / (
                neg_to_neg + neg_to_pos * beta
            )
        return forward, backward
