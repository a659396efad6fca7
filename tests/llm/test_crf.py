"""Tests for the conditional random field, checked against brute-force enumeration of all tag sequences."""

from itertools import product

import numpy as np
import pytest

from martwright.llm.crf import ChainCrf, HashedFeatures, fit_crf

SEQUENCE_LENGTHS = [3, 0, 1, 7, 7, 2]


def split_sequences(values):
    return np.split(values, np.cumsum(SEQUENCE_LENGTHS)[:-1])


def score_all_tag_sequences(emissions, transitions):
    tag_sequences = np.array(list(product([0, 1], repeat=len(emissions))), int)
    return tag_sequences, tag_sequences @ emissions + transitions[
        tag_sequences[:, :-1], tag_sequences[:, 1:]
    ].sum(axis=1)


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(np.zeros(1), rng.normal(0, 2, (2, 2)))
    emissions = rng.normal(0, 2, sum(SEQUENCE_LENGTHS))
    expected_marginals, expected_tags = [], []
    for sequence_emissions in split_sequences(emissions):
        tag_sequences, scores = score_all_tag_sequences(
            sequence_emissions, crf.transitions
        )
        expected_marginals += list(
            np.exp(scores) @ tag_sequences / np.exp(scores).sum()
        )
        expected_tags += list(tag_sequences[scores.argmax()])
    assert crf.marginals(emissions, SEQUENCE_LENGTHS) == pytest.approx(
        expected_marginals
    )
    assert crf.viterbi(emissions, SEQUENCE_LENGTHS).tolist() == expected_tags


def test_long_sequences_and_extreme_emissions_do_not_overflow():
    crf = ChainCrf(np.zeros(1), np.array([[5.0, -5.0], [-5.0, 5.0]]))
    emissions = np.repeat([1e4, -1e4], 5000)
    assert crf.marginals(emissions, [10_000]) == pytest.approx(
        np.repeat([1.0, 0.0], 5000)
    )


def test_handles_empty_input_and_tied_scores():
    crf = ChainCrf(np.zeros(1), np.zeros((2, 2)))
    assert (
        crf.marginals(np.zeros(0), [0]).size == crf.viterbi(np.zeros(0), []).size == 0
    )
    assert not crf.viterbi(np.zeros(3), [3]).any()


def test_training_minimizes_brute_force_loss():
    rng = np.random.default_rng(1)
    features = HashedFeatures(
        rng.integers(4, size=2 * sum(SEQUENCE_LENGTHS)),
        np.full(sum(SEQUENCE_LENGTHS), 2),
    )
    tags = rng.random(sum(SEQUENCE_LENGTHS)) < 0.4

    def loss(parameters):
        crf = ChainCrf(parameters[4:], parameters[:4].reshape(2, 2))
        total = parameters @ parameters / 2
        for emissions, true_tags in zip(
            split_sequences(crf.evidence(features)), split_sequences(tags)
        ):
            tag_sequences, scores = score_all_tag_sequences(emissions, crf.transitions)
            total += (
                np.log(np.exp(scores).sum())
                - scores[(tag_sequences == true_tags).all(axis=1)][0]
            )
        return total

    crf = fit_crf(features, tags, SEQUENCE_LENGTHS, bits=2, penalty=1.0)
    fitted_params = np.concatenate([crf.transitions.ravel(), crf.weights])
    assert all(
        loss(fitted_params) < loss(fitted_params + step * direction)
        for direction in np.eye(8)
        for step in (-0.05, 0.05)
    )
