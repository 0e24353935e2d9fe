"""Scaled forward-backward algorithm for hidden Markov models, vectorized across sequences (Rabiner, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from lakeferry.llm.words import lengths_to_offsets, offsets_to_segment_ids

# Training splits sequences into segments of at most this many symbols, so that one long text is still vectorized.
TRAINING_SEGMENT = 512

_INITIAL_TRANSITION_PROB = 0.9
_CYCLE_LENGTH = 3
_STATE_PRIOR = 0.1
_EMISSION_PRIOR = 2000.0


class Hmm(NamedTuple):
    """Probabilities, or expected counts, of `start[state]`, `transition[state, next]` and `emission[symbol, state]`."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack the three arrays into one matrix with a column per state."""
        return np.vstack(self)

    @classmethod
    def unstacked(cls, matrix: np.ndarray) -> Hmm:
        num_states = matrix.shape[1]
        return cls(matrix[0], matrix[1 : 1 + num_states], matrix[1 + num_states :])


def initial_model(unigram_probs: np.ndarray, num_states: int, seed: int) -> Hmm:
    """Initialize a model in which each state's emissions are a random perturbation of the unigram distribution.

    Baum-Welch reinforces the structure it is initialized with. Half of the states therefore favour self-transitions,
    which suits languages and topics, and the rest favour short cycles, which suits word order.
    """
    emission = unigram_probs[:, None] * np.random.default_rng(seed).lognormal(
        size=(len(unigram_probs), num_states)
    )
    successors = np.arange(num_states)
    cycles = successors[: num_states // 2 // _CYCLE_LENGTH * _CYCLE_LENGTH].reshape(
        -1, _CYCLE_LENGTH
    )
    cycles[:] = np.roll(cycles, 1, axis=1)
    transition = (
        _INITIAL_TRANSITION_PROB * np.eye(num_states)[successors]
        + (1 - _INITIAL_TRANSITION_PROB) / num_states
    )
    return Hmm(
        np.full(num_states, 1 / num_states), transition, emission / emission.sum(axis=0)
    )


def reestimate(counts: Hmm, unigram_probs: np.ndarray) -> Hmm:
    """Re-estimate the model from expected counts (Baum-Welch M-step). Priors keep every probability above 0."""
    start = counts.start + _STATE_PRIOR
    transition = counts.transition + _STATE_PRIOR
    emission = counts.emission + _EMISSION_PRIOR * unigram_probs[:, None]
    return Hmm(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each full sequence, marginalized over all state paths."""
    order, steps = _time_major_order(offsets)
    scales = np.empty(len(symbols))
    for step, _, scale in _forward(model, symbols[order], steps):
        scales[step] = scale
    return np.bincount(
        offsets_to_segment_ids(offsets)[order], np.log10(scales), len(offsets) - 1
    )


def expected_counts(model: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> Hmm:
    """Compute the expected start, transition and emission counts for the sequences (Baum-Welch E-step)."""
    model = Hmm(*(table.astype(np.float32) for table in model))
    num_states = len(model.start)
    order, steps = _time_major_order(_segment_offsets(offsets))
    symbols = symbols[order].astype(np.intp)
    forward = list(_forward(model, symbols, steps))

    posterior = np.empty((num_states, len(symbols)), np.float32)
    transition_sums = np.zeros((num_states, num_states))
    next_weighted_beta = np.empty((0, num_states), np.float32)
    while forward:
        step, alpha, scale = forward.pop()
        transition_sums += alpha[: len(next_weighted_beta)].T @ next_weighted_beta
        beta = np.ones_like(alpha)
        beta[: len(next_weighted_beta)] = next_weighted_beta @ model.transition.T
        posterior[:, step] = (alpha * beta).T
        next_weighted_beta = (
            beta * model.emission.take(symbols[step], axis=0) / scale[:, None]
        )
    emissions = np.stack(
        [np.bincount(symbols, weights, len(model.emission)) for weights in posterior],
        axis=1,
    )
    return Hmm(
        posterior[:, step].sum(axis=1, dtype=np.float64),
        transition_sums * model.transition,
        emissions,
    )


def _forward(
    model: Hmm, symbols: np.ndarray, steps: Iterable[slice]
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each time step's slice, P(state | symbols so far), and scale factor P(symbol | previous symbols)."""
    predicted = model.start[None]
    ones = np.ones_like(model.start)
    for step in steps:
        alpha = model.emission.take(symbols[step], axis=0)
        alpha *= predicted[: len(alpha)]
        scale = alpha.dot(ones)
        alpha /= scale[:, None]
        yield step, alpha, scale
        predicted = alpha.dot(model.transition)


def _time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, Iterator[slice]]:
    """Return indices that sort symbols by time step, then by descending sequence length, and a slice per time step."""
    lengths = np.diff(offsets)
    bounds = lengths_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    times = offsets_to_segment_ids(bounds)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    return starts[np.arange(len(times)) - bounds[times]] + times, starmap(
        slice, pairwise(map(int, bounds))
    )


def _segment_offsets(offsets: np.ndarray) -> np.ndarray:
    first_segments = lengths_to_offsets(-(-np.diff(offsets) // TRAINING_SEGMENT))
    sequence_ids = offsets_to_segment_ids(first_segments)
    starts = (
        offsets[sequence_ids]
        + (np.arange(len(sequence_ids)) - first_segments[sequence_ids])
        * TRAINING_SEGMENT
    )
    return np.append(starts, offsets[-1])
