"""Batched forward-backward algorithm for variable-length linear chains."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerflow.llm.batches import sizes_to_bounds, segment_ids, places


class Posterior(NamedTuple):
    marginals: np.ndarray
    """The probability of each label at each position."""
    transitions: np.ndarray
    """The expected transition count for each pair of labels, summed over all chains."""
    log_partition: float
    """The log partition function, summed over all chains."""


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> Posterior:
    """Compute the exact posterior from emission (`scores`) and transition log-potentials.

    Positions are packed in time-major order, longest chain first. Each time step is then a single matrix product
    across all chains, and the chains still active are always a prefix of the previous step's rows.
    """
    lengths = np.diff(bounds)
    time_steps = places(bounds)
    batch_sizes = np.bincount(time_steps)
    step_offsets = sizes_to_bounds(batch_sizes)
    packed_idx = (
        step_offsets[time_steps]
        + np.argsort(np.argsort(-lengths, kind="stable"))[segment_ids(bounds)]
    )
    step_slices = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for prev_start, start, count in zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist()
        )
    ]

    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.empty_like(scores)
    emissions[packed_idx] = np.exp(scores - max_scores)
    transition_potentials = np.exp(transitions).astype(scores.dtype)
    ones = np.ones((len(transition_potentials), 1), scores.dtype)

    scale = emissions @ ones
    forward = emissions / scale
    for prev, curr in step_slices:
        unnormalized = (forward[prev] @ transition_potentials) * emissions[curr]
        scale[curr] = total = unnormalized @ ones
        forward[curr] = unnormalized / total

    emissions /= scale
    backward = np.ones_like(scores)
    for prev, curr in reversed(step_slices):
        backward[prev] = (emissions[curr] * backward[curr]) @ transition_potentials.T

    non_initial_idx = np.flatnonzero(time_steps)
    emissions *= backward
    expected_transitions = transition_potentials * (
        forward[packed_idx[non_initial_idx - 1]].T
        @ emissions[packed_idx[non_initial_idx]]
    )
    forward *= backward
    return Posterior(
        forward[packed_idx],
        expected_transitions,
        float(np.log(scale).sum() + max_scores.sum()),
    )
