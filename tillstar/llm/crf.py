"""Batched inference for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import lengths_to_offsets, concat_ranges

# Clip scores so that no label has zero probability and products stay within float32 range.
_MIN_SCORE = -25.0


class Posterior(NamedTuple):
    """Emission potentials (``own``) and forward (``before``) and backward (``after``) messages per position and label."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    offsets: np.ndarray
    steps: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.before * self.own * self.after
        return joint / (joint @ np.ones((joint.shape[1], 1), joint.dtype))

    def transition_counts(self) -> np.ndarray:
        """Return the expected number of transitions between each pair of labels."""
        next_positions = np.flatnonzero(concat_ranges(0, np.diff(self.offsets)))
        forward = (self.before * self.own)[next_positions - 1]
        backward = (self.own * self.after)[next_positions]
        normalisers = np.einsum("ij,ij->i", forward @ self.steps, backward)
        return self.steps * ((forward / normalisers[:, None]).T @ backward)


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Run forward-backward on each sequence, given emission scores per position and label, and transition scores."""
    emission_potentials = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_SCORE),
        dtype=np.float32,
    )
    transition_potentials = np.exp(
        np.maximum(transitions - transitions.max(), _MIN_SCORE), dtype=np.float32
    )

    # Sort longest first so the active sequences form a prefix and each time step is one matrix product.
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    sequence_indices = longest_first[concat_ranges(0, batch_sizes)]
    time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    forward = _compute_messages(
        emission_potentials,
        offsets[sequence_indices] + time_steps,
        batch_sizes,
        transition_potentials,
    )
    backward = _compute_messages(
        emission_potentials,
        offsets[sequence_indices + 1] - 1 - time_steps,
        batch_sizes,
        transition_potentials.T.copy(),
    )
    return Posterior(
        emission_potentials, forward, backward, offsets, transition_potentials
    )


def _compute_messages(
    emission_potentials: np.ndarray,
    visit_order: np.ndarray,
    batch_sizes: np.ndarray,
    transition_potentials: np.ndarray,
) -> np.ndarray:
    """Compute each position's incoming message from those visited earlier in its sequence, normalised to sum to 1."""
    packed_emissions = emission_potentials.take(visit_order, axis=0)
    messages = np.ones_like(packed_emissions)
    row_sums = transition_potentials @ np.ones_like(transition_potentials)
    starts = lengths_to_offsets(batch_sizes).tolist()
    for prev_start, start, batch_size in zip(
        starts, starts[1:], batch_sizes[1:].tolist()
    ):
        belief = (
            messages[prev_start : prev_start + batch_size]
            * packed_emissions[prev_start : prev_start + batch_size]
        )
        np.divide(
            belief.dot(transition_potentials),
            belief.dot(row_sums),
            out=messages[start : start + batch_size],
        )
    unpacked_messages = np.empty_like(messages)
    unpacked_messages[visit_order] = messages
    return unpacked_messages
