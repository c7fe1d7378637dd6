"""Batched Viterbi decoding with a constant penalty for each state change.

Long sequences are decoded in parallel from several start positions, following Maleki, Musuvathi and Mytkowicz
(PPoPP 2014). A sweep that starts mid-sequence uses an initial guess. The preceding sweep continues and overwrites its
results until the two converge. Convergence is fast because a state that trails the best by more than the penalty no
longer depends on its history. The result is identical to a single sequential sweep.
"""

from collections.abc import Callable

import numpy as np

from starmart.llm.batches import positions_in_run

# Minimum distance between sweep starts. The cap on sweeps per sequence bounds the work if they never converge.
MIN_STRIDE = 256
MAX_SWEEPS = 32


def best_paths(
    scores: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    min_stride: int = MIN_STRIDE,
) -> np.ndarray:
    """Return a state per row of ``scores``, maximizing each sequence's total minus ``penalty`` per state change."""
    by_state = np.ascontiguousarray(scores.T)
    lengths = np.diff(offsets)
    positions = positions_in_run(offsets)
    strides = np.maximum(min_stride, lengths // MAX_SWEEPS + 1)
    starts = np.flatnonzero(positions % np.repeat(strides, lengths) == 0)
    ends = np.append(starts, len(positions))[1:] - 1
    is_first = positions == 0

    def forward_step(indices: np.ndarray, prev_scores: np.ndarray) -> np.ndarray:
        """Return the score of the best path into each state, relative to the best path overall."""
        totals = by_state.take(indices, axis=1) + np.maximum(prev_scores, -penalty)
        return totals - totals.max(axis=0)

    deltas = _sweep(
        forward_step,
        starts,
        np.zeros((len(by_state), len(starts)), scores.dtype),
        1,
        np.roll(is_first, -1),
    )
    best_states = deltas.argmax(axis=0)

    def backtrack_step(indices: np.ndarray, next_states: np.ndarray) -> np.ndarray:
        return np.where(
            deltas[next_states, indices] >= -penalty, next_states, best_states[indices]
        )

    return _sweep(backtrack_step, ends, best_states[None, ends], -1, is_first)[0]


def _sweep(
    step_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    indices: np.ndarray,
    carry: np.ndarray,
    direction: int,
    is_end: np.ndarray,
) -> np.ndarray:
    """Compute one result column per position by applying ``step_fn`` to the previous column in the sweep.

    Sweeps start at ``indices`` with the initial columns in ``carry``. Each stops at the end of its sequence or when it
    converges with previously computed results.
    """
    results = np.zeros((len(carry), len(is_end)), carry.dtype)
    unvisited = np.ones(len(is_end), bool)
    while len(indices):
        carry = step_fn(indices, carry)
        is_active = (
            unvisited[indices] | (carry != results.take(indices, axis=1)).any(axis=0)
        ) & ~is_end[indices]
        results[:, indices], unvisited[indices] = carry, False
        indices = indices[is_active] + direction
        carry = carry.compress(is_active, axis=1)
    return results
