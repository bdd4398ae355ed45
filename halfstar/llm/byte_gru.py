"""A bidirectional gated recurrent unit (GRU) network (Cho et al. 2014) for per-byte classification.

Each direction starts from a zero hidden state ``h`` and, for each byte ``x``, computes::

    update = gate(E_u[x] + h U_u)
    reset = gate(E_r[x] + h U_r)
    candidate = softsign(E_c[x] + reset * (h U_c))
    h = h + update * (candidate - h)

The gate clips to [0, 1], and ``softsign(a) = a / (1 + |a|)``. They replace sigmoid and tanh, which would dominate the
run time. A softmax over the hidden states of both directions gives the class probabilities at each position.

A batch of windows is a matrix with one row per time step and one column per window, padded with ``PAD``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8. It forces the update gate to zero, leaving the hidden state unchanged.
PAD = 0xFF
_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """Model parameters or their gradients. The first axis of every array except ``bias`` is the direction."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _StepCache(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_weights(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights, with the gates biased to be partly open."""
    embedding = (
        rng.normal(0, 0.05, (2, 3, 256, hidden_size))
        + np.array([0.3, 0.5, 0])[:, None, None]
    )
    embedding[:, _UPDATE, PAD] = -1e6
    recurrent = rng.normal(0, 0.05, (2, 3, hidden_size, hidden_size))
    output = rng.normal(0, 0.5, (2, num_classes, hidden_size))
    return Weights(
        *(
            param.astype(np.float32)
            for param in (embedding, recurrent, output, np.zeros((num_classes, 1)))
        )
    )


def predict_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (steps, classes, windows). Padded positions are zero."""
    logits = np.empty(
        (len(windows), len(weights.bias), windows.shape[1]), weights.bias.dtype
    )
    logits[:] = weights.bias
    for direction, order in enumerate(_DIRECTION_SLICES):
        for step_logits, step in zip(
            logits[order],
            _forward_steps(weights, direction, windows[order]),
            strict=True,
        ):
            step_logits += weights.output[direction] @ step.state.T
    return _masked_softmax(logits, windows)


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean cross-entropy over non-padding bytes and its gradients, using backpropagation through time."""
    caches = [
        list(_forward_steps(weights, direction, windows[order]))
        for direction, order in enumerate(_DIRECTION_SLICES)
    ]
    states = np.stack(
        [
            [step.state for step in steps][order]
            for steps, order in zip(caches, _DIRECTION_SLICES, strict=True)
        ]
    )
    logits = (weights.output[:, None] @ states.swapaxes(2, 3)).sum(
        axis=0
    ) + weights.bias
    probabilities = _masked_softmax(logits, windows)
    one_hot = (labels[:, None] == np.arange(len(weights.bias))[:, None]) & (
        windows != PAD
    )[:, None]
    d_logits = (probabilities - one_hot) / int(one_hot.sum())

    direction_gradients = (
        _backpropagate(
            weights,
            direction,
            windows[order],
            caches[direction],
            d_logits[order].swapaxes(1, 2),
        )
        for direction, order in enumerate(_DIRECTION_SLICES)
    )
    d_embedding, d_recurrent = map(np.stack, zip(*direction_gradients, strict=True))
    gradients = Weights(
        d_embedding,
        d_recurrent,
        (d_logits @ states).sum(axis=1),
        d_logits.sum(axis=(0, 2))[:, None],
    )
    return float(-np.log(probabilities[one_hot] + 1e-30).mean()), gradients


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update ``weights`` in place with Adam, taking one step per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (learning_rate, (windows, labels)) in enumerate(
        zip(learning_rates, batches, strict=False), 1
    ):
        _, gradients = loss_and_gradients(weights, windows, labels)
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )


def _forward_steps(
    weights: Weights, direction: int, windows: np.ndarray
) -> Iterator[_StepCache]:
    embedding = weights.embedding[direction]
    recurrent = weights.recurrent[direction]
    state = np.zeros((windows.shape[1], recurrent.shape[-1]), recurrent.dtype)
    # NumPy compares two arrays several times faster than an array and a scalar.
    gate_min, gate_max = (
        np.full((2, *state.shape), bound, state.dtype) for bound in (0, 1)
    )
    for step_bytes in windows:
        inputs = embedding.take(step_bytes, axis=1, mode="wrap")
        hidden_projection = state @ recurrent
        gates = inputs[:_CANDIDATE]
        candidate = inputs[_CANDIDATE]
        gates += hidden_projection[:_CANDIDATE]
        np.minimum(np.maximum(gates, gate_min, out=gates), gate_max, out=gates)
        candidate += gates[_RESET] * hidden_projection[_CANDIDATE]
        candidate /= np.abs(candidate) + 1
        previous, state = state, candidate - state
        state *= gates[_UPDATE]
        state += previous
        yield _StepCache(
            previous, gates, hidden_projection[_CANDIDATE], candidate, state
        )


def _masked_softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (windows != PAD)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits


def _backpropagate(
    weights: Weights,
    direction: int,
    windows: np.ndarray,
    steps: list[_StepCache],
    d_logits: np.ndarray,
):
    """Compute one direction's embedding and recurrent weight gradients. The ``d_`` prefix denotes a loss gradient."""
    recurrent = weights.recurrent[direction]
    d_recurrent, d_state = np.zeros_like(recurrent), 0
    d_inputs = np.empty((3, len(steps), *steps[0].state.shape), recurrent.dtype)
    for t, step in reversed(list(enumerate(steps))):
        d_state = d_state + d_logits[t] @ weights.output[direction]
        d_input = d_inputs[:, t]
        d_input[_CANDIDATE] = (
            d_state * step.gates[_UPDATE] * (1 - np.abs(step.candidate)) ** 2
        )
        d_input[_UPDATE] = d_state * (step.candidate - step.previous)
        d_input[_RESET] = d_input[_CANDIDATE] * step.recalled
        d_input[:_CANDIDATE] *= (step.gates > 0) & (step.gates < 1)
        d_hidden_projection = d_input.copy()
        d_hidden_projection[_CANDIDATE] *= step.gates[_RESET]
        d_recurrent += step.previous.T @ d_hidden_projection
        d_state = d_state * (1 - step.gates[_UPDATE]) + (
            d_hidden_projection @ recurrent.swapaxes(1, 2)
        ).sum(axis=0)
    hidden_size = recurrent.shape[-1]
    flat_indices = (
        windows[..., None].astype(np.intp) * hidden_size + np.arange(hidden_size)
    ).ravel()
    d_embedding = [
        np.bincount(flat_indices, d_gate.ravel(), 256 * hidden_size).reshape(
            256, hidden_size
        )
        for d_gate in d_inputs
    ]
    return np.stack(d_embedding), d_recurrent
