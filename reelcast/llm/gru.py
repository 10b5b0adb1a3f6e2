"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a sequence.

Inputs are time-major, with shape (steps, batch). Both directions are computed together, so gate
arrays have shape (gate, direction, batch, unit). The gate activation is ``sigmoid(2 * x)``,
computed as ``(1 + tanh(x)) / 2``.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256

_VOCAB_SIZE = PADDING + 1
_ADAM_BETAS = 0.9, 0.99
_MAX_GRADIENT_NORM = 1.0


class ByteGru(NamedTuple):
    """Model weights. The gate axis is ordered as update gate, reset gate, candidate state."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> ByteGru:
        """Initialize a model with small random weights."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, num_classes, hidden_size),
            (num_classes, 1),
        )
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (steps, classes, batch)."""
        return self._classify(self._states(_build_bidirectional_indices(sequences))[1:])

    def gradient(
        self, sequences: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Compute the mean per-byte cross-entropy loss and its gradient using backpropagation through time."""
        input_ids = _build_bidirectional_indices(sequences)
        cache = []
        states = self._states(input_ids, cache)
        d_logits = self._classify(states[1:])
        batch_idx = np.arange(len(labels))
        loss_weights = (
            (sequences != PADDING) / np.count_nonzero(sequences != PADDING)
        ).astype(d_logits.dtype)
        loss = -float(
            (loss_weights * np.log(d_logits[:, labels, batch_idx] + 1e-30)).sum()
        )
        d_logits[:, labels, batch_idx] -= 1
        d_logits *= loss_weights[:, None]
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        d_state_from_output = d_logits.swapaxes(2, 3) @ self.output
        d_gates = np.empty((3, *d_state_from_output.shape), d_logits.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(input_ids))):
            (update, reset, candidate), hidden_proj = cache[step]
            d_state += d_state_from_output[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (states[step] - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_gates[:, step] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += states[step].swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        hidden_size = states.shape[-1]
        flat_idx = (input_ids[..., None] * hidden_size + np.arange(hidden_size)).ravel()
        d_inputs = np.stack(
            [
                np.bincount(flat_idx, d_gate.ravel(), self.inputs[0].size)
                for d_gate in d_gates
            ]
        )
        d_inputs = d_inputs.reshape(self.inputs.shape).astype(d_logits.dtype)
        d_output = (d_logits @ states[1:]).sum(axis=0)
        d_bias = d_logits[:, 0].sum(axis=(0, 2))[:, None]
        return loss, ByteGru(d_inputs, d_recurrent, d_output, d_bias)

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> ByteGru:
        """Return a copy trained with one Adam step per (sequences, labels) batch at the given learning rates."""
        model = ByteGru(*(param.copy() for param in self))
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self] for _ in range(2)
        )
        beta1, beta2 = _ADAM_BETAS
        for step, (lr, (sequences, labels)) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            grads = model.gradient(sequences, labels)[1]
            grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
            for param, grad, m, v in zip(model, grads, first_moments, second_moments):
                grad /= max(grad_norm / _MAX_GRADIENT_NORM, 1)
                m += (1 - beta1) * (grad - m)
                v += (1 - beta2) * (grad**2 - v)
                param -= (
                    lr * m / (1 - beta1**step) / (np.sqrt(v / (1 - beta2**step)) + 1e-8)
                )
        return model

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial and per-step hidden states. ``cache`` collects activations for the backward pass."""
        states = np.zeros(
            (len(input_ids) + 1, *input_ids.shape[1:], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        for prev_state, next_state, step_ids in zip(states, states[1:], input_ids):
            gates = self.inputs.take(step_ids, axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if cache is not None:
                cache.append((gates, hidden_proj[2]))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states.swapaxes(2, 3)
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_bidirectional_indices(sequences: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights for each step and direction. The second direction is reversed."""
    return np.stack([sequences, sequences[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)
