"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, window), so each step is vectorized over directions and windows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def initial_weights(
    n_features: int, n_hidden: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Rows of the first three arrays are ordered as reset gate, update gate, candidate."""
    weights = {
        "input": rng.normal(0, n_features**-0.5, (2, 3 * n_hidden, n_features)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": rng.normal(0, 0.1, 2 * n_hidden),
        "output": rng.normal(0, 0.1, 2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over ``inputs`` of shape (step, feature, window). ``logits`` holds one value per window."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, training: bool = False
    ) -> None:
        self._weights = weights
        self._inputs = inputs
        self._trace = []
        (n_steps, _, n_windows), n_hidden = inputs.shape, weights["recurrent"].shape[-1]
        self._states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
        state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
        for step in range(n_steps):
            input_proj = (
                weights["input"] @ inputs[[step, -1 - step]] + weights["gate_bias"]
            )
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
            )
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            candidate_proj = hidden_proj[:, 2 * n_hidden :]
            candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * candidate_proj)
            if training:
                self._trace.append((state, reset, update, candidate_proj, candidate))
            state = candidate + update * (state - candidate)
            self._states[step, :n_hidden], self._states[-1 - step, n_hidden:] = state

        scores = weights["attention"] @ self._states
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._values = weights["output"] @ self._states
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` through time and return the loss gradients for the weights and inputs."""
        weights = self._weights
        n_hidden = self._states.shape[1] // 2
        grad_values = grad_logits * self._attention
        grad_scores = grad_values * (self._values - self._pooled)
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        grads["attention"] = np.einsum("sfw,sw->f", self._states, grad_scores)
        grads["output"] = np.einsum("sfw,sw->f", self._states, grad_values)
        grads["output_bias"] = grad_logits.sum(keepdims=True)
        grad_states = weights["attention"][:, None] * grad_scores[:, None]
        grad_states += weights["output"][:, None] * grad_values[:, None]

        grad_inputs = np.zeros_like(self._inputs)
        grad_state = 0
        for step, (prev_state, reset, update, candidate_proj, candidate) in reversed(
            list(enumerate(self._trace))
        ):
            grad_state = grad_state + np.stack(
                [grad_states[step, :n_hidden], grad_states[-1 - step, n_hidden:]]
            )
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_input_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate], axis=1
            )
            grad_hidden_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grads["input"] += grad_input_proj @ self._inputs[[step, -1 - step]].mT
            grads["recurrent"] += grad_hidden_proj @ prev_state.mT
            grads["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
            grad_forward, grad_backward = weights["input"].mT @ grad_input_proj
            grad_inputs[step] += grad_forward
            grad_inputs[-1 - step] += grad_backward
            grad_state = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj
            )
        return grads, grad_inputs


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with an L2 penalty on selected weights. Updates the weights in place."""

    def __init__(self, weights: Weights, l2_penalties: dict[str, float]) -> None:
        self._weights = weights
        self._penalties = l2_penalties
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one update to the weights with learning rate ``lr``."""
        self._steps += 1
        for name, values in self._weights.items():
            gradient = gradients[name] + self._penalties.get(name, 0) * values
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            values -= (
                lr
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-4)
            )
