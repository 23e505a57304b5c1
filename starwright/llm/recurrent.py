"""A bidirectional gated recurrent network with attention pooling, with its gradients.

Inputs have the axes step, feature and window. Both directions run as one stacked recurrence.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    def drawn(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": drawn(2, 3 * n_hidden, n_inputs),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "recurrent": drawn(2, 3 * n_hidden, n_hidden) / 2,
        "attention": drawn(2 * n_hidden),
        "output": drawn(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def run_network(
    weights: Weights, inputs: np.ndarray, present: np.ndarray, training: bool = False
) -> tuple[np.ndarray, Backward]:
    """Each window's logit; only the steps that are ``present`` get attention.

    In ``training``, the function returned with them takes the loss's derivatives by the logits to
    those by the weights and by the inputs.
    """
    steps, _, n_windows = inputs.shape
    size = weights["recurrent"].shape[-1]
    both_ways = np.stack((inputs, inputs[::-1]), axis=1)
    hidden = np.zeros((steps + 1, 2, size, n_windows), inputs.dtype)
    trace = []
    for step in range(steps):
        fed = weights["input"] @ both_ways[step]
        fed += weights["gate_bias"]
        recalled = weights["recurrent"] @ hidden[step]
        gates = sigmoid(fed[:, : 2 * size] + recalled[:, : 2 * size])
        reset, update = gates[:, :size], gates[:, size:]
        fresh = np.tanh(fed[:, 2 * size :] + reset * recalled[:, 2 * size :])
        np.add(fresh, update * (hidden[step] - fresh), out=hidden[step + 1])
        if training:
            trace.append((reset, update, fresh, recalled[:, 2 * size :]))

    states = np.concatenate((hidden[1:, 0], hidden[:0:-1, 1]), axis=1)
    salience = np.where(present, weights["attention"] @ states, -1e9)
    attention = np.exp(salience - salience.max(axis=0))
    attention /= attention.sum(axis=0)
    votes = weights["output"] @ states
    pooled = (attention * votes).sum(axis=0)

    def backward(by_logit: np.ndarray) -> tuple[Weights, np.ndarray]:
        by_vote = attention * by_logit
        by_salience = by_vote * (votes - pooled)
        by_state = weights["output"][:, None] * by_vote[:, None]
        by_state += weights["attention"][:, None] * by_salience[:, None]
        by_hidden = np.stack((by_state[:, :size], by_state[::-1, size:]), axis=1)
        by_fed, by_recalled = np.empty((2, steps, 2, 3 * size, n_windows), inputs.dtype)
        carried = 0
        for step, (reset, update, fresh, recalled) in reversed(list(enumerate(trace))):
            carried = carried + by_hidden[step]
            by_fresh = carried * (1 - update) * (1 - fresh**2)
            by_reset = by_fresh * recalled * reset * (1 - reset)
            by_update = carried * (hidden[step] - fresh) * update * (1 - update)
            by_fed[step] = np.concatenate((by_reset, by_update, by_fresh), axis=1)
            by_recalled[step] = np.concatenate(
                (by_reset, by_update, by_fresh * reset), axis=1
            )
            carried = carried * update + weights["recurrent"].mT @ by_recalled[step]
        by_input = weights["input"].mT @ by_fed
        gradients = {
            "input": (by_fed @ both_ways.mT).sum(axis=0),
            "gate_bias": by_fed.sum(axis=(0, 3))[..., None],
            "recurrent": (by_recalled @ hidden[:-1].mT).sum(axis=0),
            "attention": np.einsum("sfw,sw->f", states, by_salience),
            "output": np.einsum("sfw,sw->f", states, by_vote),
            "output_bias": by_logit.sum(keepdims=True),
        }
        return gradients, by_input[:, 0] + by_input[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """The optimiser of Kingma and Ba (2015). It changes the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                rate * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )
