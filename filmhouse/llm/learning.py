"""The sigmoid function and Adam optimizer shared by the two small classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    weights: Weights,
    grad_fn: Callable[[], Weights],
    n_steps: int,
    learning_rate: float,
    epsilon: float,
) -> None:
    """Update ``weights`` in place with Adam, decaying ``learning_rate`` linearly towards zero.

    Gradients well below ``epsilon`` produce only small updates, which limits overfitting to rare features.
    """
    m, v = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        step_size = learning_rate * (1 - (step - 1) / n_steps) / (1 - _MEAN_DECAY**step)
        for name, gradient in grad_fn().items():
            m[name] += (1 - _MEAN_DECAY) * (gradient - m[name])
            v[name] += (1 - _SQUARE_DECAY) * (gradient * gradient - v[name])
            weights[name] -= (
                step_size
                * m[name]
                / (np.sqrt(v[name] / (1 - _SQUARE_DECAY**step)) + epsilon)
            )
