"""A second-order factorization machine (Rendle, 2010) over sparse rows.

Each feature has a linear weight and a latent vector, and the interaction of two features is the inner
product of their vectors. The sum over all pairs equals half the difference between the squared sum and
the sum of squares, so the cost per row is linear in its number of features.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from filmhouse.llm.batches import RaggedArray
from filmhouse.llm.learning import Weights, minimize, sigmoid

N_FACTORS = 4
N_STEPS = 300
BATCH_SIZE = 64
LEARNING_RATE = 0.03
ADAM_EPSILON = 0.003
WEIGHT_DECAY = 0.003


class SparseRows(NamedTuple):
    """Each row's distinct ``features``, and their ``values`` in the same layout."""

    features: RaggedArray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        return SparseRows(
            self.features.take(indices),
            self.features._replace(values=self.values).take(indices).values,
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier whose ``weights`` hold ``bias``, ``linear`` and ``factors`` (one column per feature)."""

    weights: Weights

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, seed: int = 0
    ) -> FactorizationMachine:
        """Minimize the logistic loss on 0/1 labels. With no training data, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        shapes = {"bias": 1, "linear": n_features, "factors": (N_FACTORS, n_features)}
        model = cls(
            {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
        )

        def compute_batch_gradients() -> Weights:
            batch = rng.integers(len(labels), size=BATCH_SIZE)
            return model.gradients(rows.take(batch), labels[batch], WEIGHT_DECAY)

        if len(labels):
            model.weights["factors"] += rng.normal(0, 0.01, shapes["factors"])
            minimize(
                model.weights,
                compute_batch_gradients,
                N_STEPS,
                LEARNING_RATE,
                ADAM_EPSILON,
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of the positive class for each row."""
        return sigmoid(self._forward(rows)[0].astype(np.float64))

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, weight_decay: float
    ) -> Weights:
        """Return the gradients of the mean logistic loss, with L2 regularization of strength ``weight_decay``."""
        logits, terms, sums = self._forward(rows)
        errors = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        row_idx = rows.features.owners()
        grads = errors[row_idx] * rows.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                rows.features.values, values, len(self.weights["linear"])
            ).astype(values.dtype)

        factor_grads = [
            sum_by_feature(grads * (total[row_idx] - term))
            for term, total in zip(terms, sums, strict=True)
        ]
        return {
            "bias": errors.sum(keepdims=True),
            "linear": sum_by_feature(grads) + weight_decay * self.weights["linear"],
            "factors": np.array(factor_grads) + weight_decay * self.weights["factors"],
        }

    def _forward(
        self, rows: SparseRows
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        features, values = rows
        terms = [factor[features.values] * values for factor in self.weights["factors"]]
        sums = [features.sums(term) for term in terms]
        interactions = (
            sum(total * total for total in sums)
            - features.sums(sum(term * term for term in terms))
        ) / 2
        linear = features.sums(self.weights["linear"][features.values] * values)
        return self.weights["bias"] + linear + interactions, terms, sums
