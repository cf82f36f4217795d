"""A bidirectional LSTM that predicts a probability for each element of a sequence.

Each time step is vectorized over both directions and all active sequences, sorted longest first to avoid padding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from filmhouse.llm.batches import RaggedArray
from filmhouse.llm.learning import Weights, minimize, sigmoid

EMBEDDING_DIM = 32
HIDDEN_DIM = 12
N_STEPS = 1000
BATCH_SIZE = 16
LEARNING_RATE = 0.03
ADAM_EPSILON = 1e-5

_DIRECTION_INDEX = np.array([[0], [1]])


@dataclass(frozen=True)
class BiLstm:
    """A dense embedding layer, forward and backward LSTMs, and an output layer over all three outputs.

    Sequences are passed as a ``RaggedArray`` whose values are the rows of a feature matrix.
    """

    weights: Weights

    @classmethod
    def untrained(cls, n_inputs: int, rng: np.random.Generator) -> BiLstm:
        weights = {
            "embedding": rng.normal(0, 0.1, (n_inputs, EMBEDDING_DIM)),
            "embedding_bias": np.zeros(EMBEDDING_DIM),
            "gates": rng.normal(
                0, 0.15, (2, EMBEDDING_DIM + HIDDEN_DIM, 4 * HIDDEN_DIM)
            ),
            # Gate order: input, forget, output, candidate. A high forget bias retains cell state early in training.
            "gate_bias": np.tile(
                np.repeat([0.0, 3.0, 0.0, 0.0], HIDDEN_DIM), (2, 1, 1)
            ),
            "output": rng.normal(0, 0.15, EMBEDDING_DIM + 2 * HIDDEN_DIM),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(cls, sequences: RaggedArray, labels: np.ndarray, seed: int = 0) -> BiLstm:
        """Train a model by minimizing the logistic loss, given a 0 or 1 label for each element."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(sequences.values.shape[1], rng)
        targets = sequences._replace(values=labels.astype(np.float32))

        def compute_batch_gradients() -> Weights:
            batch_indices = rng.integers(len(sequences.sizes), size=BATCH_SIZE)
            return model.gradients(
                sequences.take(batch_indices), targets.take(batch_indices).values
            )

        minimize(
            model.weights, compute_batch_gradients, N_STEPS, LEARNING_RATE, ADAM_EPSILON
        )
        return model

    def probabilities(self, sequences: RaggedArray) -> np.ndarray:
        return self._read_out(self._states(sequences))

    def gradients(self, sequences: RaggedArray, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean logistic loss, using backpropagation through time."""
        cache: list[tuple] = []
        states = self._states(sequences, cache)
        d_logits = (self._read_out(states) - labels) / len(labels)
        d_embedded, *d_hidden = np.split(
            np.outer(d_logits, self.weights["output"]),
            [EMBEDDING_DIM, -HIDDEN_DIM],
            axis=1,
        )
        d_outputs = np.array(d_hidden)
        d_inputs = np.zeros((2, *d_embedded.shape), states.dtype)
        d_gates = np.zeros_like(self.weights["gates"])
        d_gate_bias = np.zeros_like(self.weights["gate_bias"])
        d_next_hidden, d_next_cell = np.zeros(
            (2, 2, len(sequences.sizes), HIDDEN_DIM), states.dtype
        )

        for (
            indices,
            combined,
            (input_gate, forget_gate, output_gate),
            candidate,
            prev_cell,
            tanh_cell,
        ) in reversed(cache):
            active = np.s_[:, : indices.shape[1]]
            d_step_hidden = d_outputs[_DIRECTION_INDEX, indices] + d_next_hidden[active]
            d_cell = (
                d_step_hidden * output_gate * (1 - tanh_cell**2) + d_next_cell[active]
            )
            d_gate_logits = np.concatenate(
                [
                    d_cell * candidate * input_gate * (1 - input_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_step_hidden * tanh_cell * output_gate * (1 - output_gate),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_gates += combined.mT @ d_gate_logits
            d_gate_bias += d_gate_logits.sum(axis=1, keepdims=True)
            d_combined = d_gate_logits @ self.weights["gates"].mT
            d_inputs[_DIRECTION_INDEX, indices] = d_combined[..., :EMBEDDING_DIM]
            d_next_hidden[active], d_next_cell[active] = (
                d_combined[..., EMBEDDING_DIM:],
                d_cell * forget_gate,
            )

        d_dense = (d_embedded + d_inputs.sum(axis=0)) * (
            1 - states[:, :EMBEDDING_DIM] ** 2
        )
        return {
            "embedding": sequences.values.T @ d_dense,
            "embedding_bias": d_dense.sum(axis=0),
            "gates": d_gates,
            "gate_bias": d_gate_bias,
            "output": d_logits @ states,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        return sigmoid(states @ self.weights["output"] + self.weights["output_bias"])

    def _states(
        self, sequences: RaggedArray, cache: list[tuple] | None = None
    ) -> np.ndarray:
        """Concatenate each element's embedding and two hidden states. ``cache`` collects activations for backprop."""
        embedded = np.tanh(
            sequences.values @ self.weights["embedding"]
            + self.weights["embedding_bias"]
        )
        longest_first = np.argsort(-sequences.sizes)
        endpoints = np.array(
            [sequences.offsets[longest_first], sequences.offsets[longest_first + 1] - 1]
        )
        batch_sizes = np.searchsorted(
            -sequences.sizes[longest_first], -np.arange(sequences.sizes.max(initial=0))
        )

        outputs = np.zeros((2, len(embedded), HIDDEN_DIM), embedded.dtype)
        hidden = cell = np.zeros((2, len(longest_first), HIDDEN_DIM), embedded.dtype)
        for step, n_active in enumerate(batch_sizes.tolist()):
            indices = endpoints[:, :n_active] + [[step], [-step]]
            combined = np.concatenate([embedded[indices], hidden[:, :n_active]], axis=2)
            gate_logits = combined @ self.weights["gates"] + self.weights["gate_bias"]
            gate_values, candidate = sigmoid(gate_logits[..., :-HIDDEN_DIM]), np.tanh(
                gate_logits[..., -HIDDEN_DIM:]
            )
            input_gate, forget_gate, output_gate = gates = [
                gate_values[..., k * HIDDEN_DIM : (k + 1) * HIDDEN_DIM]
                for k in range(3)
            ]
            prev_cell = cell[:, :n_active]
            cell = forget_gate * cell[:, :n_active] + input_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = outputs[_DIRECTION_INDEX, indices] = output_gate * tanh_cell
            if cache is not None:
                cache.append(
                    (indices, combined, gates, candidate, prev_cell, tanh_cell)
                )
        return np.hstack([embedded, *outputs])
