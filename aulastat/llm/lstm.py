"""A bidirectional LSTM for binary sequence labelling, implemented in NumPy.

Sequences are concatenated into a single array, with their `lengths` passed separately. Timestep t
processes item t of every sequence long enough to have one, in both directions at once, so no
padding is needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from aulastat.llm.arrays import sizes_to_offsets, sigmoid


class BiLstm:
    """An embedding layer, one LSTM per direction, and a logistic output layer over all three."""

    def __init__(
        self, input_dim: int, embed_dim: int = 48, hidden_dim: int = 24, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        shapes = {
            "embedding": (input_dim, embed_dim),
            "cell": (2, embed_dim + hidden_dim, 4 * hidden_dim),
            "output": (embed_dim + 2 * hidden_dim,),
        }
        self.hidden = hidden_dim
        self.weights = {
            name: 0.08 * rng.standard_normal(shape, np.float32)
            for name, shape in shapes.items()
        }
        # Gate order is forget, input, output, candidate. A bias of 1 starts the forget gate open.
        self.weights["bias"] = np.zeros((2, 1, 4 * hidden_dim), np.float32)
        self.weights["bias"][..., :hidden_dim] = 1

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        """Project input rows to the embeddings that `logits` expects."""
        return np.tanh(inputs @ self.weights["embedding"])

    def logits(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class log odds for each item, given its whole sequence."""
        return self._states(embedded, lengths) @ self.weights["output"]

    def gradients(
        self,
        inputs: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the weighted sum of log losses by backpropagation through time."""
        embedded, tape = self.embed(inputs), []
        states = self._states(embedded, lengths, tape)
        d_logits = (sigmoid(states @ self.weights["output"]) - labels) * sample_weights
        embed_dim = embedded.shape[1]
        kernel = self.weights["cell"]
        d_embedded, d_outputs = np.hsplit(
            np.outer(d_logits, self.weights["output"]), [embed_dim]
        )
        d_outputs = np.stack(np.hsplit(d_outputs, 2))
        d_kernel = np.zeros_like(kernel)
        d_bias = np.zeros_like(self.weights["bias"])
        d_h_next, d_c_next = np.zeros((2, 2, len(lengths), self.hidden), embedded.dtype)
        for indices, step_input, gates, candidate, c_prev, tanh_c in reversed(tape):
            num_active = indices.shape[1]
            forget_gate, input_gate, output_gate = self._gates(gates)
            d_h = d_h_next[:, :num_active] + d_outputs[[[0], [1]], indices]
            d_c = d_c_next[:, :num_active] + d_h * output_gate * (1 - tanh_c**2)
            d_gates = np.dstack([d_c * c_prev, d_c * candidate, d_h * tanh_c])
            d_z = np.dstack(
                [d_gates * gates * (1 - gates), d_c * input_gate * (1 - candidate**2)]
            )
            d_kernel += step_input.mT @ d_z
            d_bias += d_z.sum(axis=1, keepdims=True)
            d_step_input = d_z @ kernel.mT
            d_embedded[indices[0]] += d_step_input[0, :, :embed_dim]
            d_embedded[indices[1]] += d_step_input[1, :, :embed_dim]
            d_h_next[:, :num_active], d_c_next[:, :num_active] = (
                d_step_input[..., embed_dim:],
                d_c * forget_gate,
            )
        d_embedding = inputs.T @ (d_embedded * (1 - embedded**2))
        return {
            "embedding": d_embedding,
            "cell": d_kernel,
            "bias": d_bias,
            "output": d_logits @ states,
        }

    def train(
        self, batches: Iterable[tuple], steps: int, learning_rate: float = 0.02
    ) -> None:
        """Run `steps` Adam updates with learning rate decay; each batch holds `gradients` arguments."""
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                learning_rate
                * min(1, 2.1 - 2 * step / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batch).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                decay = 0.1 * self.weights[name]
                self.weights[name] -= step_size * (
                    exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6) + decay
                )

    def _states(
        self, embedded: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ):
        outputs = np.empty((2, len(embedded), self.hidden), embedded.dtype)
        h = c = np.zeros((2, len(lengths), self.hidden), embedded.dtype)
        for indices in _iter_timesteps(lengths):
            step_input = np.concatenate(
                [embedded[indices], h[:, : indices.shape[1]]], axis=2
            )
            z = step_input @ self.weights["cell"] + self.weights["bias"]
            gates = sigmoid(z[..., : -self.hidden])
            candidate = np.tanh(z[..., -self.hidden :])
            forget_gate, input_gate, output_gate = self._gates(gates)
            c_prev = c[:, : indices.shape[1]]
            c = forget_gate * c_prev + input_gate * candidate
            tanh_c = np.tanh(c)
            outputs[[[0], [1]], indices] = h = output_gate * tanh_c
            if tape is not None:
                tape.append((indices, step_input, gates, candidate, c_prev, tanh_c))
        return np.hstack([embedded, *outputs])

    def _gates(self, gates: np.ndarray) -> list[np.ndarray]:
        return [gates[..., i * self.hidden : (i + 1) * self.hidden] for i in range(3)]


def _iter_timesteps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward item indices for each timestep, longest sequences first."""
    order = np.argsort(-lengths, kind="stable")
    offsets = sizes_to_offsets(lengths)
    endpoints = np.stack([offsets[order], offsets[order + 1] - 1])
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return (
        endpoints[:, :count] + [[step], [-step]]
        for step, count in enumerate(active_counts)
    )
