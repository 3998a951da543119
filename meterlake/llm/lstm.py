"""NumPy implementation of a bidirectional LSTM for sequence labelling, including training.

Sequences are packed rather than padded. They are sorted by descending length, so the active
sequences at each time step are the leading rows of the previous step. Both directions are stacked
along the first axis and processed together.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from meterlake.llm.arrays import lengths_to_offsets, get_parent_indices, ranges

WIDTH = 24
BATCH_SIZE = 24
LEARNING_RATE = 0.02

Weights = dict[str, np.ndarray]


class Sequences(NamedTuple):
    """Concatenated sequences. Each item has a dense vector and a non-empty bag of name ids."""

    lengths: np.ndarray
    vectors: np.ndarray
    name_counts: np.ndarray
    names: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence["Sequences"]) -> "Sequences":
        return cls(*map(np.concatenate, zip(*batches)))


def init_weights(
    vocab_size: int, vector_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. Embeddings start at zero so names unseen in training have no effect."""

    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape)

    weights = {
        "names": np.zeros((vocab_size, WIDTH)),
        "vectors": lecun_normal(vector_size, WIDTH),
        "input": lecun_normal(2, WIDTH, 4 * WIDTH),
        "recurrent": lecun_normal(2, WIDTH, 4 * WIDTH),
        # Gate order: input, forget, output, candidate. A forget bias of 1 retains state early on.
        "gates": np.tile(np.repeat([0, 1, 0, 0], WIDTH), (2, 1, 1)),
        "output": lecun_normal(2, WIDTH, 1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of sequences. ``logits`` holds one value per item."""

    def __init__(self, weights: Weights, batch: Sequences) -> None:
        self._weights, self._items = weights, batch
        self._order, self._steps = _build_schedule(batch.lengths)
        embeddings = np.add.reduceat(
            weights["names"][batch.names], lengths_to_offsets(batch.name_counts)[:-1]
        )
        self._inputs = np.tanh(embeddings + batch.vectors @ weights["vectors"])
        self._gates = self._inputs[self._order] @ weights["input"] + weights["gates"]
        shape = (2, len(embeddings), WIDTH)
        dtype = self._gates.dtype
        self._old_cells, self._old_states, self._shown, self._states = np.zeros(
            (4, *shape), dtype
        )

        cell = state = np.zeros((2, len(batch.lengths), WIDTH), dtype)
        for step in self._steps:
            n_active = step.stop - step.start
            gates = self._gates[:, step]
            cell = cell[:, :n_active]
            state = state[:, :n_active]
            self._old_cells[:, step], self._old_states[:, step] = cell, state
            gates += state @ weights["recurrent"]
            gates[..., :-WIDTH] = sigmoid(gates[..., :-WIDTH])
            gates[..., -WIDTH:] = np.tanh(gates[..., -WIDTH:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * cell + input_gate * candidate
            self._shown[:, step] = cell_tanh = np.tanh(cell)
            self._states[:, step] = state = output_gate * cell_tanh
        self.logits = self._by_item(self._states @ weights["output"]).ravel()

    def gradients(self, grad_logits: np.ndarray) -> Weights:
        """Compute all weight gradients from the logit gradients by backpropagation through time."""
        weights = self._weights
        grad_output = grad_logits[self._order][..., None]
        input_gate, forget_gate, output_gate, candidate = _split_gates(self._gates)
        grad_states = grad_output * _batch_transpose(weights["output"])
        grad_cells = np.zeros_like(grad_states)
        dstate_dcell = output_gate * (1 - self._shown**2)
        grad_gates = np.concatenate(
            [candidate, self._old_cells, self._shown, input_gate], axis=2
        )
        grad_gates[..., :-WIDTH] *= self._gates[..., :-WIDTH] * (
            1 - self._gates[..., :-WIDTH]
        )
        grad_gates[..., -WIDTH:] *= 1 - candidate**2

        grad_state_next = grad_cell_next = grad_states[:, :0]
        for step in reversed(self._steps):
            grad_state = grad_states[:, step]
            grad_cell = grad_cells[:, step]
            grad_state[:, : grad_state_next.shape[1]] += grad_state_next
            grad_cell[:, : grad_cell_next.shape[1]] = grad_cell_next
            grad_cell += grad_state * dstate_dcell[:, step]
            grad_gates[:, step] *= np.concatenate(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=2
            )
            grad_state_next = grad_gates[:, step] @ _batch_transpose(
                weights["recurrent"]
            )
            grad_cell_next = grad_cell * forget_gate[:, step]

        grad_inputs = self._by_item(grad_gates @ _batch_transpose(weights["input"])) * (
            1 - self._inputs**2
        )
        grad_embeddings = np.zeros_like(weights["names"])
        np.add.at(
            grad_embeddings,
            self._items.names,
            grad_inputs[get_parent_indices(self._items.name_counts)],
        )
        return {
            "names": grad_embeddings,
            "vectors": self._items.vectors.T @ grad_inputs,
            "input": _batch_transpose(self._inputs[self._order]) @ grad_gates,
            "recurrent": _batch_transpose(self._old_states) @ grad_gates,
            "gates": grad_gates.sum(axis=1, keepdims=True),
            "output": _batch_transpose(self._states) @ grad_output,
        }

    def _by_item(self, packed_values: np.ndarray) -> np.ndarray:
        """Restore the original item order and sum over both directions."""
        total = np.zeros_like(packed_values[0])
        for order, rows in zip(self._order, packed_values):
            total[order] += rows
        return total


def fit(
    examples: Sequence[tuple[Sequences, np.ndarray]],
    vocab_size: int,
    steps: int,
    seed: int = 0,
) -> Weights:
    """Train with Adam, minimizing binary cross-entropy on the per-item labels."""
    rng = np.random.default_rng(seed)
    weights = init_weights(vocab_size, examples[0][0].vectors.shape[1], rng)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        sequences, labels = zip(
            *(examples[i] for i in rng.choice(len(examples), BATCH_SIZE))
        )
        forward = ForwardPass(weights, Sequences.joined(sequences))
        grad_logits = (sigmoid(forward.logits) - np.concatenate(labels)) / len(
            forward.logits
        )
        lr = (
            LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in forward.gradients(grad_logits).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [gates[..., start : start + WIDTH] for start in range(0, 4 * WIDTH, WIDTH)]


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(1, 2)


def _build_schedule(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed item indices for each direction and the slice for each time step."""
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = lengths_to_offsets(lengths)
    time_steps = ranges(0, lengths[longest_first])
    seq_ids = longest_first[get_parent_indices(lengths[longest_first])]
    item_indices = np.stack(
        [offsets[seq_ids] + time_steps, offsets[seq_ids + 1] - 1 - time_steps]
    )
    slices = [
        slice(*bounds)
        for bounds in pairwise(lengths_to_offsets(np.bincount(time_steps)).tolist())
    ]
    return item_indices[:, np.argsort(time_steps, kind="stable")], slices
