"""A small gated recurrent unit (GRU) network with a class-factored softmax, implemented in NumPy.

The network processes a window of time steps for a batch of sequences. Each sequence's hidden state carries
over between windows and is reset at document boundaries, while backpropagation is truncated at the start of
the window. Unit ``u`` is member ``u % class_size`` of class ``u // class_size``, and its probability is
P(class) * P(member | class), so each step needs two small softmaxes instead of one large one.

Arrays are laid out as (feature, batch), which keeps NumPy's inner loops long.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tagatlas.llm.arrays import run_offsets

# Adam's decay rates for the first and second moments, and the epsilon that prevents division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-6


class LayerWeights(NamedTuple):
    """Per-layer views into a flat vector. Gate order is update, reset, candidate; biases are in the last column."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class SequenceWindow(NamedTuple):
    """Input units, target units and a state mask (0 at document starts, else 1), each of shape (step, batch)."""

    read: np.ndarray
    target: np.ndarray
    carried: np.ndarray


class _ForwardCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


@dataclass(frozen=True)
class GRUNetwork:
    """The network's dimensions. Weights live in a flat vector, which is easy to serialize, average and update."""

    hidden: int = 16
    n_classes: int = 32
    class_size: int = 32

    @property
    def n_units(self) -> int:
        return self.n_classes * self.class_size

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        gate_dim = 3 * self.hidden
        state_dim = self.hidden + 1
        n_classes = self.n_classes
        return [
            (self.n_units, gate_dim),
            (gate_dim, state_dim),
            (n_classes, state_dim),
            (n_classes, self.class_size, state_dim),
        ]

    def layers(self, weights: np.ndarray) -> LayerWeights:
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self.shapes[:-1]])
        )
        return LayerWeights(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self.shapes, strict=True)
            )
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights so that unit probabilities are proportional to ``frequencies``, regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self.shapes)), np.float32)
        layers = self.layers(weights)
        freq_by_class = frequencies.reshape(self.n_classes, self.class_size)
        layers.inputs[:] = rng.normal(0, 0.3, layers.inputs.shape)
        layers.recurrent[:] = rng.normal(
            0, 0.5 / math.sqrt(self.hidden), layers.recurrent.shape
        )
        layers.classes[:, -1] = np.log(freq_by_class.sum(axis=1) / freq_by_class.sum())
        layers.members[:, :, -1] = np.log(
            freq_by_class / freq_by_class.sum(axis=1, keepdims=True)
        )
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        window: SequenceWindow,
        state: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each target, updating ``state`` (hidden, batch) in place.

        If ``gradient`` is given, it is overwritten with the gradient of the mean negative log-likelihood.
        """
        layers = self.layers(weights)
        grads = None if gradient is None else self.layers(gradient)
        cache = self._forward(layers, window, state)
        outputs = cache.after.transpose(0, 2, 1).reshape(window.target.size, -1)
        log_probs, d_outputs = self._predict(
            layers, outputs, window.target.ravel(), grads
        )
        if grads is not None:
            d_outputs_by_step = d_outputs.reshape(
                *window.target.shape, self.hidden
            ).transpose(0, 2, 1)
            self._backward(
                layers, window, cache, np.ascontiguousarray(d_outputs_by_step), grads
            )
            gradient /= window.target.size
        return log_probs.reshape(window.target.shape)

    def _forward(
        self, layers: LayerWeights, window: SequenceWindow, state: np.ndarray
    ) -> _ForwardCache:
        hidden_size, (n_steps, batch_size) = self.hidden, window.read.shape
        gates = np.ascontiguousarray(
            layers.inputs.take(window.read, axis=0).transpose(0, 2, 1)
        )
        prev_states, outputs = np.ones(
            (2, n_steps, hidden_size + 1, batch_size), gates.dtype
        )
        recurrent_projs, h = np.empty_like(gates), state
        for step in range(n_steps):
            h_prev = np.multiply(
                h, window.carried[step], out=prev_states[step, :hidden_size]
            )
            recurrent_proj = np.matmul(
                layers.recurrent, prev_states[step], out=recurrent_projs[step]
            )
            sigmoid_gates = gates[step, : 2 * hidden_size]
            candidate = gates[step, 2 * hidden_size :]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, since tanh is faster than exp in NumPy.
            sigmoid_gates += recurrent_proj[: 2 * hidden_size]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[hidden_size:] * recurrent_proj[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            h = np.subtract(candidate, h_prev, out=outputs[step, :hidden_size])
            h *= sigmoid_gates[:hidden_size]
            h += h_prev
        state[:] = h
        return _ForwardCache(prev_states, gates, recurrent_projs, outputs)

    def _predict(
        self,
        layers: LayerWeights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: LayerWeights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each row's target log probability and, when training, the loss gradient w.r.t. ``states``."""
        class_ids, member_ids = np.divmod(targets, self.class_size)
        order = np.argsort(class_ids, kind="stable")
        class_slices = [
            (class_ids[order[start]], slice(start, end))
            for start, end in pairwise(run_offsets(class_ids[order]))
        ]
        sorted_states = states.take(order, axis=0)
        class_logits = layers.classes @ states.T
        member_logits = np.empty((self.class_size, len(targets)), states.dtype)
        for class_id, class_slice in class_slices:
            np.matmul(
                layers.members[class_id],
                sorted_states[class_slice].T,
                out=member_logits[:, class_slice],
            )
        log_probs = _softmax_loss(class_logits, class_ids, grads is not None)
        log_probs[order] += _softmax_loss(
            member_logits, member_ids[order], grads is not None
        )
        if grads is None:
            return log_probs, None

        grads.classes[:], grads.members[:] = class_logits @ states, 0
        d_sorted_states = np.empty((len(targets), self.hidden), states.dtype)
        for class_id, class_slice in class_slices:
            grads.members[class_id] = (
                member_logits[:, class_slice] @ sorted_states[class_slice]
            )
            d_sorted_states[class_slice] = (
                member_logits[:, class_slice].T @ layers.members[class_id, :, :-1]
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs, class_logits.T @ layers.classes[
            :, :-1
        ] + d_sorted_states.take(inverse_order, axis=0)

    def _backward(
        self,
        layers: LayerWeights,
        window: SequenceWindow,
        cache: _ForwardCache,
        d_outputs: np.ndarray,
        grads: LayerWeights,
    ) -> None:
        hidden_size = self.hidden
        d_gates = np.empty_like(cache.gates)
        d_state = np.zeros_like(d_outputs[0])
        grads.recurrent[:] = 0
        for step in reversed(range(len(d_outputs))):
            update, reset, candidate = cache.gates[step].reshape(3, hidden_size, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, hidden_size, -1)
            d_state += d_outputs[step]
            d_candidate_activation = d_state * update
            d_state -= d_candidate_activation
            np.multiply(
                d_candidate_activation, 1 - candidate * candidate, out=d_candidate
            )
            d_candidate_proj = d_candidate * reset
            np.multiply(
                2 * d_state * update,
                candidate - cache.before[step, :hidden_size],
                out=d_update,
            )
            np.multiply(
                d_candidate_proj * cache.recalled[step, 2 * hidden_size :],
                2 - 2 * reset,
                out=d_reset,
            )
            d_recurrent_proj = np.concatenate([d_update, d_reset, d_candidate_proj])
            grads.recurrent[:] += d_recurrent_proj @ cache.before[step].T
            d_state += layers.recurrent[:, :hidden_size].T @ d_recurrent_proj
            d_state *= window.carried[step]
        input_ids = window.read.ravel().astype(np.intp)
        for gate in range(3 * hidden_size):
            grads.inputs[:, gate] = np.bincount(
                input_ids, d_gates[:, gate].ravel(), self.n_units
            )


class Adam:
    """Adam optimizer that updates a weight vector in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += (1 - MEAN_DECAY) * (gradient - self.mean)
        self.square += (1 - SQUARE_DECAY) * (gradient * gradient - self.square)
        step_size = (
            self.rate
            * math.sqrt(1 - SQUARE_DECAY**self.steps)
            / (1 - MEAN_DECAY**self.steps)
        )
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + EPSILON)


def _softmax_loss(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return each column's log softmax at its target row. Overwrites ``logits``, with the loss gradient if requested."""
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(sum_exp)
