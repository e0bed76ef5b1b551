"""A small bidirectional LSTM in NumPy that predicts a probability for each sequence element."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Sequences are concatenated row-wise into one matrix and passed along with their lengths.
Weights = dict[str, np.ndarray]

_DIRECTIONS = ("ahead", "back")


def init_weights(input_size: int, hidden: int, rng: np.random.Generator) -> Weights:
    def init_matrix(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    weights = {
        "embed": init_matrix(input_size, 2 * hidden),
        "out": init_matrix(2 * hidden, 1)[:, 0],
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = init_matrix(2 * hidden, 4 * hidden)
        weights[f"{direction}_state"] = init_matrix(hidden, 4 * hidden)
        weights[f"{direction}_bias"] = np.zeros(4 * hidden)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict_proba(
    weights: Weights, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return _forward(weights, features, lengths, {})[0]


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
    caches = {direction: [] for direction in _DIRECTIONS}
    probs, embedded, states = _forward(weights, features, lengths, caches)
    d_logits = (probs - labels) / len(labels)
    grads = {"out": states.T @ d_logits}
    d_embedded = np.zeros_like(embedded)
    for direction, d_states in zip(
        _DIRECTIONS, np.hsplit(np.outer(d_logits, weights["out"]), 2)
    ):
        d_gates, prev_states = _lstm_backward(
            caches[direction], weights[f"{direction}_state"], d_states
        )
        grads[f"{direction}_input"] = embedded.T @ d_gates
        grads[f"{direction}_state"] = prev_states.T @ d_gates
        grads[f"{direction}_bias"] = d_gates.sum(axis=0)
        d_embedded += d_gates @ weights[f"{direction}_input"].T
    return grads | {"embed": features.T @ (d_embedded * (embedded > 0))}


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden: int,
    updates: int,
    seed: int,
    batch_size: int = 24,
    lr: float = 0.02,
) -> Weights:
    """Train on labeled sequences with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(examples[0][0].shape[1], hidden, rng)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step in range(1, updates + 1):
        features, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=batch_size))
        )
        lengths = np.array([len(seq_labels) for seq_labels in labels])
        grads = compute_gradients(
            weights, np.concatenate(features), lengths, np.concatenate(labels)
        )
        step_size = (
            lr * (1 - (step - 1) / updates) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * grad**2
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-7)
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _forward(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, caches: dict[str, list]
):
    embedded = np.maximum(features @ weights["embed"], 0)
    # Sort by descending length so that the active sequences at each time step form a prefix.
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
    outputs = []
    for direction, starts, stride in zip(
        _DIRECTIONS, (ends - lengths, ends - 1), (1, -1)
    ):
        steps = (
            starts[:count] + stride * step for step, count in enumerate(batch_sizes)
        )
        inputs = embedded @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
        outputs.append(
            _lstm_forward(
                inputs,
                weights[f"{direction}_state"],
                steps,
                len(lengths),
                caches.get(direction),
            )
        )
    states = np.hstack(outputs)
    return _sigmoid(states @ weights["out"]), embedded, states


def _lstm_forward(
    inputs: np.ndarray, w_hh: np.ndarray, steps, batch_size: int, cache: list | None
):
    hidden = len(w_hh)
    states = np.zeros((len(inputs), hidden), inputs.dtype)
    state = cell = np.zeros((batch_size, hidden), inputs.dtype)
    for idx in steps:
        prev_state = state[: len(idx)]
        prev_cell = cell[: len(idx)]
        gates = (inputs[idx] + prev_state @ w_hh).reshape(-1, 4, hidden).swapaxes(0, 1)
        (i_gate, f_gate, o_gate), candidate = _sigmoid(gates[:3]), np.tanh(gates[3])
        cell = f_gate * prev_cell + i_gate * candidate
        tanh_cell = np.tanh(cell)
        states[idx] = state = o_gate * tanh_cell
        if cache is not None:
            cache.append(
                (
                    idx,
                    prev_state,
                    prev_cell,
                    i_gate,
                    f_gate,
                    o_gate,
                    candidate,
                    tanh_cell,
                )
            )
    return states


def _lstm_backward(cache: list, w_hh: np.ndarray, d_states: np.ndarray):
    """Return each row's gate pre-activation gradients and its previous hidden state."""
    d_gates = np.tile(np.zeros_like(d_states), 4)
    prev_states = np.zeros_like(d_states)
    d_next_state, d_next_cell = np.zeros(
        (2, len(cache[0][0]), len(w_hh)), d_states.dtype
    )
    for (
        idx,
        prev_state,
        prev_cell,
        i_gate,
        f_gate,
        o_gate,
        candidate,
        tanh_cell,
    ) in reversed(cache):
        d_state = d_states[idx] + d_next_state[: len(idx)]
        d_cell = d_state * o_gate * (1 - tanh_cell**2) + d_next_cell[: len(idx)]
        gate_grads = (
            d_cell * candidate * i_gate * (1 - i_gate),
            d_cell * prev_cell * f_gate * (1 - f_gate),
            d_state * tanh_cell * o_gate * (1 - o_gate),
            d_cell * i_gate * (1 - candidate**2),
        )
        d_gates[idx] = step_grad = np.concatenate(gate_grads, axis=1)
        prev_states[idx] = prev_state
        d_next_state[: len(idx)], d_next_cell[: len(idx)] = (
            step_grad @ w_hh.T,
            d_cell * f_gate,
        )
    return d_gates, prev_states
