"""A bidirectional gated recurrent unit (GRU) network for per-byte classification.

Both directions are computed together. Array axes are ordered time, gate, direction, sequence, unit;
the gates are update, reset and candidate.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads both ends of a text. Its update gate is saturated, so the hidden state stays unchanged.
PAD_SYMBOL = 256
_GATE_SATURATION = 30.0
_ADAM_BETAS = (0.9, 0.99)


class GRUNetwork(NamedTuple):
    inputs: np.ndarray  # gate, direction, symbol, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    output: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1


def init_network(n_classes: int, units: int, rng: np.random.Generator) -> GRUNetwork:
    def normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = normal(0.3, 3, 2, PAD_SYMBOL + 1, units)
    inputs[0, :, PAD_SYMBOL] = _GATE_SATURATION
    recurrent = normal(units**-0.5, 3, 2, units, units)
    return GRUNetwork(
        inputs, recurrent, normal(0.1, 2, n_classes, units), normal(0, n_classes, 1)
    )


def predict_probabilities(network: GRUNetwork, symbols: np.ndarray) -> np.ndarray:
    """Map symbols of shape (time, sequence) to probabilities of shape (time, class, sequence)."""
    return _softmax(
        network, _compute_hidden_states(network, _input_weight_indices(symbols))[1:]
    )


def compute_gradients(
    network: GRUNetwork, symbols: np.ndarray, labels: np.ndarray
) -> GRUNetwork:
    """Backpropagate the mean per-byte cross-entropy through time, given one label per sequence."""
    indices = _input_weight_indices(symbols)
    cache = []
    states = _compute_hidden_states(network, indices, cache)
    non_pad_mask = symbols != PAD_SYMBOL
    d_logits = _softmax(network, states[1:])
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= (non_pad_mask / non_pad_mask.sum())[:, None]
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(2, 3) @ network.output

    d_preactivations = np.empty((len(symbols), 3, *states.shape[1:]), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = np.zeros_like(states[0])
    for t in reversed(range(len(symbols))):
        (update, reset, candidate), gated_hidden_proj = cache[t]
        prev_state = states[t]
        d_gates = d_preactivations[t]
        d_state += d_states[t]
        d_gates[0] = d_state * (prev_state - candidate) * update * (1 - update)
        d_gates[2] = d_state * (1 - update) * (1 - candidate**2)
        d_gates[1] = d_gates[2] * gated_hidden_proj * (1 - reset)
        d_hidden_proj = d_gates.copy()
        d_hidden_proj[2] *= reset
        d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * update + (
            d_hidden_proj @ network.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    units = states.shape[-1]
    flat_indices = (indices[..., None] * units + np.arange(units)).ravel()
    size = network.inputs[0].size
    d_inputs = np.stack(
        [
            np.bincount(flat_indices, d_preactivations[:, g].ravel(), size)
            for g in range(3)
        ]
    )
    return GRUNetwork(
        d_inputs.reshape(network.inputs.shape),
        d_recurrent,
        (d_direction_logits @ states[1:]).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: GRUNetwork,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Apply one in-place Adam step per (symbols, labels) batch, using its learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    beta1, beta2 = _ADAM_BETAS
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        for param, grad, m, v in zip(
            network, compute_gradients(network, *batch), first_moments, second_moments
        ):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            param -= (
                lr * m / (1 - beta1**step) / (np.sqrt(v / (1 - beta2**step)) + 1e-8)
            )


def _input_weight_indices(symbols: np.ndarray) -> np.ndarray:
    """Return row indices into each gate's input weights, with shape (time, direction, sequence)."""
    return np.stack([symbols, symbols[::-1] + PAD_SYMBOL + 1], axis=1).astype(np.intp)


def _compute_hidden_states(
    network: GRUNetwork, indices: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the initial zero state followed by the hidden state after each symbol.

    If ``cache`` is given, append the activations needed for backpropagation to it.
    """
    units = network.inputs.shape[-1]
    # Use sigmoid(x) = 1 / (1 + exp(-x)) and tanh(x) = 2 / (1 + exp(-2x)) - 1, since NumPy's exp is
    # twice as fast as its tanh. The exponent scale factors are folded into the weights up front.
    scales = np.array([-1, -1, -2], network.inputs.dtype)[:, None, None, None]
    inputs = (network.inputs * scales).reshape(3, -1, units)
    recurrent = network.recurrent * scales
    states = np.empty((len(indices) + 1, *indices.shape[1:], units), inputs.dtype)
    states[0] = 0
    for step_indices, prev_state, next_state in zip(indices, states, states[1:]):
        gates = inputs.take(step_indices, axis=1)
        hidden_proj = prev_state @ recurrent
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += hidden_proj[:2]
        _scaled_sigmoid_inplace(sigmoid_gates, 1)
        hidden_proj[2] *= gates[1]
        candidate += hidden_proj[2]
        _scaled_sigmoid_inplace(candidate, 2)
        candidate -= 1
        np.subtract(prev_state, candidate, out=next_state)
        next_state *= gates[0]
        next_state += candidate
        if cache is not None:
            cache.append((gates, hidden_proj[2] / scales[2]))
    return states


def _scaled_sigmoid_inplace(values: np.ndarray, scale: int) -> None:
    """Compute ``scale / (1 + exp(values))`` in place. Overflow yields the correct limit of 0."""
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


def _softmax(network: GRUNetwork, states: np.ndarray) -> np.ndarray:
    direction_logits = network.output @ states.swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
