"""A bidirectional GRU for per-byte classification, with backpropagation through time.

Sequences are batched as the columns of a (time, batch) matrix of symbols. For each direction, ``inputs`` holds each
symbol's contribution to the update gate, the reset gate and the candidate state, including biases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kibblefit.llm.training import Parameters, softmax

PAD = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_parameters(
    n_hidden: int, n_labels: int, random: np.random.Generator
) -> Parameters:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    inputs = sample_normal(0.3, 2, 3, PAD + 1, n_hidden)
    # Stagger the update gate biases so initial memory timescales range from a few bytes to a few dozen.
    inputs[:, 0] -= np.linspace(0, 3, n_hidden, dtype=np.float32)
    return {
        "inputs": inputs,
        "recurrent": sample_normal(0.5 * n_hidden**-0.5, 2, 3, n_hidden, n_hidden),
        "outputs": sample_normal(n_hidden**-0.5, 2, n_labels, n_hidden),
        "bias": np.zeros((n_labels, 1, 1), np.float32),
    }


def label_probabilities(parameters: Parameters, symbols: np.ndarray) -> np.ndarray:
    """Return the probability of each label at each position, with shape (label, time, batch)."""
    logits = parameters["bias"] + np.zeros(symbols.shape, np.float32)
    for direction, order in enumerate(_DIRECTIONS):
        for step, (state, *_) in enumerate(
            _steps(parameters, direction, symbols[order])
        ):
            logits[:, order][:, step] += parameters["outputs"][direction] @ state.T
    return softmax(logits)


def loss_and_gradient(
    parameters: Parameters, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Parameters]:
    """Compute the mean cross-entropy over non-padding positions and its gradient, given one label per sequence."""
    activations = [
        [
            np.array(values)
            for values in zip(*_steps(parameters, direction, symbols[order]))
        ]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = [values[0][order] for values, order in zip(activations, _DIRECTIONS)]
    logits = parameters["bias"] + sum(
        np.inner(*pair) for pair in zip(parameters["outputs"], states)
    )
    grad_logits = softmax(logits)
    batch_indices = np.arange(len(labels))
    loss_weights = (symbols != PAD) / np.float32(np.count_nonzero(symbols != PAD))
    loss = -float(
        (np.log(grad_logits[labels, :, batch_indices] + 1e-30) * loss_weights.T).sum()
    )
    grad_logits[labels, :, batch_indices] -= 1
    grad_logits *= loss_weights

    gradient = {name: np.empty_like(value) for name, value in parameters.items()}
    gradient["bias"] = grad_logits.sum(axis=(1, 2), keepdims=True)
    for direction, order in enumerate(_DIRECTIONS):
        gradient["outputs"][direction] = np.tensordot(grad_logits, states[direction], 2)
        grad_outputs = np.tensordot(
            grad_logits, parameters["outputs"][direction], (0, 0)
        )[order]
        grads = _backprop_through_time(
            parameters["recurrent"][direction],
            symbols[order],
            activations[direction],
            grad_outputs,
        )
        gradient["inputs"][direction], gradient["recurrent"][direction] = grads
    return loss, gradient


def _steps(
    parameters: Parameters, direction: int, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (new state, update gate, reset gate, candidate's recurrent projection, candidate) for each time step."""
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, with the inner factor of 1/2 folded into the weights.
    scales = np.array([0.5, 0.5, 1], np.float32)[:, None, None]
    inputs = parameters["inputs"][direction] * scales
    recurrent = parameters["recurrent"][direction] * scales
    state = np.zeros((symbols.shape[1], recurrent.shape[1]), recurrent.dtype)
    for step_symbols in symbols:
        input_proj = inputs.take(step_symbols, axis=1)
        recurrent_proj = state @ recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += recurrent_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * recurrent_proj[2]
        np.tanh(candidate, out=candidate)
        delta = candidate - state
        delta *= gates[0]
        state = np.add(delta, state, out=delta)
        yield state, gates[0], gates[1], recurrent_proj[2], candidate


def _backprop_through_time(
    recurrent: np.ndarray,
    symbols: np.ndarray,
    activations: list[np.ndarray],
    grad_outputs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients, given the loss gradient at each hidden state."""
    states, update, reset, recurrent_proj, candidate = activations
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    candidate_deriv = update * (1 - candidate**2)
    gate_derivs = [
        (candidate - prev_states) * update * (1 - update),
        candidate_deriv * recurrent_proj * reset * (1 - reset),
    ]
    grad_recurrent_proj = np.array([*gate_derivs, candidate_deriv * reset])
    carry_gate = 1 - update
    grad_state = np.empty_like(states)
    grad_next = 0
    recurrent_transposed = recurrent.transpose(0, 2, 1).copy()
    for step in reversed(range(len(symbols))):
        grad_state[step] = grad_outputs[step] + grad_next
        grad_recurrent_proj[:, step] *= grad_state[step]
        grad_next = grad_state[step] * carry_gate[step] + (
            grad_recurrent_proj[:, step] @ recurrent_transposed
        ).sum(axis=0)

    n_hidden = states.shape[2]
    flat_indices = (
        symbols[..., None].astype(np.int64) * n_hidden + np.arange(n_hidden)
    ).ravel()
    grad_input_proj = [*grad_recurrent_proj[:2], candidate_deriv * grad_state]
    grad_by_symbol = [
        np.bincount(flat_indices, grad.ravel(), (PAD + 1) * n_hidden)
        for grad in grad_input_proj
    ]
    return np.reshape(grad_by_symbol, (3, -1, n_hidden)), (
        prev_states.transpose(0, 2, 1) @ grad_recurrent_proj
    ).sum(axis=1)
