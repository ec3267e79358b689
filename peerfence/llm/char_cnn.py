"""A small character-level CNN for binary classification in NumPy (based on Kim, 2014).

Symbols are embedded, convolved, max- and mean-pooled, and passed through one hidden layer.
A network is a dictionary of weight arrays, and an input is a symbol sequence of any fixed length.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from peerfence.llm.training import sigmoid

Network = dict[str, np.ndarray]

_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 48
_HIDDEN = 24
_BATCH_ROWS = 64


def init_network(n_symbols: int, rng: np.random.Generator) -> Network:
    """Initialise random weights, using He scaling to preserve variance across layers."""
    layers = {
        "convolution": (_EMBEDDING * _KERNEL, _FILTERS),
        "hidden": (2 * _FILTERS, _HIDDEN),
        "output": (_HIDDEN, 1),
    }
    network = {"embedding": rng.normal(0, 0.3, (n_symbols, _EMBEDDING))}
    for name, (n_inputs, n_outputs) in layers.items():
        network[name] = rng.normal(0, np.sqrt(2 / n_inputs), (n_inputs, n_outputs))
        network[f"{name}_bias"] = np.zeros(n_outputs)
    return {name: weights.astype(np.float32) for name, weights in network.items()}


def _forward(network: Network, samples: np.ndarray) -> tuple[np.ndarray, ...]:
    def linear(name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ network[name] + network[f"{name}_bias"]

    windows = network["embedding"].take(
        sliding_window_view(samples, _KERNEL, axis=1), axis=0
    )
    windows = windows.reshape(-1, _KERNEL * _EMBEDDING)
    conv_out = np.maximum(linear("convolution", windows), 0).reshape(
        len(samples), -1, _FILTERS
    )
    pooled = np.hstack([conv_out.max(axis=1), conv_out.mean(axis=1)])
    hidden = np.maximum(linear("hidden", pooled), 0)
    return windows, conv_out, pooled, hidden, linear("output", hidden)[:, 0]


def logits(network: Network, samples: np.ndarray) -> np.ndarray:
    """Return the positive-class logit for each sample."""
    starts = range(0, len(samples), _BATCH_ROWS)
    scores = [
        _forward(network, samples[start : start + _BATCH_ROWS])[-1] for start in starts
    ]
    return np.concatenate([np.zeros(0), *scores])


def gradients(network: Network, samples: np.ndarray, labels: np.ndarray) -> Network:
    """Compute the gradient of the mean logistic loss with respect to every weight."""
    windows, conv_out, pooled, hidden, scores = _forward(network, samples)
    grads = {}

    def backward(name: str, inputs: np.ndarray, delta: np.ndarray) -> np.ndarray:
        grads[name], grads[f"{name}_bias"] = inputs.T @ delta, delta.sum(axis=0)
        return delta @ network[name].T

    delta = ((sigmoid(scores) - labels) / len(samples)).astype(scores.dtype)[:, None]
    delta = backward("hidden", pooled, backward("output", hidden, delta) * (hidden > 0))
    d_max, d_mean = np.hsplit(delta, 2)
    delta = np.repeat(d_mean[:, None] / conv_out.shape[1], conv_out.shape[1], axis=1)
    delta[
        np.arange(len(samples))[:, None], conv_out.argmax(axis=1), np.arange(_FILTERS)
    ] += d_max
    delta = backward(
        "convolution", windows, (delta * (conv_out > 0)).reshape(-1, _FILTERS)
    )
    symbols = sliding_window_view(samples, _KERNEL, axis=1).ravel().astype(np.intp)
    n_symbols = len(network["embedding"])
    columns = delta.reshape(-1, _EMBEDDING).T
    grads["embedding"] = np.column_stack(
        [np.bincount(symbols, d, n_symbols) for d in columns]
    )
    return grads


def fit_network(
    samples: np.ndarray,
    labels: np.ndarray,
    n_symbols: int,
    n_steps: int = 600,
    seed: int = 0,
) -> Network:
    """Train with Adam on `n_steps` random mini-batches, decaying the learning rate to 0."""
    rng = np.random.default_rng(seed)
    network = init_network(n_symbols, rng)
    first_moments, second_moments = (dict.fromkeys(network, 0.0) for _ in range(2))
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(samples), size=_BATCH_ROWS)
        lr = 0.015 * (1 - step / n_steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for name, gradient in gradients(network, samples[batch], labels[batch]).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            network[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network
