"""A small gated recurrent network over word classes, trained and run in numpy.

Many texts run side by side in lanes. A lane holds texts one after another; the state starts
at zero with each text and is carried from window to window, so a text is scored as a whole
however long it is. Training cuts the gradient at the windows' edges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN, WINDOW = 16, 16
LEARNING_RATE = 0.01


def new_network(classes: int) -> dict[str, np.ndarray]:
    """Inputs are classes and, as the last one, the start of a text."""
    random = np.random.default_rng(11)
    return {
        "inputs": random.normal(0, 0.1, (classes + 1, 3 * HIDDEN)).astype(np.float32),
        "state": random.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)).astype(np.float32),
        "output": random.normal(0, 0.1, (HIDDEN, classes)).astype(np.float32),
        "bias": np.zeros(classes, np.float32),
    }


def flat(network: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([network[k].ravel() for k in sorted(network)])


def from_flat(values: np.ndarray, classes: int) -> dict[str, np.ndarray]:
    network, at = new_network(classes), 0
    for k in sorted(network):
        size = network[k].size
        network[k] = values[at : at + size].reshape(network[k].shape).astype(np.float32)
        at += size
    return network


def lanes(counts: np.ndarray, most: int) -> tuple[np.ndarray, int]:
    """Place of every token in a grid of steps by lanes, and the number of lanes. Long texts go first."""
    number = int(max(1, min(most, counts.sum() // max(1, counts.max(initial=1)) + 1)))
    ends, place = [(0, k) for k in range(number)], np.empty((len(counts), 2), np.int64)
    for text in np.argsort(-counts, kind="stable").tolist():
        end, lane = heapq.heappop(ends)
        place[text] = end, lane
        heapq.heappush(ends, (end + int(counts[text]), lane))
    first = np.cumsum(counts) - counts
    step = np.arange(counts.sum()) - np.repeat(first - place[:, 0], counts)
    return step * number + np.repeat(place[:, 1], counts), number


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _windows(tokens: np.ndarray, counts: np.ndarray, most: int, size: int, start: int) -> Iterator[tuple]:
    """(token index or -1, input, target, 0 where a text starts) for windows of `size` steps."""
    places, number = lanes(counts, most)
    steps = int(places.max(initial=-1)) // number + 1
    index = np.full(-(-steps // size) * size * number, -1, np.int64)
    index[places] = np.arange(len(tokens))
    previous = np.concatenate([[start], tokens[:-1]]).astype(np.int64)
    firsts = (np.cumsum(counts) - counts)[counts > 0]
    previous[firsts] = start
    for window in index.reshape(-1, size, number):
        inputs, targets = previous[window], tokens[window]
        yield window, inputs, targets, (inputs != start).astype(np.float32)[:, :, None]


def _run(net: dict, inputs: np.ndarray, carried: np.ndarray, h: np.ndarray, trace: list | None = None) -> tuple:
    states = np.empty((*inputs.shape, HIDDEN), np.float32)
    for t, x in enumerate(net["inputs"][inputs]):
        h = h * carried[t]
        u = h @ net["state"]
        gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
        r, z, un = gates[:, :HIDDEN], gates[:, HIDDEN:], u[:, 2 * HIDDEN :]
        n = np.tanh(x[:, 2 * HIDDEN :] + r * un)
        if trace is not None:
            trace.append((h, r, z, un, n))
        h = n + z * (h - n)
        states[t] = h
    return states, h


def _probabilities(net: dict, states: np.ndarray) -> np.ndarray:
    out = states.reshape(-1, HIDDEN) @ net["output"] + net["bias"]
    out -= out.max(axis=1, keepdims=True)
    np.exp(out, out=out)
    out /= out.sum(axis=1, keepdims=True)
    return out


def log_probabilities(net: dict, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log10 probability of the classes of each text, given as one run of tokens and their numbers."""
    sums, owner = np.zeros(len(counts)), np.repeat(np.arange(len(counts)), counts)
    h = None
    for index, inputs, targets, carried in _windows(tokens, counts, 512, WINDOW, len(net["bias"])):
        h = np.zeros((index.shape[1], HIDDEN), np.float32) if h is None else h
        states, h = _run(net, inputs, carried, h)
        chosen = _probabilities(net, states)[np.arange(index.size), targets.ravel()]
        real = index.ravel() >= 0
        sums += np.bincount(owner[index.ravel()[real]], np.log10(np.maximum(chosen[real], 1e-30)), len(counts))
    return sums


class Trainer:
    """Truncated backpropagation through time with Adam steps, one for each window."""

    def __init__(self, net: dict[str, np.ndarray], rate: float = LEARNING_RATE):
        self.net, self.rate, self.steps = net, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in net.items()}
        self.square = {k: np.zeros_like(v) for k, v in net.items()}

    def learn(self, tokens: np.ndarray, counts: np.ndarray, most: int = 256) -> None:
        h = None
        for index, inputs, targets, carried in _windows(tokens, counts, most, WINDOW, len(self.net["bias"])):
            h = np.zeros((index.shape[1], HIDDEN), np.float32) if h is None else h
            h = self._window(index, inputs, targets, carried, h)

    def _window(self, index, inputs, targets, carried, h) -> np.ndarray:
        net, trace = self.net, []
        states, after = _run(net, inputs, carried, h, trace)
        real = (index.ravel() >= 0).astype(np.float32)
        error = _probabilities(net, states)
        error[np.arange(index.size), targets.ravel()] -= 1
        error *= (real / max(real.sum(), 1))[:, None]
        grads = {"output": states.reshape(-1, HIDDEN).T @ error, "bias": error.sum(axis=0)}
        of_states = (error @ net["output"].T).reshape(states.shape)
        of_inputs = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
        grads["state"], back = np.zeros_like(net["state"]), np.zeros_like(h)
        for t in range(len(inputs) - 1, -1, -1):
            before, r, z, un, n = trace[t]
            d = of_states[t] + back
            dn = d * (1 - z) * (1 - n * n)
            dz, dr = d * (before - n) * z * (1 - z), dn * un * r * (1 - r)
            of_inputs[t] = np.concatenate([dr, dz, dn], axis=1)
            du = np.concatenate([dr, dz, dn * r], axis=1)
            grads["state"] += before.T @ du
            back = (d * z + du @ net["state"].T) * carried[t]
        order = np.argsort(inputs.ravel(), kind="stable")
        found, first = np.unique(inputs.ravel()[order], return_index=True)
        grads["inputs"] = np.zeros_like(net["inputs"])
        grads["inputs"][found] = np.add.reduceat(of_inputs.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
        self.steps += 1
        for k, g in grads.items():
            np.clip(g, -1, 1, out=g)
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            scale = self.rate / (1 - 0.9**self.steps) * np.sqrt(1 - 0.99**self.steps)
            net[k] -= scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
        return after
