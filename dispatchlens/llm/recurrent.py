"""A gated recurrent network over class sequences, in numpy.

Texts are laid end to end in parallel lanes; the state restarts where a text
begins and is carried from window to window in between, so a text of any
length gets its complete likelihood.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class Lanes:
    """Parallel streams of texts: class per place (-1 beyond a lane's end), and where each text stands."""

    classes: np.ndarray  # step x lane
    begins: np.ndarray  # step x lane: a text starts here
    lane: np.ndarray  # by text
    start: np.ndarray


def lay_out(texts: Sequence[np.ndarray], lanes: int) -> Lanes:
    """Deal texts to lanes, longest first, each to the lane that is shortest so far."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    lane, start = np.zeros((2, len(texts)), dtype=np.int64)
    heap = [(0, k) for k in range(min(lanes, max(len(texts), 1)))]
    for k in np.argsort(-lengths, kind="stable"):
        filled, at = heap[0]
        lane[k], start[k] = at, filled
        heapq.heapreplace(heap, (filled + int(lengths[k]), at))
    classes = np.full((max(filled for filled, _ in heap), len(heap)), -1, dtype=np.int16)
    begins = np.zeros(classes.shape, dtype=bool)
    for text, column, row in zip(texts, lane, start, strict=True):
        classes[row:row + len(text), column] = text
        if len(text):
            begins[row, column] = True
    return Lanes(classes, begins, lane, start)


class GatedNetwork:
    """One gated recurrent layer that predicts the class of the next token."""

    def __init__(self, classes: int, hidden: int, weights: np.ndarray | None = None) -> None:
        self.classes, self.hidden = classes, hidden
        self.shapes = {
            "inputs": (classes, 3 * hidden), "recurrent": (hidden, 3 * hidden), "output": (hidden, classes), "bias": (1, classes),
        }
        size = sum(a * b for a, b in self.shapes.values())
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.5 / np.sqrt(hidden), size)
        self.weights = np.asarray(weights, dtype=np.float32).copy()
        self.parts = self.split(self.weights)

    def split(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        parts, at = {}, 0
        for name, (a, b) in self.shapes.items():
            parts[name] = flat[at:at + a * b].reshape(a, b)
            at += a * b
        return parts

    def windows(self, lanes: Lanes, end: int, length: int) -> Iterator[tuple]:
        """Run over the lanes; yields each window's start, targets, states and what its gradient needs.

        The caller may change the weights between windows.  ``end`` is the
        class that a text's first token follows.
        """
        n, h = self.hidden, np.zeros((lanes.classes.shape[1], self.hidden), dtype=np.float32)
        before = np.full(lanes.classes.shape[1], end)
        for first in range(0, len(lanes.classes), length):
            targets = lanes.classes[first:first + length].astype(np.int64)
            begins = lanes.begins[first:first + length]
            previous = np.where(begins, end, np.concatenate([before[None], targets[:-1]]))
            previous[previous < 0] = end
            before = targets[-1]
            steps = len(targets)
            prior, states = np.empty((2, steps, *h.shape), dtype=np.float32)
            gates = np.empty((steps, len(h), 3 * n), dtype=np.float32)
            memory = np.empty_like(states)
            for t in range(steps):
                prior[t] = h
                h = prior[t]
                h[begins[t]] = 0
                given = self.parts["inputs"][previous[t]]
                own = h @ self.parts["recurrent"]
                gate = gates[t]
                np.add(given[:, :2 * n], own[:, :2 * n], out=gate[:, :2 * n])
                gate[:, :2 * n] *= 0.5
                np.tanh(gate[:, :2 * n], out=gate[:, :2 * n])
                gate[:, :2 * n] += 1
                gate[:, :2 * n] *= 0.5
                memory[t] = own[:, 2 * n:]
                np.tanh(given[:, 2 * n:] + gate[:, n:2 * n] * own[:, 2 * n:], out=gate[:, 2 * n:])
                h = states[t] = gate[:, 2 * n:] + gate[:, :n] * (h - gate[:, 2 * n:])
            yield first, previous, targets, begins, prior, states, gates, memory

    def _scores(self, states: np.ndarray) -> np.ndarray:
        """Log probability (natural) of every class before each token, which the state after its predecessor gives."""
        scores = states.reshape(-1, self.hidden) @ self.parts["output"]
        scores += self.parts["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores

    def log_probabilities(self, texts: Sequence[np.ndarray], end: int, lanes: int = 256, length: int = 32) -> np.ndarray:
        """Natural log probability of each text's whole class sequence."""
        laid = lay_out(texts, lanes)
        found = np.zeros((len(laid.classes) + 1, laid.classes.shape[1]))
        for first, _, targets, _, _, states, _, _ in self.windows(laid, end, length):
            scores = self._scores(states)
            hit = scores[np.arange(len(scores)), np.maximum(targets, 0).ravel()]
            np.exp(scores, out=scores)
            found[first + 1:first + 1 + len(targets)] = np.where(
                targets >= 0, (hit - np.log(scores.sum(axis=1))).reshape(targets.shape), 0
            )
        total = np.cumsum(found, axis=0)
        ends = laid.start + np.array([len(t) for t in texts], dtype=np.int64)
        return total[ends, laid.lane] - total[laid.start, laid.lane]

    def train(self, texts: Sequence[np.ndarray], end: int, rate: float, lanes: int = 64, length: int = 32) -> int:
        """One pass of back-propagation through windows of ``length`` tokens; returns the tokens seen."""
        n, seen = self.hidden, 0
        mean, square = np.zeros((2, len(self.weights)), dtype=np.float32)
        for step, (_, previous, targets, begins, prior, states, gates, memory) in enumerate(
            self.windows(lay_out(texts, lanes), end, length), start=1
        ):
            valid = (targets >= 0).ravel()
            count = int(valid.sum())
            if not count:
                continue
            seen += count
            slope = np.zeros_like(self.weights)
            part = self.split(slope)
            error = self._scores(states)
            np.exp(error, out=error)
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(error)), np.maximum(targets, 0).ravel()] -= 1
            error *= (valid / np.float32(count))[:, None].astype(np.float32)
            part["output"][:] = states.reshape(-1, n).T @ error
            part["bias"][:] = error.sum(axis=0)
            above = (error @ self.parts["output"].T).reshape(states.shape)
            inputs = np.empty_like(gates)
            back = np.zeros_like(states[0])
            for t in range(len(targets) - 1, -1, -1):
                back = back + above[t]
                update, reset, new = gates[t][:, :n], gates[t][:, n:2 * n], gates[t][:, 2 * n:]
                d_new = back * (1 - update) * (1 - new * new)
                inputs[t][:, :n] = back * (prior[t] - new) * update * (1 - update)
                inputs[t][:, n:2 * n] = d_new * memory[t] * reset * (1 - reset)
                inputs[t][:, 2 * n:] = d_new
                own = inputs[t].copy()
                own[:, 2 * n:] *= reset
                part["recurrent"][:] += prior[t].T @ own
                back = back * update + own @ self.parts["recurrent"].T
                back[begins[t]] = 0
            order = np.argsort(previous.ravel(), kind="stable")
            ids, at = np.unique(previous.ravel()[order], return_index=True)
            part["inputs"][ids] = np.add.reduceat(inputs.reshape(-1, 3 * n)[order], at, axis=0)
            slope *= min(1.0, 1.0 / (float(np.linalg.norm(slope)) + 1e-9))
            mean += np.float32(0.1) * (slope - mean)
            square += np.float32(0.01) * (slope * slope - square)
            self.weights -= np.float32(rate) * (mean / np.float32(1 - 0.9**step)) / (
                np.sqrt(square / np.float32(1 - 0.99**step)) + np.float32(1e-6)
            )
        return seen
