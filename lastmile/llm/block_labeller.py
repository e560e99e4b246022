"""A small bidirectional LSTM that labels the blocks of a page, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Sequences:
    """Row numbers of many sequences, so that all of them can advance together step by step."""

    def __init__(self, lengths: np.ndarray):
        first = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        first, size = first[order], lengths[order]
        steps = np.arange(size[0] if len(size) else 0)
        active = np.searchsorted(-size, -steps, "left")
        self.count = len(size)
        self.forward = [first[:k] + t for t, k in zip(steps, active, strict=True)]
        self.backward = [first[:k] + size[:k] - 1 - t for t, k in zip(steps, active, strict=True)]


class BlockLabeller:
    """Chance that each block belongs to the main text, given all blocks of its page."""

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": draw.normal(0, 0.1, 2 * hidden), "bias": np.zeros(1)}
        for way in ("forward", "backward"):
            self.weights[f"{way}_in"] = draw.normal(0, 0.1, (inputs, 4 * hidden))
            self.weights[f"{way}_state"] = draw.normal(0, 0.2, (hidden, 4 * hidden))
            self.weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)

    def _run(self, way: str, x: np.ndarray, steps: list[np.ndarray], count: int, trace: list | None) -> np.ndarray:
        n = self.hidden
        given = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        out = np.zeros((len(x), n))
        h, c = np.zeros((count, n)), np.zeros((count, n))
        for rows in steps:
            k = len(rows)
            gates = given[rows] + h[:k] @ self.weights[f"{way}_state"]
            write, keep, show = np.split(_sigmoid(gates[:, : 3 * n]), 3, axis=1)
            new = np.tanh(gates[:, 3 * n :])
            state = keep * c[:k] + write * new
            if trace is not None:
                trace.append((write, keep, show, new, c[:k].copy(), np.tanh(state), h[:k].copy()))
            c[:k] = state
            h[:k] = show * np.tanh(state)
            out[rows] = h[:k]
        return out

    def chances(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """``x`` holds the blocks of all pages in order; ``lengths`` the blocks of each page."""
        pages = Sequences(lengths)
        both = [self._run(w, x, getattr(pages, w), pages.count, None) for w in ("forward", "backward")]
        return _sigmoid(np.concatenate(both, axis=1) @ self.weights["out"] + self.weights["bias"])

    def _gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        n, pages = self.hidden, Sequences(lengths)
        traces: dict[str, list] = {"forward": [], "backward": []}
        states = np.concatenate([self._run(w, x, getattr(pages, w), pages.count, t) for w, t in traces.items()], axis=1)
        error = (_sigmoid(states @ self.weights["out"] + self.weights["bias"]) - labels) / len(labels)
        found = {"out": states.T @ error, "bias": error.sum(keepdims=True)}
        shown = np.outer(error, self.weights["out"])
        for side, (way, trace) in enumerate(traces.items()):
            given = np.zeros((len(x), 4 * n))
            inner = np.zeros_like(self.weights[f"{way}_state"])
            dh, dc = np.zeros((pages.count, n)), np.zeros((pages.count, n))
            for rows, (write, keep, show, new, before, bent, h) in zip(
                reversed(getattr(pages, way)), reversed(trace), strict=True
            ):
                k = len(rows)
                up = dh[:k] + shown[rows, side * n : (side + 1) * n]
                down = dc[:k] + up * show * (1 - bent**2)
                gates = np.concatenate(
                    [
                        down * new * write * (1 - write),
                        down * before * keep * (1 - keep),
                        up * bent * show * (1 - show),
                        down * write * (1 - new**2),
                    ],
                    axis=1,
                )
                given[rows] = gates
                inner += h.T @ gates
                dh[:k] = gates @ self.weights[f"{way}_state"].T
                dc[:k] = down * keep
            found |= {f"{way}_in": x.T @ given, f"{way}_state": inner, f"{way}_bias": given.sum(axis=0)}
        return found

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 10, batch: int = 32, rate: float = 0.01):
        """Learn from the blocks and labels of whole pages (Adam on the logistic loss)."""
        draw = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(pages))
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                lengths = np.array([len(pages[i]) for i in some])
                found = self._gradients(np.concatenate([pages[i] for i in some]), lengths, np.concatenate([labels[i] for i in some]))
                step += 1
                for k, g in found.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    scaled = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                    self.weights[k] -= rate * mean[k] / (1 - 0.9**step) / scaled
        return self
