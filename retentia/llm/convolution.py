"""A convolutional classifier in numpy: embeddings, several filter widths, max pooling, softmax."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Positions convolved at once; the working arrays then stay in the processor's cache.
POSITIONS = 1 << 12


@dataclass
class ConvolutionalClassifier:
    """Classifies rows of symbol ids. Id 0 is padding and embeds as zeros.

    The pooled features of a long sequence are the maxima over its windows, so
    a text of any length is scored whole in bounded memory.
    """

    symbols: int
    classes: int
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    dimensions: int = 8
    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.weights:
            return
        draw = np.random.default_rng(self.seed).standard_normal
        put = lambda shape, scale: (draw(shape) * scale).astype(np.float32)
        self.weights["embedding"] = put((self.symbols, self.dimensions), 0.3)
        self.weights["embedding"][0] = 0
        for w in self.widths:
            self.weights[f"filter{w}"] = put((w * self.dimensions, self.filters), (w * self.dimensions) ** -0.5)
            self.weights[f"bias{w}"] = np.zeros(self.filters, np.float32)
        self.weights["out"] = put((len(self.widths) * self.filters, self.classes), 0.1)
        self.weights["out_bias"] = np.zeros(self.classes, np.float32)

    def embed(self, ids: np.ndarray) -> np.ndarray:
        """ids: (rows, length), or (rows, length, k) where a position sums k symbols."""
        x = self.weights["embedding"][ids]
        return x.sum(axis=2) if ids.ndim == 3 else x

    def rows(self) -> np.ndarray:
        """All weights in rows of `dimensions` numbers, each symbol's embedding in one; the last row is filled with zeros."""
        flat = np.concatenate([w.ravel() for w in self.weights.values()])
        return np.pad(flat, (0, -len(flat) % self.dimensions)).reshape(-1, self.dimensions)

    def set_rows(self, rows: np.ndarray) -> None:
        """Take over weights that `rows` gave."""
        flat, at = rows.ravel(), 0
        for k, w in self.weights.items():
            self.weights[k] = flat[at : at + w.size].reshape(w.shape).copy()
            at += w.size

    def pooled(self, ids: np.ndarray, rectified: bool = True) -> np.ndarray:
        """Features (rows, widths * filters): each filter's largest response, at least 0 if rectified.

        All widths share one product: filters and positions lie along the rows
        and columns of flat matrices, and narrow filters are filled with zeros.
        """
        longest, d = max(self.widths), self.dimensions
        kernel = np.zeros((len(self.widths) * self.filters, longest * d), np.float32)
        for i, w in enumerate(self.widths):
            kernel[i * self.filters : (i + 1) * self.filters, : w * d] = self.weights[f"filter{w}"].T
        bias = np.concatenate([self.weights[f"bias{w}"] for w in self.widths])
        table, out = np.ascontiguousarray(self.weights["embedding"].T), []
        step = max(1, POSITIONS // (ids.shape[1] + longest))
        for k in range(0, len(ids), step):
            part = self._padded(ids[k : k + step])
            rows, n = part.shape[:2]
            x = np.take(table, part.reshape(rows * n, -1)[:, 0], axis=1)
            for extra in range(1, part.shape[2] if part.ndim == 3 else 1):
                x += np.take(table, part[:, :, extra].ravel(), axis=1)
            patches = np.zeros((longest, d, rows * n), np.float32)
            for j in range(longest):
                patches[j, :, : rows * n - j] = x[:, j:]
            found = kernel @ patches.reshape(longest * d, -1)
            out.append(found.reshape(-1, rows, n)[:, :, : ids.shape[1]].max(axis=2).T)
        found = np.concatenate(out) + bias if out else np.zeros((0, len(bias)), np.float32)
        return np.maximum(found, 0) if rectified else found

    def _padded(self, ids: np.ndarray) -> np.ndarray:
        return np.pad(ids, [(0, 0), (0, max(self.widths) - 1), (0, 0)][: ids.ndim])

    def _responses(self, ids: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The pooled features, and by width the patches and each filter's best position."""
        x, n, features, where = self.embed(self._padded(ids)), ids.shape[1], [], []
        for w in self.widths:
            patches = np.concatenate([x[:, k : k + n] for k in range(w)], axis=2)
            found = patches @ self.weights[f"filter{w}"]
            at = found.argmax(axis=1)
            where.append((patches, at))
            features.append(np.maximum(np.take_along_axis(found, at[:, None, :], 1)[:, 0] + self.weights[f"bias{w}"], 0))
        return np.concatenate(features, axis=1), where

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.weights["out"] + self.weights["out_bias"]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def _gradients(self, ids: np.ndarray, labels: np.ndarray, keep: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        features, where = self._responses(ids)
        used = features * keep
        error = self.probabilities(used)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        error *= importance[labels].astype(np.float32)[:, None]
        grads = {"out": used.T @ error, "out_bias": error.sum(axis=0), "embedding": np.zeros_like(self.weights["embedding"])}
        padded = self._padded(ids)
        back = (error @ self.weights["out"].T) * keep * (features > 0)
        for i, w in enumerate(self.widths):
            patches, at = where[i]
            g = back[:, i * self.filters : (i + 1) * self.filters]
            best = np.take_along_axis(patches, at[:, :, None], 1)
            grads[f"filter{w}"] = np.einsum("bf,bfk->kf", g, best)
            grads[f"bias{w}"] = g.sum(axis=0)
            to_patch = (g[:, :, None] * self.weights[f"filter{w}"].T[None]).reshape(*at.shape, w, self.dimensions)
            rows = np.arange(len(ids))[:, None]
            for k in range(w):
                hit = padded[rows, at + k]
                g_k = to_patch[:, :, k]
                for one in np.moveaxis(hit, 2, 0) if hit.ndim == 3 else [hit]:
                    np.add.at(grads["embedding"], one.ravel(), g_k.reshape(-1, self.dimensions))
        grads["embedding"][0] = 0
        return grads

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray]], epochs: int, rate: float = 0.01, dropout: float = 0.2, importance: np.ndarray | None = None) -> ConvolutionalClassifier:
        """Adam over (ids, labels) batches; the batches of an epoch come in random order. importance: weight of each class, 1 if not given."""
        importance = np.ones(self.classes) if importance is None else importance
        rng = np.random.default_rng(self.seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            pace = rate * (1 - epoch / epochs)
            for i in rng.permutation(len(batches)):
                ids, labels = batches[i]
                keep = (rng.random((len(ids), len(self.widths) * self.filters)) >= dropout).astype(np.float32) / (1 - dropout)
                step += 1
                for k, g in self._gradients(ids, labels, keep, importance).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    scale = pace / (1 - 0.9**step)
                    self.weights[k] -= (scale * first[k] / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self
