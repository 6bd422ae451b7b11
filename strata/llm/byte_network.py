"""A small byte-level convolutional network in numpy.

A text is cut into overlapping chunks of bytes that cover all of it.  Learned filters slide over
each chunk; the largest response of every filter describes the chunk and yields a chunk score.
The document's probability combines the mean and the worst chunk score, so that a junk passage
counts however long the document is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Shape:
    """Sizes of the network and of its training."""

    chunk: int = 256
    width: int = 6
    channels: int = 4
    filters: int = 24
    epochs: int = 12
    batch: int = 32
    rate: float = 0.01
    decay: float = 1e-4
    seed: int = 7


def chunks_of(data: np.ndarray, shape: Shape) -> np.ndarray:
    """Rows of ``chunk`` bytes over the whole text, each overlapping the one before.

    The last chunk ends with the text; a text shorter than a chunk is padded with zero bytes.
    """
    step = shape.chunk - shape.width + 1
    if len(data) <= shape.chunk:
        out = np.zeros((1, shape.chunk), dtype=np.uint8)
        out[0, : len(data)] = data
        return out
    starts = np.append(np.arange(0, len(data) - shape.chunk, step), len(data) - shape.chunk)
    return np.lib.stride_tricks.sliding_window_view(data, shape.chunk)[starts]


def initial_weights(shape: Shape) -> dict[str, np.ndarray]:
    """Small random weights, the same for equal settings."""
    rng = np.random.default_rng(shape.seed)
    draw = lambda *size, scale: (rng.standard_normal(size) * scale).astype(np.float32)
    inputs = shape.width * shape.channels
    return {
        "bytes": draw(256, shape.channels, scale=0.5),
        "filters": draw(inputs, shape.filters, scale=inputs**-0.5),
        "offset": np.zeros(shape.filters, np.float32),
        "chunk": draw(shape.filters, scale=0.1),
        "join": np.array([0.5, 0.5, 0.0], np.float32),
    }


def _windows(chunks: np.ndarray, weights: dict[str, np.ndarray], shape: Shape) -> np.ndarray:
    """Every position's window of byte vectors, as rows."""
    places = shape.chunk - shape.width + 1
    out = np.empty((len(chunks), places, shape.width, shape.channels), np.float32)
    vectors = weights["bytes"][chunks]
    for k in range(shape.width):
        out[:, :, k] = vectors[:, k : k + places]
    return out.reshape(len(chunks), places, -1)


def _responses(chunks: np.ndarray, weights: dict[str, np.ndarray], shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """The largest response of each filter in each chunk, and where it is."""
    windows = _windows(chunks, weights, shape)
    found = windows.reshape(-1, windows.shape[2]) @ weights["filters"]
    found = found.reshape(len(chunks), -1, shape.filters)
    return found.max(axis=1), found


def score_documents(chunks: np.ndarray, first: np.ndarray, weights: dict[str, np.ndarray], shape: Shape) -> np.ndarray:
    """Probability of label 1 for each document; its chunks begin at ``first``."""
    scores = np.empty(len(chunks), np.float32)
    for at in range(0, len(chunks), 64):
        top, _ = _responses(chunks[at : at + 64], weights, shape)
        scores[at : at + 64] = np.maximum(top + weights["offset"], 0) @ weights["chunk"]
    counts = np.diff(np.append(first, len(chunks)))
    mean, worst = np.add.reduceat(scores, first) / counts, np.minimum.reduceat(scores, first)
    a, b, c = weights["join"]
    return 1 / (1 + np.exp(-(a * mean + b * worst + c).astype(np.float64)))


def train(documents: list[np.ndarray], labels: np.ndarray, shape: Shape) -> dict[str, np.ndarray]:
    """Fit the network to whole documents (byte arrays) by Adam on the logistic loss."""
    weights = initial_weights(shape)
    weights["join"][2] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    cut = [chunks_of(d, shape) for d in documents]
    rng = np.random.default_rng(shape.seed)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    steps, total = 0, shape.epochs * -(-len(cut) // shape.batch)
    for _ in range(shape.epochs):
        order = rng.permutation(len(cut))
        for at in range(0, len(order), shape.batch):
            rows = order[at : at + shape.batch]
            grads = _gradients([cut[i] for i in rows], labels[rows], weights, shape)
            steps += 1
            rate = shape.rate * (1 - steps / (total + 1))
            for k, g in grads.items():
                g = g + shape.decay * weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                top = mean[k] / (1 - 0.9**steps)
                weights[k] -= (rate * top / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-7)).astype(np.float32)
    return weights


def _gradients(cut: list[np.ndarray], labels: np.ndarray, weights: dict[str, np.ndarray], shape: Shape) -> dict:
    """Mean gradient of the logistic loss over some documents."""
    chunks = np.concatenate(cut)
    counts = np.array([len(c) for c in cut])
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    top, place, best = [], [], []
    for at in range(0, len(chunks), 64):
        part = chunks[at : at + 64]
        value, found = _responses(part, weights, shape)
        where = found.argmax(axis=1)
        reach = where[:, :, None] + np.arange(shape.width)
        top.append(value), place.append(where)
        best.append(part[np.arange(len(part))[:, None, None], reach])
    top, best = np.concatenate(top), np.concatenate(best)  # best: chunk, filter, width -> byte
    hidden = np.maximum(top + weights["offset"], 0)
    scores = hidden @ weights["chunk"]
    mean, worst = np.add.reduceat(scores, first) / counts, np.minimum.reduceat(scores, first)
    a, b, c = weights["join"]
    error = (1 / (1 + np.exp(-(a * mean + b * worst + c))) - labels) / len(cut)
    back = np.repeat(a * error / counts, counts)
    lowest = np.array([f + scores[f : f + n].argmin() for f, n in zip(first, counts)])
    back[lowest] += b * error
    grad_hidden = back[:, None] * weights["chunk"] * (hidden > 0)
    inputs = weights["bytes"][best]  # chunk, filter, width, channel
    flat = inputs.reshape(len(chunks), shape.filters, -1)
    grad_filters = np.einsum("nf,nfi->if", grad_hidden, flat)
    spread = grad_hidden[:, :, None] * weights["filters"].T[None]
    grad_bytes = np.zeros_like(weights["bytes"])
    kinds, values = best.reshape(-1), spread.reshape(-1, shape.channels)
    for k in range(shape.channels):
        grad_bytes[:, k] = np.bincount(kinds, weights=values[:, k], minlength=256)
    return {
        "bytes": grad_bytes,
        "filters": grad_filters,
        "offset": grad_hidden.sum(axis=0),
        "chunk": hidden.T @ back,
        "join": np.array([error @ mean, error @ worst, error.sum()]),
    }
