"""A small convolutional network over the bytes of a text, in numpy.

Filters of eight bytes pass over the whole text in steps of four. Their
responses are averaged over chunks of 256 bytes that overlap by half; a second
layer rates each chunk, the strongest rating of each kind over all chunks
stands for the text, and a logistic unit combines them into one probability. A
text of any length is thus judged by its most telling places.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEP, HALF = 4, 128
FILTERS, RATINGS = 16, 16
_BLOCKS = HALF // STEP


def _byte_features() -> np.ndarray:
    """What a filter sees of a byte: its class, and a few fixed random traits that tell letters apart."""
    classes = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\v\f", b".,;:!?'\"()-"]
    table = np.zeros((256, 12), np.float32)
    for k, members in enumerate(classes):
        table[list(members), k] = 1
    table[128:, 0] = 1
    table[33:128, 5] = table[33:128, :5].sum(axis=1) == 0
    table[1:, 6:] = np.random.default_rng(5).normal(0, 0.5, (255, 6))
    return table


FEATURES = _byte_features()


class Weights(NamedTuple):
    filters: np.ndarray
    filter_bias: np.ndarray
    ratings: np.ndarray
    rating_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def initial_weights(seed: int = 1) -> Weights:
    rng, width = np.random.default_rng(seed), 2 * STEP * FEATURES.shape[1]
    return Weights(
        rng.normal(0, (2 / width) ** 0.5, (width, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, (2 / FILTERS) ** 0.5, (FILTERS, RATINGS)).astype(np.float32),
        np.zeros(RATINGS, np.float32),
        rng.normal(0, 0.3, RATINGS).astype(np.float32),
        np.zeros(1, np.float32),
    )


def layout(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as rows of half a chunk, padded with zeros, and the first row of each; two rows at least."""
    sizes = np.diff(offsets)
    rows = np.maximum(2, -(-sizes // HALF))
    first = np.append(0, np.cumsum(rows))
    out = np.zeros(first[-1] * HALF, np.uint8)
    for k, size in enumerate(sizes):
        at = first[k] * HALF
        out[at : at + size] = data[offsets[k] : offsets[k + 1]]
    return out.reshape(-1, HALF), first


def _responses(weights: Weights, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter responses in each half chunk, what the filters saw, and which places hold text."""
    seen = FEATURES[halves].reshape(len(halves), _BLOCKS, -1)
    width = seen.shape[2]
    both = seen.reshape(-1, width) @ np.hstack([weights.filters[:width], weights.filters[width:]])
    both = both.reshape(len(halves), _BLOCKS, 2 * FILTERS)
    out = both[:, :-1, :FILTERS] + both[:, 1:, FILTERS:]
    out += weights.filter_bias
    np.maximum(out, 0, out=out)
    text = (halves[:, : -STEP : STEP] != 0).astype(np.float32)
    out *= text[:, :, None]
    return out, seen, text


def _chunks(sums: np.ndarray, counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean responses of each chunk, the half it begins with, and the first chunk of each text."""
    begin = np.delete(np.arange(first[-1]), first[1:] - 1)
    size = np.maximum(counts[begin] + counts[begin + 1], 1)
    return (sums[begin] + sums[begin + 1]) / size[:, None], begin, first[:-1] - np.arange(len(first) - 1)


def score(weights: Weights, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text."""
    halves, first = layout(data, offsets)
    out, _, text = _responses(weights, halves)
    means, _, starts = _chunks(out.sum(axis=1), text.sum(axis=1), first)
    ratings = np.maximum(means @ weights.ratings + weights.rating_bias, 0)
    strongest = np.maximum.reduceat(ratings, starts, axis=0)
    return 1 / (1 + np.exp(-(strongest @ weights.output + weights.output_bias[0]).astype(np.float64)))


def gradients(weights: Weights, halves: np.ndarray, first: np.ndarray, labels: np.ndarray) -> Weights:
    """Of the mean logistic loss; only the chunks that won a maximum take part."""
    out, _, text = _responses(weights, halves)
    counts = text.sum(axis=1)
    means, begin, starts = _chunks(out.sum(axis=1), counts, first)
    ratings = np.maximum(means @ weights.ratings + weights.rating_bias, 0)
    ends = np.append(starts[1:], len(ratings))
    won = np.array([a + ratings[a:b].argmax(axis=0) for a, b in zip(starts, ends, strict=True)])
    strongest = np.take_along_axis(ratings, won, axis=0)
    error = 1 / (1 + np.exp(-(strongest @ weights.output + weights.output_bias[0]))) - labels
    error = (error / len(labels)).astype(np.float32)
    to_rating = error[:, None] * weights.output * (strongest > 0)
    chosen, place = np.unique(won, return_inverse=True)
    place = place.reshape(won.shape)
    back = np.zeros((len(chosen), RATINGS), np.float32)
    np.add.at(back, (place, np.arange(RATINGS)[None, :]), to_rating)
    to_mean = back @ weights.ratings.T / np.maximum(counts[begin[chosen]] + counts[begin[chosen] + 1], 1)[:, None]
    used = np.concatenate([begin[chosen], begin[chosen] + 1])
    out, seen, _ = _responses(weights, halves[used])
    to_filter = np.concatenate([to_mean, to_mean])[:, None, :] * (out > 0)
    flat = to_filter.reshape(-1, FILTERS)
    width = seen.shape[2]
    return Weights(
        np.vstack([seen[:, :-1].reshape(-1, width).T @ flat, seen[:, 1:].reshape(-1, width).T @ flat]),
        flat.sum(axis=0),
        means[chosen].T @ back,
        back.sum(axis=0),
        strongest.T @ error,
        error.sum(keepdims=True),
    )


def train(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 32) -> Weights:
    """Weights fitted with Adam in a fixed order, the same for the same texts."""
    weights, rng = initial_weights(), np.random.default_rng(2)
    halves, first = layout(data, offsets)
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        rate = 0.01 * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            rows = np.concatenate([np.arange(first[k], first[k + 1]) for k in own])
            starts = np.append(0, np.cumsum(first[own + 1] - first[own]))
            step += 1
            slope = gradients(weights, halves[rows], starts, labels[own])
            updated = []
            for k, (w, g) in enumerate(zip(weights, slope, strict=True)):
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                updated.append((w - rate * move).astype(np.float32))
            weights = Weights(*updated)
    return weights
