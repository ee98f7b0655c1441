"""A linear-chain conditional random field in NumPy.

It is trained on a small labelled set by gradient ascent on the likelihood and
decodes many sequences at once by Viterbi's algorithm.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Features = Sequence[Sequence[str]]


def padded(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows of all sequences one after the other, as a block (sequence, position, label)."""
    block = np.zeros((len(lengths), lengths.max(), rows.shape[1]))
    block[np.arange(lengths.max()) < lengths[:, None]] = rows
    return block


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class ChainModel:
    """Weights of features, of moves from label to label, and of the first label."""

    labels: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    first: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        """The label scores of each position on its own. Features not seen in training count nothing."""
        known = [[self.features[f] for f in position if f in self.features] for position in features]
        counts = np.fromiter(map(len, known), np.int64, len(known))
        flat = np.fromiter((i for k in known for i in k), np.int64, counts.sum())
        sums = np.vstack([np.zeros(len(self.labels)), np.cumsum(self.weights[flat], axis=0)])
        ends = np.cumsum(counts)
        return sums[ends] - sums[ends - counts]

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most likely labels of all sequences, whose positions follow one another in ``scores``.

        Sequences are decoded together with others of similar length.
        """
        out, ends = np.empty(len(scores), np.int64), np.cumsum(lengths)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        while len(order):
            longest = max(2 * lengths[order[0]], 16)
            size = max(1, min(np.searchsorted(lengths[order], longest, "right"), 4_000_000 // longest))
            some, order = order[:size], order[size:]
            at = np.concatenate([np.arange(ends[i] - lengths[i], ends[i]) for i in some])
            out[at] = self.viterbi(scores[at], lengths[some])
        return out

    def viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        block = padded(scores, lengths)
        best, back = block[:, 0] + self.first, np.zeros(block.shape, np.int8)
        for t in range(1, block.shape[1]):
            ways = best[:, :, None] + self.moves
            back[:, t] = ways.argmax(axis=1)
            best = np.where((t < lengths)[:, None], ways.max(axis=1) + block[:, t], best)
        path = np.zeros(block.shape[:2], np.int64)
        label, row = best.argmax(axis=1), np.arange(len(lengths))
        for t in range(block.shape[1] - 1, -1, -1):
            path[:, t] = label
            label = np.where(t < lengths, back[row, t, label], label)
        return path[np.arange(block.shape[1]) < lengths[:, None]]


def train(sequences: Sequence[Features], labels: Sequence[Sequence[str]], rounds: int = 150, rate: float = 0.1, shrink: float = 1e-3) -> ChainModel:
    """Fit by maximum likelihood with weights shrunk towards 0, using Adam over the whole set in each round."""
    names = tuple(sorted({x for s in labels for x in s}))
    vocabulary = {f: i for i, f in enumerate(sorted({f for s in sequences for p in s for f in p}))}
    lengths = np.array([len(s) for s in sequences])
    truth = np.array([names.index(x) for s in labels for x in s])
    inputs = np.zeros((len(truth), len(vocabulary)))
    for row, position in enumerate(p for s in sequences for p in s):
        inputs[row, [vocabulary[f] for f in position]] = 1
    n, k, steps = len(sequences), len(names), lengths.max()
    inside = np.arange(steps) < lengths[:, None]
    hot = np.eye(k)[truth]
    chosen = padded(hot, lengths)
    seen_moves = np.einsum("nti,ntj->ij", chosen[:, :-1], chosen[:, 1:])
    model = ChainModel(names, vocabulary, np.zeros((len(vocabulary), k)), np.zeros((k, k)), np.zeros(k))
    values = [model.weights, model.moves, model.first]
    mean, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, rounds + 1):
        block = padded(inputs @ model.weights, lengths)
        ahead, behind = np.zeros((n, steps, k)), np.zeros((n, steps, k))
        ahead[:, 0] = block[:, 0] + model.first
        for t in range(1, steps):
            ahead[:, t] = np.where(inside[:, t, None], log_sum(ahead[:, t - 1, :, None] + model.moves, 1) + block[:, t], ahead[:, t - 1])
        for t in range(steps - 2, -1, -1):
            behind[:, t] = np.where(inside[:, t + 1, None], log_sum(model.moves + (block[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
        total = log_sum(ahead[:, -1], 1)
        share = np.exp(ahead + behind - total[:, None, None]) * inside[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + model.moves + (block[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None])
        expected_moves = (pairs * inside[:, 1:, None, None]).sum(axis=(0, 1))
        slopes = [inputs.T @ (hot - share[inside]) / n, (seen_moves - expected_moves) / n, (chosen[:, 0] - share[:, 0]).sum(axis=0) / n]
        for value, slope, m, s in zip(values, slopes, mean, spread):
            slope = slope - shrink * value
            m += 0.1 * (slope - m)
            s += 0.001 * (slope * slope - s)
            value += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model
