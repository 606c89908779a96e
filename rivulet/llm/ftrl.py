"""Linear classifiers over sparse features, trained by follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * scores))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class Ftrl:
    """Per-coordinate FTRL-proximal: ``l1`` sets weak weights to zero, ``l2`` shrinks the others.

    With one output the model is a logistic regression, with more a multinomial one. Feature 0 is the bias.
    """

    def __init__(self, features: int, outputs: int, rate: float = 0.5, l1: float = 0.01, l2: float = 0.01):
        self.z = np.zeros((features, outputs))
        self.n = np.zeros((features, outputs))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, ids: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[ids], self.n[ids]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, ids: np.ndarray, values: np.ndarray, target: np.ndarray) -> None:
        """One example: distinct feature ids, their values, and the wanted probabilities."""
        weights = self.weights(ids)
        scores = values @ weights
        error = (sigmoid(scores) if len(scores) == 1 else softmax(scores)) - target
        gradient = values[:, None] * error
        n = self.n[ids]
        squares = n + gradient ** 2
        self.z[ids] += gradient - (np.sqrt(squares) - np.sqrt(n)) / self.rate * weights
        self.n[ids] = squares

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray]], targets: Iterable[np.ndarray], passes: int = 3,
            seed: int = 5) -> None:
        targets, rng = list(targets), np.random.default_rng(seed)
        for _ in range(passes):
            for i in rng.permutation(len(examples)):
                self.learn(*examples[i], targets[i])


def counted(ids: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """A text's feature ids as distinct ids with scaled counts, led by the bias."""
    distinct, counts = np.unique(ids, return_counts=True)
    return np.r_[0, distinct], np.r_[1.0, counts * scale]
