"""Character Markov models that tell random strings from ordinary identifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Printable ASCII by value; every other character shares the last class.
CLASSES = 97


def _codes(token: str) -> np.ndarray:
    codes = np.frombuffer(token.encode("utf-32-le"), dtype="<u4").astype(np.int64) - 32
    return np.where((codes >= 0) & (codes < CLASSES - 1), codes, CLASSES - 1)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of two first-order character models, per transition."""

    ratio: np.ndarray

    def score(self, token: str) -> float:
        """Mean log-likelihood ratio; above 0 the token looks random. One character or
        none has no transition and scores 0."""
        codes = _codes(token)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def train(random: list[str], ordinary: list[str], weight: float = 20.0) -> RandomnessModel:
    """Fit both models from labelled samples.

    Each row of transitions is smoothed towards that class's overall character shares with
    ``weight`` pseudo-counts, so transitions never seen in training stay moderate and a
    class without samples gives uniform shares.
    """

    def log_model(sample: list[str]) -> np.ndarray:
        counts = np.zeros((CLASSES, CLASSES))
        for token in sample:
            codes = _codes(token)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        shares = (counts.sum(axis=0) + 1) / (counts.sum() + CLASSES)
        return np.log((counts + weight * shares) / (counts.sum(axis=1, keepdims=True) + weight))

    return RandomnessModel(log_model(random) - log_model(ordinary))
