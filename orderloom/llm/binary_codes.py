"""Binary codes from iterative quantisation (ITQ, Gong and Lazebnik), with multi-index hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from orderloom.llm.vectors import normalize_rows

CODE_BITS = 256
BITS_PER_ROTATION = 64
ROTATION_ROUNDS = 30
ROWS_PER_BUCKET = 64
MAX_TABLES = 1024
CALIBRATION_PAIRS = 10_000


@dataclass(frozen=True)
class Quantiser:
    """ITQ encoder that takes the signs of centred unit vectors along rotated principal axes."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> Quantiser:
        """Fit the mean and projection axes on a sample.

        Each rotation yields one bit per dimension, so several are trained from random starts.
        """
        unit_vectors = normalize_rows(sample)
        mean = unit_vectors.mean(axis=0)
        centred = unit_vectors - mean
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -BITS_PER_ROTATION:
        ]
        n_rotations = math.ceil(CODE_BITS / principal_axes.shape[1])
        rotations = [
            learn_rotation(centred @ principal_axes, rng) for _ in range(n_rotations)
        ]
        return cls(mean, (principal_axes @ np.hstack(rotations))[:, :CODE_BITS])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a binary code packed into a row of 64-bit words."""
        return _words((normalize_rows(vectors) - self.mean) @ self.axes > 0)


@dataclass(frozen=True)
class HammingTables:
    """Multi-index hash tables, each keyed by a code substring selected with a bit mask.

    Two codes form a candidate pair if they share a bucket in any table and their Hamming distance
    is at most ``radius``.
    """

    masks: np.ndarray
    radius: int

    @classmethod
    def plan(
        cls,
        xor_codes: np.ndarray,
        n_rows: int,
        target_recall: float,
        rng: np.random.Generator,
    ) -> HammingTables:
        """Add tables until ``target_recall`` is reached on calibration pairs given as XORed codes.

        Substring width grows logarithmically with the row count to keep bucket sizes stable.
        """
        distances = np.bitwise_count(xor_codes).sum(axis=1)
        radius = int(
            np.quantile(distances, 1 - (1 - target_recall) / 4, method="higher")
        )
        width = max(1, round(math.log2(n_rows / ROWS_PER_BUCKET)))
        masks = []
        is_candidate = np.zeros(len(xor_codes), bool)
        for mask in islice(_substring_masks(width, rng), MAX_TABLES):
            masks.append(mask)
            is_candidate |= ~(xor_codes & mask).any(axis=1) & (distances <= radius)
            if is_candidate.mean() >= target_recall:
                return cls(np.array(masks), radius)
        raise ValueError(
            f"{MAX_TABLES} tables reach a recall of only {is_candidate.mean():.3f}"
        )

    def candidates(
        self, table_index: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a bucket's index pairs within ``radius``, excluding those from earlier tables."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for left_words, right_words in zip(left.T, right.T):
            distances += np.bitwise_count(left_words[:, None] ^ right_words)
        pairs = np.array(np.nonzero(distances <= self.radius))
        for mask in self.masks[:table_index]:
            if not pairs.size:
                break
            keys_differ = np.zeros(pairs.shape[1], bool)
            for word in np.flatnonzero(mask):
                keys_differ |= (left[pairs[0], word] ^ right[pairs[1], word]) & mask[
                    word
                ] != 0
            pairs = pairs[:, keys_differ]
        return pairs


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(ROTATION_ROUNDS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def make_borderline_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate worst-case calibration pairs at the similarity threshold.

    Each sampled vector is paired with a copy rotated towards another sampled vector until the
    pair's cosine similarity equals ``cosine``.
    """
    anchors, targets = normalize_rows(sample)[
        rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))
    ]
    if anchors.shape[1] == 1:
        return anchors, anchors
    targets = targets + 1e-6 * rng.normal(size=targets.shape)
    orthogonal = normalize_rows(
        targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _substring_masks(width: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Yield masks for disjoint code substrings, reshuffling the bits each time they run out."""
    while True:
        substring_ids = rng.permutation(CODE_BITS) // width
        yield from _words(substring_ids == np.arange(CODE_BITS // width)[:, None])


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
