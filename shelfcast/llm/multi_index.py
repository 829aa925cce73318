"""Learned binary codes and exact nearest neighbour search in Hamming space.

Gong and Lazebnik, "Iterative Quantization" (2011); Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges

SUBSTRING_BITS = 16
_ROTATION_STEPS = 30


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser that encodes a vector as the signs of its centred, rotated coordinates."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int) -> Quantiser:
        """Fit by iterative quantisation (ITQ), alternately optimising the codes and rotation."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(len(centre), bits))
        )
        for _ in range(_ROTATION_STEPS):
            rotation = _nearest_rotation(centred.T @ np.sign(centred @ rotation))
        return cls(centre, rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a binary code packed into a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(
            np.uint64
        )


def hamming_distances(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from `query_code` to each row of `codes`."""
    differences = (column ^ word for column, word in zip(codes.T, query_code))
    return sum(np.bitwise_count(bits).astype(np.int32) for bits in differences)


class MultiIndex:
    """Index with one hash table per code substring, mapping substring values to row indices.

    With m substrings, a code within r = m * s + t bits of the query differs by at most s bits in
    one of the first t + 1 substrings, or by less than s in another. Each radius increment therefore
    probes one more Hamming shell in one table, and no code within the radius can be missed.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        substrings = codes.view(np.uint16).T
        self._rows = np.argsort(substrings, axis=1, kind="stable")
        self._sizes = [
            np.bincount(values, minlength=1 << SUBSTRING_BITS) for values in substrings
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]
        popcounts = np.bitwise_count(np.arange(1 << SUBSTRING_BITS))
        self._shells = [
            np.flatnonzero(popcounts == bits) for bits in range(SUBSTRING_BITS + 1)
        ]

    def nearest(self, query_code: np.ndarray, min_rows: int) -> np.ndarray:
        """Return all row indices within the smallest Hamming radius containing `min_rows` rows."""
        substrings = query_code.view(np.uint16)
        bits = len(substrings) * SUBSTRING_BITS
        distances = np.full(len(self._codes), bits + 1)
        distance_counts = np.zeros(bits + 1, np.int64)
        for radius in range(bits + 1):
            shell, table = divmod(radius, len(substrings))
            probes = self._shells[shell] ^ substrings[table]
            positions = concat_ranges(
                self._starts[table][probes], self._sizes[table][probes]
            )
            rows = self._rows[table, positions]
            rows = rows[distances[rows] > bits]
            distances[rows] = hamming_distances(
                self._codes.take(rows, axis=0), query_code
            )
            distance_counts += np.bincount(distances[rows], minlength=bits + 1)
            if distance_counts[: radius + 1].sum() >= min(min_rows, len(self._codes)):
                break
        return np.flatnonzero(distances <= radius)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    """Solve the orthogonal Procrustes problem. The result need not be square."""
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
