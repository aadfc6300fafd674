"""Binary vector codes (Gong and Lazebnik, 2011) and multi-index hashing to search them (Norouzi et al., 2012)."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from hexbeat.llm.batches import concat_ranges
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CODE_BITS = 64
ROTATION_ITERATIONS = 30


class BinaryEncoder(NamedTuple):
    """Encode vectors as sign bits after centring and rotation.

    Vectors are first transformed so that maximum inner product search reduces to nearest neighbour search.
    """

    max_norm: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float) -> BinaryEncoder:
        """Fit by iterative quantisation (ITQ): rotate the PCA axes so the sample lies close to hypercube vertices."""
        points = _project_to_sphere(sample, max_norm)
        centred = points - points.mean(axis=0)
        principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
        reduced = centred @ principal_axes
        cross_covariance = np.random.default_rng(0).normal(
            size=(principal_axes.shape[1], CODE_BITS)
        )
        for _ in range(ROTATION_ITERATIONS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = reduced.T @ np.sign(reduced @ rotation)
        return cls(max_norm, points.mean(axis=0), principal_axes @ rotation)

    def item_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(_project_to_sphere(vectors, self.max_norm))

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return self._codes(_project_to_sphere(vectors, np.where(norms > 0, norms, 1)))

    def _codes(self, points: np.ndarray) -> np.ndarray:
        return np.packbits((points - self.centre) @ self.projection > 0).view(np.uint64)


def _project_to_sphere(vectors: np.ndarray, scale: float | np.ndarray) -> np.ndarray:
    """Scale vectors into the unit ball, and append a coordinate that gives them unit norm."""
    scaled = vectors / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


class _SubstringTable:
    """A lookup table of code indices, bucketed by one substring of their bits."""

    def __init__(self, codes: np.ndarray, first_bit: int, width: int) -> None:
        self._first_bit = first_bit
        self._mask = 2**width - 1
        keys = (codes >> first_bit & self._mask).astype(np.int64)
        self._positions = np.argsort(keys, kind="stable")
        self._sizes = np.bincount(keys, minlength=2**width)
        self._starts = np.cumsum(self._sizes) - self._sizes
        popcounts = np.bitwise_count(np.arange(2**width))
        self._flips = np.argsort(popcounts, kind="stable")
        self._n_flips = np.cumsum(np.bincount(popcounts, minlength=CODE_BITS + 1))

    def probe(self, code: int, radius: int) -> np.ndarray:
        keys = self._flips[: self._n_flips[radius]] ^ (
            code >> self._first_bit & self._mask
        )
        return self._positions[concat_ranges(self._starts[keys], self._sizes[keys])]


class MultiIndex:
    """A multi-index hash with one table per substring, sized so that each table has about one bucket per code."""

    def __init__(self, codes: np.ndarray) -> None:
        n_tables = round(CODE_BITS / max(len(codes).bit_length(), 8))
        boundaries = [CODE_BITS * i // n_tables for i in range(n_tables + 1)]
        self._codes = codes
        self._tables = [
            _SubstringTable(codes, start, end - start)
            for start, end in pairwise(boundaries)
        ]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance ``radius`` of ``code``.

        The search is exact by the pigeonhole principle: the per-table radii, each plus one, sum to more than
        ``radius``, so every match is within the radius of at least one table.
        """
        radius, n_tables = min(radius, CODE_BITS), len(self._tables)
        tables = enumerate(self._tables[: radius + 1])
        candidates = np.concatenate(
            [table.probe(int(code), (radius - i) // n_tables) for i, table in tables]
        )
        candidates = np.sort(
            candidates[np.bitwise_count(self._codes[candidates] ^ code) <= radius]
        )
        return candidates[np.diff(candidates, prepend=-1) > 0]
