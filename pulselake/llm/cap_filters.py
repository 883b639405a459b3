"""Spherical locality-sensitive filters built from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching" (2016). A filter is a
spherical cap: the unit vectors whose inner product with its direction is at least a threshold, the cap height.
A code's directions are all concatenations of one short random codeword per coordinate block, so a few thousand
codewords define billions of caps, and the caps containing a vector can be listed without an exhaustive search.
"""

import math

import numpy as np

_SKETCH_BITS = 128
_MIN_DIMENSIONS = 48
_MAX_CODEWORDS = 2048
_CAPS_PER_CODE = 2
_TRIAL_PAIRS = 1000


class ProductCode:
    """A code of ``n_words ** n_blocks`` unit directions. A random rotation spreads each input across all blocks."""

    def __init__(
        self, dim: int, n_blocks: int, n_words: int, rng: np.random.Generator
    ) -> None:
        self._signs = rng.choice([-1.0, 1.0], (3, dim))
        self._coordinates = np.array_split(np.arange(dim), n_blocks)
        self.words = [
            _l2_normalize(rng.normal(size=(n_words, len(block)))) / n_blocks**0.5
            for block in self._coordinates
        ]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Apply rounds of random sign flips and the Hartley transform, which is orthogonal in any dimension."""
        for signs in self._signs:
            spectrum = np.fft.fft(vectors * signs, norm="ortho")
            vectors = spectrum.real - spectrum.imag
        return vectors

    def decode(
        self, unit_vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row index, direction ID) pairs whose inner product is at least ``height``.

        Directions are built block by block, pruning those that can't reach ``height`` even with the best
        remaining codewords.
        """
        rotated = self.rotate(unit_vectors)
        scores = [
            rotated[:, block] @ words.T
            for block, words in zip(self._coordinates, self.words, strict=True)
        ]
        margins = sum(block_scores.max(axis=1) for block_scores in scores) - height
        rows = np.arange(len(unit_vectors))
        direction_ids = np.zeros(len(unit_vectors), np.int64)
        for block_scores in scores:
            losses = (block_scores.max(axis=1, keepdims=True) - block_scores)[rows]
            candidates, word_ids = np.nonzero(losses <= margins[:, None])
            rows = rows[candidates]
            direction_ids = direction_ids[candidates] * block_scores.shape[1] + word_ids
            margins = margins[candidates] - losses[candidates, word_ids]
        return rows, direction_ids


class CapFilters:
    """Product codes calibrated so that vectors with similarity ``cosine`` share a cap, up to ``miss_rate``.

    Each cap covers a fraction ``share`` of the sphere. Codes are added until the false negative rate on random
    pairs at exactly that similarity is at most ``miss_rate``; it is much lower for closer pairs. The random
    rotations make this rate independent of the data.
    """

    def __init__(
        self, dim: int, share: float, cosine: float, miss_rate: float, seed: int
    ) -> None:
        rng = np.random.default_rng([seed, dim])
        self._width = max(dim, _MIN_DIMENSIONS)
        self.height = _cap_height(self._width, share)
        self._planes = rng.normal(size=(dim, _SKETCH_BITS))
        n_blocks = max(2, math.ceil(math.log(_CAPS_PER_CODE / share, _MAX_CODEWORDS)))
        n_words = math.ceil((_CAPS_PER_CODE / share) ** (1 / n_blocks))
        self._directions = n_words**n_blocks
        self.codes = []
        estimated_miss_rate = 1.0
        pairs = _sample_pairs_at_cosine(cosine, self._width, rng)
        while estimated_miss_rate > miss_rate:
            self.codes.append(code := ProductCode(self._width, n_blocks, n_words, rng))
            decoded = (code.decode(vectors, self.height) for vectors in pairs)
            keys = [rows * self._directions + cap_ids for rows, cap_ids in decoded]
            estimated_miss_rate *= 1 - len(
                np.unique(np.intersect1d(*keys) // self._directions)
            ) / (_TRIAL_PAIRS + 1)

    def caps(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row index, cap ID) pairs for all caps containing each vector, sorted by row."""
        padded = np.pad(
            unit_vectors, ((0, 0), (0, self._width - unit_vectors.shape[1]))
        )
        rows, cap_ids = zip(
            *(code.decode(padded, self.height) for code in self.codes), strict=True
        )
        rows = np.concatenate(rows)
        cap_ids = np.concatenate(
            [
                local_ids + code_id * self._directions
                for code_id, local_ids in enumerate(cap_ids)
            ]
        )
        order = np.argsort(rows, kind="stable")
        return rows[order], cap_ids[order]

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute a 128-bit random hyperplane (SimHash) sketch per vector, packed into two longs."""
        return np.packbits(unit_vectors @ self._planes > 0, axis=1).view(np.int64)


def max_sketch_distance(cosine: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that pairs at ``cosine`` exceed with probability at most ``miss_rate``."""
    flip_prob = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for bits in range(_SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(_SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (_SKETCH_BITS - bits)
        )
        if tail_prob > miss_rate:
            return bits
    return 0


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cap_height(dim: int, share: float) -> float:
    heights = np.linspace(1, -1, 20_001)
    areas = np.cumsum((1 - heights**2) ** ((dim - 3) / 2))
    return float(heights[np.searchsorted(areas, share * areas[-1])])


def _sample_pairs_at_cosine(
    cosine: float, dim: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    anchors, noise = (
        _l2_normalize(rng.normal(size=(_TRIAL_PAIRS, dim))) for _ in range(2)
    )
    orthogonal = _l2_normalize(
        noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
