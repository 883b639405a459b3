"""NumPy utilities used inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_COUNT_BUFFER_SIZE = 3_000_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``data``, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group i into ``counts[i]`` elements and return each element's group ID and offset within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def group_equal_values(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal integers below ``upper_bound`` without sorting.

    Return one representative index per distinct value, the indices of the remaining duplicates, and the
    position of each duplicate's representative in the first array.
    """
    indices = np.arange(len(values), dtype=np.int32)
    lookup = np.empty(upper_bound, np.int32)
    lookup[values] = indices
    is_representative = lookup.take(values) == indices
    representatives = np.flatnonzero(is_representative)
    duplicates = np.flatnonzero(~is_representative)
    lookup[values[representatives]] = indices[: len(representatives)]
    return representatives, duplicates, lookup.take(values[duplicates])


def iter_group_pairs(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of row indices within each group, in chunks no larger than the total row count."""
    group_ends = np.repeat(bounds[1:], np.diff(bounds))
    left, offset = np.arange(len(group_ends)), 1
    while len(left := left[left + offset < group_ends[left]]):
        yield left, left + offset
        offset += 1


def iter_partial_counts(
    chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial counts of 64-bit values for Spark to aggregate, buffering a few million values at a time."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.int64))
        n_buffered += len(chunk)
        if n_buffered >= _COUNT_BUFFER_SIZE:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


class HashIndex:
    """Lookup index over a fixed array of hashes. A bitmap prefilter rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        self._shift = 64 - (32 * len(hashes) + 1).bit_length()
        self._occupied = np.zeros(2 ** (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matches in ``hashes`` and the first position of each in the indexed array."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.searchsorted(self._sorted[:-1], hashes[candidates])
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]
