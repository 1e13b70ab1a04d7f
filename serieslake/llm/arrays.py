"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty])
    sums = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs of 31-bit integers and return them in ascending order."""
    packed = np.sort(major.astype(np.int64) << 32 | minor)
    packed = packed[find_run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


class SpanHasher:
    """Position-independent rolling hash of any span of a hash sequence, in constant time."""

    def __init__(self, hashes: np.ndarray, seed: int = 0):
        base = int(mix64(np.array([seed]))[0]) | 1
        size = len(hashes) + 1
        powers = np.cumprod(np.full(size - 1, base, np.uint64))
        self._prefix = np.zeros(size, np.uint64)
        np.cumsum(hashes * powers, out=self._prefix[1:])
        self._unshift = np.cumprod(np.full(size, pow(base, -1, 1 << 64), np.uint64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._prefix[ends] - self._prefix[starts]) * self._unshift[starts]
        )


class HashIndex:
    """Index of entries by hash. An occupancy table rejects most misses with a single lookup."""

    def __init__(self, hashes: np.ndarray):
        self._entries = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._entries]
        bits = len(hashes).bit_length() + 5
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe index and entry index of every match, in probe order."""
        candidates = np.flatnonzero(
            self._occupied[(probes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._sorted, probes[candidates], "left")
        counts = np.searchsorted(self._sorted, probes[candidates], "right") - starts
        return (
            np.repeat(candidates, counts),
            self._entries[concat_ranges(starts, counts)],
        )
