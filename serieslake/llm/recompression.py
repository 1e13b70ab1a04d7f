"""Recompression (Jeż, 2015) of word sequences, used to compute sliding-window anchors.

Each round replaces runs of one symbol, then pairs of a "left" and a "right" symbol, with new
symbols. A symbol's name, and its side in each round, are hashes of its content. All tasks
therefore assign the same names without a shared dictionary, and identical passages produce
identical symbols except near their boundaries.

Each symbol tracks the range of words that determined how it was formed. If this dependency range
lies within a window, the symbol is *interior*: it appears in every occurrence of that window,
regardless of the surrounding context.
"""

from dataclasses import dataclass

import numpy as np

from serieslake.llm.arrays import GOLDEN_GAMMA, mix64

NO_ANCHOR = np.uint64(0)
# Each round shrinks the sequence by a quarter, so this many rounds nearly double symbol length.
_ROUNDS_PER_DOUBLING = 2


@dataclass(frozen=True)
class Level:
    """Symbol ``i`` covers words ``cuts[i]:cuts[i + 1]`` and depends on words ``low[i]:high[i]``."""

    names: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.cuts)

    def depending_on(self, prev_mask: np.ndarray, next_mask: np.ndarray) -> "Level":
        """Extend each flagged symbol's dependency range to cover the previous or next symbol's."""
        sentinels = -1, self.cuts[-1] + 1
        low, high = (
            np.pad(bound, 1, constant_values=sentinels)
            for bound in (self.low, self.high)
        )
        padded_idx = np.arange(1, len(self.names) + 1)
        prev_idx = padded_idx - prev_mask
        next_idx = padded_idx + next_mask
        return Level(
            self.names,
            self.cuts,
            np.minimum(self.low, np.minimum(low[prev_idx], low[next_idx])),
            np.maximum(self.high, np.maximum(high[prev_idx], high[next_idx])),
        )

    def merged(self, merge_mask: np.ndarray) -> "Level":
        """Merge each flagged symbol into its predecessor, collapsing runs or pairs."""
        merge_idx = np.flatnonzero(merge_mask)
        if not len(merge_idx):
            return self
        group_starts = np.flatnonzero(~merge_mask)
        names = self.names[group_starts]
        low = self.low[group_starts]
        high = self.high[group_starts]
        targets = merge_idx - np.arange(1, len(merge_idx) + 1)
        np.minimum.at(low, targets, self.low[merge_idx])
        np.maximum.at(high, targets, self.high[merge_idx])
        group_sizes = np.diff(group_starts, append=len(self.names))[targets].astype(
            np.uint64
        )
        names[targets] = mix64(
            mix64(names[targets] + group_sizes * GOLDEN_GAMMA) ^ self.names[merge_idx]
        )
        return Level(
            names, np.append(self.cuts[group_starts], self.cuts[-1]), low, high
        )


def recompress(word_hashes: np.ndarray, target_length: int) -> Level:
    """Return the final level. Symbols stop merging once they span ``target_length`` words."""
    boundaries = np.arange(len(word_hashes) + 1, dtype=np.int32)
    level = Level(word_hashes, boundaries, boundaries[:-1], boundaries[1:])
    for round_number in range(_ROUNDS_PER_DOUBLING * target_length.bit_length()):
        level = _compress_runs(level, word_hashes, target_length)
        level = _compress_pairs(level, round_number, target_length)
    return level


def compute_window_anchors(
    word_hashes: np.ndarray, window: int, target_length: int
) -> np.ndarray:
    """Compute the anchor of the window starting at each word.

    The anchor is the largest hash among interior symbols spanning at least ``target_length`` words.
    Identical windows get identical anchors. A window with no such symbol gets ``NO_ANCHOR``.
    """
    level = recompress(word_hashes, target_length)
    first_start = np.maximum(level.high - window, 0)
    last_start = level.low
    eligible = (level.lengths >= target_length) & (first_start <= last_start)
    return _max_over_covering_ranges(
        first_start[eligible],
        last_start[eligible] + 1,
        level.names[eligible],
        len(word_hashes),
    )


def _compress_runs(level: Level, word_hashes: np.ndarray, target_length: int) -> Level:
    is_short = level.lengths < target_length
    starts, ends = level.cuts[:-1], level.cuts[1:]
    # One adjacent word is usually enough to show a neighbour differs, whichever symbol contains it.
    last_words = word_hashes[ends - 1]
    first_words = word_hashes[starts]
    may_match_prev = is_short & (last_words == np.roll(last_words, 1))
    may_match_next = is_short & (first_words == np.roll(first_words, -1))
    level = level.depending_on(may_match_prev, may_match_next)
    low = np.minimum(level.low, starts - is_short)
    high = np.maximum(level.high, ends + is_short)
    is_repeat = is_short & (level.names == np.roll(level.names, 1))
    is_repeat[:1] = False
    return Level(level.names, level.cuts, low, high).merged(is_repeat)


def _compress_pairs(level: Level, round_number: int, target_length: int) -> Level:
    is_short = level.lengths < target_length
    side_bit = (level.names >> np.uint64(round_number) & np.uint64(1)).astype(bool)
    is_left = is_short & side_bit
    is_right = is_short & ~side_bit
    is_pair_end = is_right & np.roll(is_left, 1)
    is_pair_end[:1] = False
    return level.depending_on(is_right, is_left).merged(is_pair_end)


def _max_over_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two blocks, and
    each block propagates its value down to its halves.
    """
    max_values = np.full(size, NO_ANCHOR)
    exponents = np.frexp(ends - starts)[1] - 1
    for exponent in range(exponents.max(initial=0), -1, -1):
        block_size = 1 << exponent
        mask = exponents == exponent
        max_values[block_size:] = np.maximum(
            max_values[block_size:], max_values[:-block_size]
        )
        np.maximum.at(max_values, starts[mask], values[mask])
        np.maximum.at(max_values, ends[mask] - block_size, values[mask])
    return max_values
