"""Similarity sketches and exact Jaccard comparison of shingle sets, implemented in NumPy."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from serieslake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from serieslake.llm.batches import to_list_array, map_slices
from serieslake.llm.linking import PARITY_WORDS, JaccardVerifier

EMPTY_BIN = np.uint64(2**64 - 1)
_VALUE_BITS = np.uint64(48)


class Sets(NamedTuple):
    """Collections of hashes stored as one flat array with offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def distinct(self) -> "Sets":
        """Return a copy with each collection sorted in ascending order and deduplicated."""
        hashes = self.hashes.copy()
        for start, end in pairwise(self.bounds.tolist()):
            hashes[start:end].sort()
        run_starts = find_run_starts(hashes, lengths_to_segment_ids(self.sizes))
        return Sets(hashes[run_starts], np.searchsorted(run_starts, self.bounds))


# Maps a text column to the shingles of each text.
Shingler = Callable[[pa.Array], Sets]


def hash_shingles(symbols: np.ndarray, bounds: np.ndarray, width: int) -> Sets:
    """Return the 64-bit hash of every shingle of ``width`` hashed symbols.

    A non-empty sequence shorter than ``width`` produces a single shingle.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padded = np.concatenate([symbols, np.zeros(width, np.uint64)])
    hashes = np.zeros(len(symbols), np.uint64)
    short_hashes = np.zeros(len(lengths), np.uint64)
    for prefix_len in range(1, width + 1):
        hashes *= GOLDEN_GAMMA
        hashes += padded[prefix_len - 1 :][: len(hashes)]
        short_hashes[lengths == prefix_len] = hashes[bounds[:-1][lengths == prefix_len]]
    hashes[bounds[:-1][counts == 1]] = short_hashes[counts == 1]
    return Sets(hashes[concat_ranges(bounds[:-1], counts)], lengths_to_offsets(counts))


def compute_similarity_sketches(sets: Sets, bins: int) -> np.ndarray:
    """Return one sketch row of ``bins`` values per set (Dahlgaard, Knudsen and Thorup, 2017).

    Each round hashes every element to a bin and a value. A bin keeps its minimum value, and earlier
    rounds take precedence, so a sketch is complete as soon as all its bins are filled, after about
    ``size + bins * log(bins)`` hashes. From round ``bins`` on, round ``bins + i`` assigns all
    elements to bin ``i``, so every bin of a non-empty set is filled. Two sketches match in each bin
    with probability equal to their Jaccard similarity, and the match count obeys Chernoff bounds.
    """
    sizes = sets.sizes
    sketches = np.full((len(sizes), bins), EMPTY_BIN)
    pending, rounds_done = np.flatnonzero(sizes), 0
    while len(pending):
        # Extra rounds do not affect the result, so run them in batches that double in size.
        rounds = np.arange(
            rounds_done, min(2 * rounds_done + 1, 2 * bins), dtype=np.uint64
        )[:, None]
        elements = sets.hashes[concat_ranges(sets.bounds[pending], sizes[pending])]
        hashes = mix64(elements ^ mix64(rounds))
        hashed_bins = (hashes & np.uint64(2**32 - 1)) * np.uint64(bins) >> np.uint64(32)
        target_bins = np.where(rounds < bins, hashed_bins, rounds % bins).view(np.int64)
        flat_indices = np.repeat(pending * bins, sizes[pending]) + target_bins
        values = rounds << _VALUE_BITS | hashes >> np.uint64(64) - _VALUE_BITS
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        pending = pending[(sketches[pending] == EMPTY_BIN).any(axis=1)]
        rounds_done += len(rounds)
    return sketches


def compute_lsh_buckets(sets: Sets, bands: int, band_size: int) -> pa.ListArray:
    """Return each set's LSH bucket hashes, one per band of ``band_size`` sketch bins."""
    bins = bands * band_size
    bin_hashes = mix64(compute_similarity_sketches(sets, bins) ^ mix64(np.arange(bins)))
    buckets = bin_hashes.reshape(-1, band_size).sum(axis=1).view(np.int64)
    return to_list_array(buckets, np.arange(len(sets.bounds)) * bands)


def exact_jaccard(threshold: float, shingler: Shingler) -> JaccardVerifier:
    """Return a verifier that compares texts by their full shingle sets."""
    return JaccardVerifier(
        threshold,
        partial(_compute_overlaps, shingler),
        partial(_compute_parity_sketches, shingler),
    )


def _compute_overlaps(shingler: Shingler, pairs: DataFrame) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> list:
        sets_a, sets_b = (
            shingler(batch[name]).distinct() for name in ("text_a", "text_b")
        )
        row_sets = (
            np.split(sets.hashes, sets.bounds[1:-1]) for sets in (sets_a, sets_b)
        )
        overlaps = np.array(
            [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*row_sets)]
        )
        return [
            batch["a"],
            batch["b"],
            overlaps,
            sets_a.sizes + sets_b.sizes - overlaps,
        ]

    return map_slices(
        pairs, process_batch, "a long, b long, intersection long, union long"
    )


def _compute_parity_sketches(shingler: Shingler, texts: DataFrame) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> list:
        sets = shingler(batch["text"]).distinct()
        word, bit = np.divmod(
            (mix64(sets.hashes) % (64 * PARITY_WORDS)).view(np.int64), 64
        )
        parities = np.zeros((PARITY_WORDS, len(batch)), np.int64)
        np.bitwise_xor.at(
            parities.ravel(),
            word * len(batch) + lengths_to_segment_ids(sets.sizes),
            1 << bit,
        )
        return [batch["id"], sets.sizes, *parities]

    columns = ["id", "size", *(f"parity_{word}" for word in range(PARITY_WORDS))]
    return map_slices(
        texts, process_batch, ", ".join(f"{name} long" for name in columns)
    )
