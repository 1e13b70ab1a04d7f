"""Character n-gram models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

Each n-gram is packed into 64 bits, 16 per character, with the predicted character in the low bits.
"""

from typing import NamedTuple

import numpy as np

from serieslake.llm.arrays import mix64

ORDER = 4
CHAR_BITS = 16


class HashedValues(NamedTuple):
    """A lookup table sorted by key hash. The hash is bijective, so keys never collide."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashedValues":
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class KneserNey:
    """An in-memory model: ``P(c | h) = discounted_prob(h c) + backoff(h) * P(c | h[1:])``."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """Fit the model from one or more distinct highest-order n-grams and their counts.

        Counts are scaled so that the minimum is 1. A corpus in which every text is duplicated then
        still reserves probability mass for unseen n-grams, as a smaller corpus would.
        """
        counts = counts // counts.min()
        self._levels: list[tuple[HashedValues, HashedValues]] = []
        for order in range(ORDER, 0, -1):
            discount = _estimate_discount(counts)
            contexts, context_ids = np.unique(ngrams >> CHAR_BITS, return_inverse=True)
            totals = np.bincount(context_ids, counts)
            discounted_probs = HashedValues.of(
                ngrams, (counts - discount) / totals[context_ids]
            )
            backoffs = HashedValues.of(
                contexts, discount * np.bincount(context_ids) / totals
            )
            self._levels.insert(0, (discounted_probs, backoffs))
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams, counts = np.unique(
                _ngram_suffix(ngrams, order - 1), return_counts=True
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 0.5**CHAR_BITS)
        for order, (discounted_probs, backoffs) in enumerate(self._levels, 1):
            suffixes = _ngram_suffix(ngrams, order)
            backoff = backoffs.get(mix64(suffixes >> CHAR_BITS), 1)
            probs = discounted_probs.get(mix64(suffixes), 0) + backoff * probs
        return -np.log2(probs)


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64((1 << length * CHAR_BITS) - 1)


def _estimate_discount(counts: np.ndarray) -> float:
    """Estimate Ney's discount from n-grams seen once and twice, smoothed to lie in (0, 1)."""
    n1 = np.count_nonzero(counts == 1) + 1
    n2 = np.count_nonzero(counts == 2) + 0.5
    return n1 / (n1 + 2 * n2)
