"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np

from serieslake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    sum_segments,
)
from serieslake.llm.batches import Texts, build_byte_class

# Word byte classes: anything but ASCII whitespace, or ASCII alphanumerics plus non-ASCII bytes.
NON_SPACE = build_byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
ALPHANUMERIC = build_byte_class([*(ascii_letters + digits).encode(), *range(128, 256)])

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of tokenized texts.

    Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, byte_class: bytes) -> "Words":
        """Tokenize each text into maximal runs of bytes in ``byte_class``."""
        is_word_byte = texts.flags(byte_class)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(texts.data, starts, ends, np.searchsorted(starts, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends - self.starts)


def hash_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over each full byte range of ``data``, reading 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    multiblock_ids = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[multiblock_ids] - 1) // 8
    range_ids = np.repeat(multiblock_ids, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tails = (
        blocks[starts[range_ids] + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    hashes[multiblock_ids] += sum_segments(
        mix64(mix64(tails) + offsets.astype(np.uint64)), lengths_to_offsets(tail_counts)
    )
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)
