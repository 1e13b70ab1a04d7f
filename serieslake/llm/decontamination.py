"""Detect exact and approximate matches of benchmark items in a corpus.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so by the pigeonhole principle any
match contains at least one piece unchanged. Pieces are looked up by hash, and only the surrounding
text is searched with Myers' bit-parallel edit distance algorithm (1999). No match within the edit
limit is missed.

Edit distance is measured in words. Case, whitespace and ASCII punctuation are ignored.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_count,
    sort_array,
    split,
    xxhash64,
)

from serieslake.llm.arrays import (
    HashIndex,
    SpanHasher,
    lengths_to_segment_ids,
    concat_ranges,
)
from serieslake.llm.batches import Texts, map_slices
from serieslake.llm.corpus import select_texts
from serieslake.llm.words import ALPHANUMERIC, Words

MAX_ERROR_RATE = 0.2
BLOCK_BYTES = 8 << 20

_LEAKS_SCHEMA = "doc_id long, item_id long, distance int, item_words int, end_word long"


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = MAX_ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per row of ``docs`` and benchmark item (``item_id``, ``text``) it contains.

    An item of ``item_words`` words matches if some span of the document is within
    ``floor(error_rate * item_words)`` word insertions, deletions or substitutions. ``distance`` is
    the minimum edit distance, and ``end_word`` is the exclusive end offset, in words, of the first
    best match. Null texts and texts without words match nothing. Items are deduplicated.

    The benchmark is sent to the tasks in blocks of about ``block_bytes``, with one corpus scan
    per block. The corpus is never shuffled.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    valid_text = make_valid_utf8("text").alias("text")
    texts = select_texts(docs).select("doc_id", valid_text)
    items = items.select(col("item_id").cast("long"), valid_text).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    indexes = (
        PieceIndex(items.filter(block_id == n).toArrow(), error_rate)
        for n in range(num_blocks)
    )
    return reduce(
        DataFrame.union,
        (map_slices(texts, index.search, _LEAKS_SCHEMA) for index in indexes),
    )


def flag_contamination(
    docs: DataFrame, items: DataFrame, error_rate: float = MAX_ERROR_RATE
) -> DataFrame:
    """Return ``contaminated``, the sorted matching ``item_ids`` and ``min_distance`` per ``doc_id``.

    Rows with the same id are aggregated, and rows with a null id are dropped. A clean document has
    empty ``item_ids`` and a null distance. If there are no items, all documents are clean. See
    ``find_leaks`` for the matching rules.
    """
    leaks = (
        find_leaks(docs, items, error_rate)
        .groupBy("doc_id")
        .agg(
            collect_set("item_id").alias("item_ids"),
            F.min("distance").alias("min_distance"),
        )
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").select(
        "doc_id",
        col("min_distance").isNotNull().alias("contaminated"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
        "min_distance",
    )


def expand_with_long_lines(items: DataFrame, min_words: int = 8) -> DataFrame:
    """Add a row, with the same ``item_id``, for each item line of at least ``min_words`` words.

    This allows partial matches, such as a question without its answer or the lines that remain
    after line deduplication.
    """
    lines = items.select("item_id", explode(split("text", "\n")).alias("text"))
    long_lines = lines.filter(
        regexp_count("text", lit(r"[\p{L}\p{M}\p{N}]+")) >= min_words
    )
    return items.select("item_id", "text").union(long_lines)


class PieceIndex:
    """Index of the pieces of a block of benchmark items, by length and hash."""

    def __init__(self, items: pa.Table, error_rate: float):
        words = _words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._symbols = words.hashes()
        self._bounds = words.bounds
        self._sizes = words.counts
        self._budgets = np.floor(np.round(error_rate * self._sizes, 9)).astype(np.int64)
        piece_counts = np.minimum(self._budgets + 1, self._sizes)
        item_idx = lengths_to_segment_ids(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        offsets = piece_idx * self._sizes[item_idx] // piece_counts[item_idx]
        lengths = (piece_idx + 1) * self._sizes[item_idx] // piece_counts[
            item_idx
        ] - offsets
        starts = self._bounds[item_idx] + offsets
        self._pieces = HashIndex(SpanHasher(self._symbols)(starts, starts + lengths))
        self._item = item_idx
        self._offset = offsets
        self._lengths = np.unique(lengths)

    def search(self, batch: pa.RecordBatch) -> list:
        """Search a batch of documents and return the output columns of ``find_leaks``."""
        words = _words(batch["text"])
        word_hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for item, row, start, end in self._regions(words, word_hashes):
            pattern = self._symbols[self._bounds[item] : self._bounds[item + 1]]
            distance, match_end = myers_search(
                pattern.tolist(), word_hashes[start:end].tolist()
            )
            if distance <= self._budgets[item]:
                match = distance, start + match_end - int(words.bounds[row])
                best_matches[row, item] = min(
                    match, best_matches.get((row, item), match)
                )
        return [
            [batch["doc_id"][row].as_py() for row, _ in best_matches],
            [self._ids[item] for _, item in best_matches],
            [distance for distance, _ in best_matches.values()],
            [int(self._sizes[item]) for _, item in best_matches],
            [match_end for _, match_end in best_matches.values()],
        ]

    def _regions(self, words: Words, word_hashes: np.ndarray) -> list[list[int]]:
        """Return candidate regions as ``[item, row, start, end]``, merging overlapping ones."""
        regions: list[list[int]] = []
        for item, row, start, end in sorted(set(self._hits(words, word_hashes))):
            if regions and regions[-1][:2] == [item, row] and start <= regions[-1][3]:
                regions[-1][3] = max(regions[-1][3], end)
            else:
                regions.append([item, row, start, end])
        return regions

    def _hits(
        self, words: Words, word_hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """For each matched piece, yield the widest span that a match of its item could cover."""
        hasher = SpanHasher(word_hashes)
        for length in self._lengths:
            starts = np.arange(max(len(word_hashes) - length + 1, 0))
            positions, pieces = self._pieces.find(hasher(starts, starts + length))
            items = self._item[pieces]
            rows = words.text_of(positions)
            item_starts = positions - self._offset[pieces]
            max_edits = self._budgets[items]
            span_starts = np.maximum(item_starts - max_edits, words.bounds[rows])
            span_ends = np.minimum(
                item_starts + self._sizes[items] + max_edits, words.bounds[rows + 1]
            )
            yield from zip(
                items.tolist(), rows.tolist(), span_starts.tolist(), span_ends.tolist()
            )


def myers_search(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match of ``pattern`` in ``text``.

    ``pattern`` must be non-empty. The current column of the distance matrix is stored as two bit
    vectors, holding its positive and negative vertical deltas.
    """
    pattern_masks: dict = {}
    for position, symbol in enumerate(pattern):
        pattern_masks[symbol] = pattern_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = pattern_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best_match[0]:
            best_match = distance, end
    return best_match


def _words(column: pa.Array) -> Words:
    return Words.of(Texts.of(pc.utf8_lower(column)), ALPHANUMERIC)
