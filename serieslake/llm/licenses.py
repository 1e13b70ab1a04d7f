"""Licence detection with a positional index of rare words.

The first pass computes the document frequency of each word in the licence templates. Each
template's words with the highest inverse document frequency (IDF) are indexed with their
positions. The second pass looks up those words. Postings that imply a similar template start
offset form a candidate, which is scored on all its words and must contain the key phrases.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from serieslake.llm.arrays import (
    HashIndex,
    distinct_pairs,
    lengths_to_segment_ids,
    find_run_starts,
    sum_segments,
)
from serieslake.llm.batches import Texts, map_slices
from serieslake.llm.corpus import select_texts
from serieslake.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from serieslake.llm.words import ALPHANUMERIC, Words

_SCAN_SCHEMA = (
    "doc_id long, n_words long, mentions array<struct<word: long, label: string>>, "
    "notices array<struct<first_word: long, last_word: long, label: string, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    min_score: float = 0.6,
    max_shift: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions`` and ``notices`` for each row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, and are
    indexed from 0. A mention is an occurrence of one of ``names``. A notice is a template match
    scoring at least ``min_score``, where the score is the IDF-weighted fraction of the template's
    words matched in order. Each insertion or deletion may shift the rest of the match by up to
    ``max_shift`` words. Mentions and notices are sorted by position.

    Null and empty texts have no words or matches. Every row gets a result and counts towards the
    IDF, regardless of its id. Only word counts are shuffled, bounded by the template vocabulary.
    """
    texts = select_texts(docs)
    template_words = _words(
        pa.array([template.text for template in templates], pa.string())
    )
    idf = _inverse_document_frequencies(texts, template_words.hashes())
    index = RareWordIndex(templates, template_words, idf, min_score, max_shift)
    phrases = [(_hash_phrase(name), label) for name, label in names.items()]

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = _words(batch["text"])
        word_hashes = words.hashes()
        mentions, notices = ([[] for _ in range(len(batch))] for _ in range(2))
        for phrase, label in phrases:
            positions = _find_phrase_positions(word_hashes, phrase)
            for row, position in zip(words.text_of(positions), positions):
                if position + len(phrase) <= words.bounds[row + 1]:
                    mentions[row].append((position - words.bounds[row], label))
        for row, notice in index.notices(words, word_hashes):
            notices[row].append(notice)
        sorted_columns = (
            [sorted(set(matches)) for matches in column]
            for column in (mentions, notices)
        )
        return [batch["doc_id"], words.counts, *sorted_columns]

    return map_slices(texts, scan_batch, _SCAN_SCHEMA)


class RareWordIndex:
    """An inverted index of each template's rarest words, with (template, position) postings."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        template_words: Words,
        idf: np.ndarray,
        min_score: float,
        max_shift: int,
    ):
        self._labels = [template.label for template in templates]
        self._phrases = [
            list(map(_hash_phrase, template.key_phrases)) for template in templates
        ]
        self._symbols = template_words.hashes()
        self._bounds = template_words.bounds
        self._min_score = min_score
        self._slack = max_shift
        self._template = lengths_to_segment_ids(template_words.counts)
        self._weights = idf / sum_segments(idf, template_words.bounds)[self._template]
        # Unindexed words contribute at most half of min_score, so every match gets at least the
        # other half from indexed words. Each template's weights sum to 1.
        weight_order = np.lexsort((self._weights, self._template))
        cumulative_weights = np.cumsum(self._weights[weight_order]) - self._template
        self._postings = weight_order[cumulative_weights > min_score / 2]
        self._index = HashIndex(self._symbols[self._postings])

    def notices(
        self, words: Words, word_hashes: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield (row index, notice) for every template match."""
        for row, template_id, min_start, max_start in self._candidates(
            words, word_hashes
        ):
            text = word_hashes[words.bounds[row] : words.bounds[row + 1]]
            if notice := self._verify(
                text, template_id, min_start - self._slack, max_start + self._slack
            ):
                yield row, notice

    def _candidates(
        self, words: Words, word_hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (row index, template id, min start, max start) where enough rare words align."""
        positions, entries = self._index.find(word_hashes)
        postings = self._postings[entries]
        rows = words.text_of(positions)
        template_ids = self._template[postings]
        starts = (
            positions - words.bounds[rows] - (postings - self._bounds[template_ids])
        )
        order = np.lexsort((starts, template_ids, rows))
        rows = rows[order]
        template_ids = template_ids[order]
        starts = starts[order]
        cluster_ids = np.cumsum(np.diff(starts, prepend=0) > self._slack)
        bounds = np.append(find_run_starts(rows, template_ids, cluster_ids), len(order))
        cluster_weights = sum_segments(self._weights[postings[order]], bounds)
        candidates = np.flatnonzero(cluster_weights >= self._min_score / 2)
        first = bounds[candidates]
        last = bounds[candidates + 1] - 1
        return zip(rows[first], template_ids[first], starts[first], starts[last])

    def _verify(
        self, text: np.ndarray, template_id: int, min_start: int, max_start: int
    ) -> tuple | None:
        """Return a notice if the template matches within the given start range, otherwise None."""
        template_slice = slice(*self._bounds[template_id : template_id + 2])
        template_hashes = self._symbols[template_slice]
        start = max(min_start, 0)
        region = text[start : max_start + len(template_hashes)]
        if not all(
            len(_find_phrase_positions(region, phrase))
            for phrase in self._phrases[template_id]
        ):
            return None
        text_positions, template_positions = HashIndex(template_hashes).find(region)
        score, first, last = _find_best_chain(
            text_positions,
            template_positions,
            self._weights[template_slice],
            self._slack,
        )
        if score < self._min_score:
            return None
        return start + first, start + last, self._labels[template_id], score


def _find_best_chain(
    text_positions: np.ndarray,
    template_positions: np.ndarray,
    weights: np.ndarray,
    max_shift: int,
) -> tuple[float, int, int]:
    """Return the weight and first and last text positions of the maximum-weight word chain.

    Words in a chain follow template order. The offset (text position minus template position) may
    change by at most ``max_shift`` between consecutive words.
    """
    best = 0.0, 0, 0
    # Chains keyed by offset, each stored as (last text position, weight, first text position).
    chains: dict[int, list[tuple[int, float, int]]] = defaultdict(list)
    for text_pos, template_pos in zip(
        text_positions.tolist(), template_positions.tolist()
    ):
        offset = text_pos - template_pos
        predecessor = (0.0, text_pos)
        for prev_offset in range(offset - max_shift, offset + max_shift + 1):
            num_preceding = bisect_left(
                chains[prev_offset], (min(text_pos, template_pos + prev_offset),)
            )
            if num_preceding:
                predecessor = max(
                    predecessor, chains[prev_offset][num_preceding - 1][1:]
                )
        weight = predecessor[0] + float(weights[template_pos])
        first_pos = predecessor[1]
        chains[offset].append((text_pos, weight, first_pos))
        best = max(best, (round(weight, 9), first_pos, text_pos))
    return best


def _inverse_document_frequencies(
    texts: DataFrame, word_hashes: np.ndarray
) -> np.ndarray:
    """Compute the smoothed IDF of each word hash over all of ``texts``."""
    vocabulary, vocab_ids = np.unique(word_hashes, return_inverse=True)
    index = HashIndex(vocabulary)
    vocab_size = len(vocabulary)

    def count_doc_frequencies(batch: pa.RecordBatch) -> list:
        words = _words(batch["text"])
        positions, entries = index.find(words.hashes())
        _, entries = distinct_pairs(words.text_of(positions), entries)
        # An extra entry after the vocabulary holds the total document count.
        counts = np.append(np.bincount(entries, minlength=vocab_size), len(batch))
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_slices(
        texts.select("text"), count_doc_frequencies, "entry long, documents long"
    )
    counts = np.zeros(vocab_size + 1)
    for entry, doc_count in partial_counts.groupBy("entry").sum("documents").collect():
        counts[entry] = doc_count
    return 1 + np.log((1 + counts[vocab_size]) / (1 + counts[vocab_ids]))


def _words(column: pa.Array) -> Words:
    return Words.of(Texts.of(column).ascii_lower(), ALPHANUMERIC)


def _hash_phrase(text: str) -> np.ndarray:
    return _words(pa.array([text])).hashes()


def _find_phrase_positions(word_hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Return the start position of every exact occurrence of ``phrase``."""
    positions = np.flatnonzero(
        word_hashes[: max(len(word_hashes) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset in range(1, len(phrase)):
        positions = positions[word_hashes[positions + offset] == phrase[offset]]
    return positions
