"""Removing long passages that an earlier document already holds.

Recompression gives every window of words an anchor, a high-level symbol that all its copies share.
Neighbouring windows mostly have the same anchor and travel as one row, a *stretch*. A stretch
whose anchor no other document has is unique. Stretches with identical content are settled as a
whole. Only where one anchor has different surroundings are single windows compared.

Every step is an aggregation to the least document and a join back, never a list of pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, make_valid_utf8, sort_array, struct

from serieslake.llm.arrays import (
    SpanHasher,
    lengths_to_segment_ids,
    concat_ranges,
    find_run_starts,
)
from serieslake.llm.batches import Texts, to_list_array, map_slices
from serieslake.llm.corpus import deduplicate_by_id, select_texts
from serieslake.llm.recompression import NO_ANCHOR, compute_window_anchors
from serieslake.llm.staging import StagedTable, stage
from serieslake.llm.words import NON_SPACE, Words
from serieslake.operators.relational import merge_spans

# Ratio of window length to symbol length. Symbols this short fit in nearly every window along with
# their context.
_ANCHORS_PER_WINDOW = 6


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove passages duplicated across documents, keeping the copy with the smallest id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and the remaining ``text`` for each
    document.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a sequence of ``window`` words that also appears in a document with a smaller id;
    repeats within one document are kept. ``spans`` holds the ``start`` and exclusive ``end`` of
    each removed passage as zero-based word offsets. Remaining words are joined by single spaces.

    Null text is treated as empty, and no words are removed from text shorter than a window. Null
    and duplicate ids are handled by ``deduplicate_by_id``. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be 1 at least")
    texts = deduplicate_by_id(select_texts(docs)).withColumn(
        "text", make_valid_utf8("text")
    )
    anchor_spans = _find_shared_anchor_spans(texts, window)
    duplicates = anchor_spans.filter("doc_id > first_doc").select(
        "doc_id", "start", "end"
    )
    candidates = _merge_spans_by_document(
        anchor_spans.filter("doc_id = first_doc AND varied")
    )
    repeated = duplicates.union(
        _find_repeated_windows(texts.join(candidates.lookup, "doc_id"), window)
    )
    removal_spans = _merge_spans_by_document(
        repeated.withColumn("end", col("end") + window - 1)
    )
    schema = (
        "doc_id long, n_words long, n_removed long, "
        "spans array<struct<start: long, end: long>>, text string"
    )
    return map_slices(
        texts.join(removal_spans.lookup, "doc_id", "left"), _remove_spans, schema
    )


def _find_shared_anchor_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the window range ``start:end`` of each span whose anchor is in multiple documents.

    ``first_doc`` is the smallest id of a document containing the same span, and ``varied``
    indicates whether the anchor also appears in spans with different content.
    """
    schema = "doc_id long, start long, end long, anchor long, content long"
    spans = stage(
        map_slices(texts, partial(_extract_anchor_spans, window=window), schema)
    ).rows
    anchors = spans.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("content") < F.max("content")).alias("varied"),
    )
    shared = stage(
        spans.join(stage(anchors.filter("shared").drop("shared")).lookup, "anchor")
    )
    first_docs = shared.rows.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("first_doc")
    )
    return stage(shared.rows.join(stage(first_docs).lookup, ["anchor", "content"])).rows


def _extract_anchor_spans(batch: pa.RecordBatch, window: int) -> list:
    words = Words.of(Texts.of(batch["text"]), NON_SPACE)
    symbols = words.hashes()
    hasher = SpanHasher(symbols)
    counts = np.maximum(words.counts - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    rows = lengths_to_segment_ids(counts)
    # Interior symbols do not depend on a window's context, so texts can be processed concatenated.
    anchors = compute_window_anchors(
        symbols, window, max(window // _ANCHORS_PER_WINDOW, 2)
    )[starts]
    unanchored = np.flatnonzero(anchors == NO_ANCHOR)
    anchors[unanchored] = hasher(starts[unanchored], starts[unanchored] + window)
    run_starts = find_run_starts(anchors, rows)
    lengths = np.diff(run_starts, append=len(starts))
    starts = starts[run_starts]
    rows = rows[run_starts]
    content_hashes = hasher(starts, starts + lengths + window - 1)
    starts -= words.bounds[rows]
    hashes = anchors[run_starts].view(np.int64), content_hashes.view(np.int64)
    return [batch["doc_id"].take(rows), starts, starts + lengths, *hashes]


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return windows starting in ``spans`` whose 128-bit digest occurs under a smaller doc id."""

    def compute_digests(batch: pa.RecordBatch) -> list:
        words = Words.of(Texts.of(batch["text"]), NON_SPACE)
        symbols = words.hashes()
        starts = _span_word_positions(batch["spans"], words)
        rows = words.text_of(starts)
        digest_halves = (
            SpanHasher(symbols, seed)(starts, starts + window) for seed in (0, 1)
        )
        locations = batch["doc_id"].take(rows), starts - words.bounds[rows]
        return [*locations, *(half.view(np.int64) for half in digest_halves)]

    digest_cols = ["digest_0", "digest_1"]
    schema = "doc_id long, start long, digest_0 long, digest_1 long"
    windows = stage(map_slices(texts, compute_digests, schema)).rows
    doc_id_ranges = windows.groupBy(*digest_cols).agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    first_docs = stage(doc_id_ranges.filter("first_doc < last_doc").drop("last_doc"))
    duplicates = windows.join(first_docs.lookup, digest_cols).filter(
        "doc_id > first_doc"
    )
    return duplicates.select("doc_id", "start", (col("start") + 1).alias("end"))


def _merge_spans_by_document(spans: DataFrame) -> StagedTable:
    """Merge overlapping or adjacent ``start:end`` ranges into one ``spans`` list per document."""
    ranges_ = spans.select("doc_id", "start", "end").toDF(
        "doc_id", "span_start", "span_end"
    )
    merged = merge_spans(ranges_.repartition("doc_id"), ["doc_id"]).toDF(
        "doc_id", "start", "end"
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return stage(merged.groupBy("doc_id").agg(sorted_spans.alias("spans")))


def _span_word_positions(spans: pa.ListArray, words: Words) -> np.ndarray:
    """Return the positions in ``words`` covered by each text's spans."""
    flat_spans = spans.flatten()
    starts = flat_spans.field("start").to_numpy()
    ends = flat_spans.field("end").to_numpy()
    text_offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    return concat_ranges(text_offsets + starts, ends - starts)


def _remove_spans(batch: pa.RecordBatch) -> list:
    words = Words.of(Texts.of(batch["text"]), NON_SPACE)
    keep_indices = np.delete(
        np.arange(len(words.starts)), _span_word_positions(batch["spans"], words)
    )
    bounds = np.searchsorted(keep_indices, words.bounds)
    byte_offsets = np.append(
        np.column_stack([words.starts, words.ends]), len(words.data)
    )
    words_and_gaps = Texts(words.data, byte_offsets).to_arrow().cast(pa.binary())
    texts = pc.binary_join(
        to_list_array(words_and_gaps.take(2 * keep_indices), bounds), b" "
    )
    n_removed = words.counts - np.diff(bounds)
    spans = [doc_spans or [] for doc_spans in batch["spans"].to_pylist()]
    return [batch["doc_id"], words.counts, n_removed, spans, texts.cast(pa.string())]
