"""Exact and near-duplicate line removal using MinHash over character shingles."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from serieslake.llm import line_shingles, union_find
from serieslake.llm.corpus import deduplicate_by_id, select_texts
from serieslake.llm.linking import Candidates
from serieslake.llm.staging import StagedTable, broadcast_threshold, stage
from serieslake.operators.relational import with_columns_evaluated_once

_PADDING = " \t\r\v\f"
# Exact duplicate lines are identified by this 128-bit digest.
_DIGEST = ["digest_0", "digest_1"]
# Joins between candidate lines are cheap to shuffle, so large broadcasts are not worth the memory.
_MINOR_BROADCAST_BYTES = 4 << 20


def dedup_lines(docs: DataFrame, **options) -> DataFrame:
    """Return each ``doc_id`` with ``n_lines``, ``removed`` line numbers and deduplicated ``text``.

    See ``find_repeated_lines`` for the removal rules and options. Null text is treated as empty,
    and both have zero lines. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    texts = deduplicate_by_id(select_texts(docs))
    with_removals = texts.join(
        find_repeated_lines(texts, **options).lookup, "doc_id", "left"
    )
    n_lines = when(col("text") != "", size("lines")).otherwise(0)
    return with_removals.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        coalesce("removed", array()).alias("removed"),
        _remove_lines(col("text"), col("lines"), col("removed")).alias("text"),
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from ``text``, preserving other columns.

    Documents left with only blank lines are dropped. Documents with no removals are unchanged, even
    if their text is null or blank. Null and duplicate ids are handled by ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    removals = find_repeated_lines(select_texts(docs), **options)
    # Pack the input columns into a struct to avoid name collisions with the intermediate columns.
    packed = docs.select("doc_id", struct("*").alias("row"))
    with_removals = packed.join(removals.lookup, "doc_id", "left")
    deduped_text = _remove_lines(
        col("row.text"), split("row.text", "\n"), col("removed")
    )
    cleaned = with_columns_evaluated_once(with_removals, text=deduped_text)
    became_blank = col("removed").isNotNull() & (
        btrim("text", lit(f"{_PADDING}\n")) == ""
    )
    updated_row = col("row").withField("text", col("text"))
    return (
        cleaned.filter(~became_blank).select(updated_row.alias("row")).select("row.*")
    )


def find_repeated_lines(
    texts: DataFrame,
    threshold: float = 0.8,
    width: int = 8,
    bands: int = 12,
    band_size: int = 4,
) -> StagedTable:
    """Return the ``removed`` line numbers for each ``doc_id`` that has any. Ids must be unique.

    Lines are split on line feeds, numbered from 0 and trimmed before comparison. Each line is
    represented by its set of ``width``-character shingles; a shorter line is a single shingle. Two
    lines match if their exact Jaccard similarity is at least ``threshold``. In each connected
    component, within and across documents, the first line of the lowest ``doc_id`` is retained.
    Blank lines are always retained. Empty input produces empty output.

    Exact duplicates are always found, and there are no false positives. A pair with similarity
    ``s`` is missed with probability about ``(1 - s ** band_size) ** bands``: by default 0.2% at the
    threshold, and three in a million at 0.9. Short lines fill few bins, so their false negative
    rate at the threshold can reach 1%.

    Uses only built-in DataFrame functions, so no Python workers are started on the executors.
    """
    lines = _explode_lines(texts)
    unique_lines = lines.groupBy(*_DIGEST).agg(count("*"), first("line"))
    unique_lines = unique_lines.toDF(*_DIGEST, "copies", "text")
    banded = line_shingles.compute_minhash_bands(unique_lines, width, bands, band_size)
    signatures = stage(banded.withColumn("id", monotonically_increasing_id())).rows
    candidates = Candidates.of(signatures)

    # Only lines with an exact duplicate or an LSH candidate match need further processing.
    fuzzy_candidates = candidates.ids.matches(signatures.select(*_DIGEST, "id"), "id")
    exact_matches = signatures.filter("copies > 1").select(
        *_DIGEST, "id", lit(0).alias("reach")
    )
    grouped = fuzzy_candidates.unionByName(exact_matches).groupBy(*_DIGEST, "id")
    matched = stage(grouped.agg(expr("max(reach) > 0 AS fuzzy"))).matches(
        lines, *_DIGEST
    )
    occurrences = stage(
        matched.select("id", "doc_id", "number", expr("if(fuzzy, line, NULL) AS text"))
    )
    candidate_texts = occurrences.rows.select("id", "text").dropna().distinct()

    verifier = line_shingles.exact_jaccard(threshold, width)
    with broadcast_threshold(texts.sparkSession, _MINOR_BROADCAST_BYTES):
        forest = candidates.components(stage(candidate_texts).rows, verifier)
        return stage(
            _collect_duplicate_line_numbers(
                union_find.find(occurrences.rows, forest, component="id")
            )
        )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``number``, the trimmed ``line`` and its digest for non-blank lines."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "line")
    )
    line = col("line")
    # Trimming indexes every character, so skip it for lines without surrounding whitespace.
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _PADDING)
    )
    trimmed = when(needs_trim, btrim(line, lit(_PADDING))).otherwise(line)
    non_blank = lines.withColumn("line", trimmed).filter(line != "")
    return non_blank.withColumns({name: xxhash64(lit(name), line) for name in _DIGEST})


def _collect_duplicate_line_numbers(occurrences: DataFrame) -> DataFrame:
    """Collect line numbers per document, excluding the first occurrence in each ``component``."""
    position = struct("doc_id", "number")
    earliest = stage(
        occurrences.groupBy("component").agg(F.min(position).alias("first"))
    )
    duplicates = occurrences.join(earliest.lookup, "component").filter(
        position != col("first")
    )
    return duplicates.groupBy("doc_id").agg(
        sort_array(collect_list("number")).alias("removed")
    )


def _remove_lines(text: Column, split_text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the array to a lambda argument so the text is split once, not once per retained line.
    deduped_text = transform(array(split_text), join_remaining_lines)[0]
    return when(line_numbers.isNull(), text).otherwise(deduped_text)
