"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
import re
import string

from serieslake.llm import line_duplicates, line_shingles, staging
from serieslake.llm.line_duplicates import dedup_lines, drop_repeated_lines
from tests.comparison import get_size_estimate_bits, get_query_plan
from tests.llm import brute_force
from tests.llm.samples import documents, apply_random_edits, generate_text
from tests.rows import collect_sorted_tuples


def test_line_dedup_matches_brute_force_without_python_udfs(
    spark, no_broadcasts, monkeypatch
):
    texts = {
        (n * 7)
        % 61: "\n".join(
            [
                generate_text(("own", n), 8),
                apply_random_edits(generate_text(n % 4, 40), n % 5, n),
                "Subscribe now",
                "",
            ]
        )
        for n in range(60)
    }
    plans = []
    original_checkpoint = staging.checkpoint
    monkeypatch.setattr(
        staging,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    result = dedup_lines(documents(spark, texts))
    assert dict(
        collect_sorted_tuples(result, "doc_id", "text")
    ) == brute_force.deduplicate_lines(texts)
    assert not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop",
        "".join(plans) + get_query_plan(result),
    )


def test_high_recall_at_similarity_threshold_across_line_lengths(spark):
    rng, texts = random.Random(0), {}
    for doc_id in range(3000):
        num_shingles = (5, 25, 400)[doc_id % 3]
        line = "".join(rng.choices(string.ascii_letters, k=num_shingles + 7))
        texts[doc_id] = f"{line}\n{line[: -num_shingles // 5]}"
    detected_df = dedup_lines(documents(spark, texts)).where("removed = array(1)")
    counts_by_length = collect_sorted_tuples(
        detected_df.groupBy(detected_df.doc_id % 3).count(), "count"
    )
    assert len(counts_by_length) == 3 and all(
        count >= 990 for (count,) in counts_by_length
    )


def test_transitive_duplicates_keep_one_line_with_bounded_size_estimate(spark):
    letters = "".join(random.Random(0).choices(string.ascii_letters, k=600))
    texts = {n: letters[12 * n : 12 * n + 200] for n in range(32)}
    result = dedup_lines(documents(spark, texts))
    assert collect_sorted_tuples(result.where("text != ''"), "doc_id") == [(0,)]
    assert get_size_estimate_bits(result) < 2000


def test_buckets_and_candidates_are_not_broadcast_in_corpus_joins(spark, monkeypatch):
    texts = {
        n: f"{generate_text(n // 2, 40)} {n % 2}\n{generate_text(('copy', n // 2), 8)}"
        for n in range(200)
    }
    broadcast_row_counts = []
    original_broadcast = staging.F.broadcast
    monkeypatch.setattr(
        staging.F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    # Lower both limits so this small corpus exceeds them, as a large one would.
    monkeypatch.setattr(line_duplicates, "_MINOR_BROADCAST_BYTES", 64)
    monkeypatch.setattr(staging, "_FILTER_WORDS", 4, raising=False)
    removals = line_duplicates.find_repeated_lines(
        documents(spark, texts).select("doc_id", "text")
    )
    assert collect_sorted_tuples(removals.rows) == [
        (n, [0, 1]) for n in range(1, 200, 2)
    ]
    assert max(broadcast_row_counts) <= 4


def test_computes_exact_overlap_with_two_set_operations(spark, capsys):
    lines = [
        "hi",
        "abcdefgh",
        "ab" * 40,
        "ba" * 9,
        "ñ😀€" * 30,
        generate_text(1, 40),
        generate_text(1, 40) * 2,
    ]
    lines += [generate_text(1, 40)[:length] for length in (22, 23, 24, 39, 40)]
    rows = [
        (a, b, text_a, text_b)
        for a, text_a in enumerate(lines)
        for b, text_b in enumerate(lines)
    ]
    pairs_df = spark.createDataFrame(
        rows, "a long, b long, text_a string, text_b string"
    )
    overlaps_df = line_shingles.exact_jaccard(0.8, 8).overlaps(pairs_df)
    shingle_sets = [brute_force.shingles(line, 8) for line in lines]
    assert collect_sorted_tuples(overlaps_df, "a", "b", "intersection", "union") == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b, _, _ in rows
    ]
    overlaps_df.explain("cost")
    optimized_plan = capsys.readouterr().out.split("== Physical Plan ==")[0]
    assert (
        len(re.findall("array_(distinct|union|intersect|except)", optimized_plan)) == 2
    )


def test_splits_text_once_and_restores_spark_conf(spark):
    original_conf = spark.conf.getAll
    result = dedup_lines(documents(spark, {1: "menu\nfirst\nmenu"}))
    assert get_query_plan(result).count("split(") == 1
    assert collect_sorted_tuples(result) == [(1, 3, [2], "menu\nfirst")]
    assert spark.conf.getAll == original_conf


def test_handles_threshold_boundary_whitespace_and_edge_cases(spark):
    long_text = generate_text("long", 30_000)
    rows = [
        (1, "abcdefghijkl\nhi\n\nhi\n  \nHi"),
        (1, "abcdefghijkl\nhi\n\nhi\n  \nHi"),
        (2, "abcdefghijk\nabcdefghi\n\t hi\r"),
        (3, "ñ😀ñ€ñ😀ñ€a😀bc\nñ😀ñ€ñ😀ñ€a😀b"),
        (4, None),
        (5, ""),
        (6, long_text),
        (7, f"{long_text} more\nlast"),
        (None, "hi"),
    ]
    assert collect_sorted_tuples(dedup_lines(documents(spark, rows))) == [
        (1, 6, [3], "abcdefghijkl\nhi\n\n  \nHi"),
        (2, 3, [0, 2], "abcdefghi"),
        (3, 2, [1], "ñ😀ñ€ñ😀ñ€a😀bc"),
        (4, 0, [], ""),
        (5, 0, [], ""),
        (6, 1, [], long_text),
        (7, 2, [0], "last"),
    ]


def test_drop_repeated_lines_preserves_schema_and_unchanged_documents(spark):
    docs = documents(
        spark, {1: "menu\nfirst", 2: "menu\n\n", 3: "menu\nthird", 4: None, 5: " "}
    )
    result = drop_repeated_lines(docs)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_tuples(result, "doc_id", "text", "removed") == [
        (doc_id, text, "extra")
        for doc_id, text in {1: "menu\nfirst", 3: "third", 4: None, 5: " "}.items()
    ]


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
