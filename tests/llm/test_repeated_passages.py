"""Tests for passage deduplication against a brute-force window search, and recompression consistency."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from serieslake.llm.arrays import mix64
from serieslake.llm.recompression import NO_ANCHOR, compute_window_anchors
from serieslake.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.samples import documents, apply_random_edits, generate_text
from tests.rows import collect_sorted_tuples

# Use runs and periodic patterns over a small alphabet, where context affects how symbols are merged.
PERIODS = st.tuples(
    st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 5)
)
SEQUENCES = st.lists(PERIODS, max_size=14).map(
    lambda periods: [
        symbol for pattern, repeats in periods for symbol in pattern * repeats
    ]
)


@settings(max_examples=300, deadline=None)
@given(SEQUENCES, st.lists(SEQUENCES, min_size=2, max_size=4), st.integers(2, 6))
def test_equal_windows_get_equal_anchors_in_any_context(passage, contexts, full_length):
    words = [symbol for context in contexts for symbol in context + passage]
    window = 20
    anchors = compute_window_anchors(mix64(np.array(words, int)), window, full_length)
    anchor_by_window = {}
    for start in range(len(words) - window + 1):
        assert (
            anchor_by_window.setdefault(
                tuple(words[start : start + window]), anchors[start]
            )
            == anchors[start]
        )


def test_sparse_anchors_cover_nearly_all_windows_of_zipfian_text():
    anchors = compute_window_anchors(
        mix64(np.random.default_rng(0).zipf(1.2, 50_000)), 50, 8
    )[:-49]
    assert (anchors == NO_ANCHOR).mean() < 0.03
    assert (anchors[1:] != anchors[:-1]).mean() < 0.07


@pytest.mark.parametrize("window", [3, 50])
def test_passage_dedup_matches_brute_force(spark, no_broadcasts, window):
    samples = [
        apply_random_edits(generate_text(n % 3, 400), n % 6, n) for n in range(20)
    ]
    samples += [
        f"{generate_text(('a', n), n)} {generate_text('shared', 48 + n % 5)} {generate_text(('b', n), 30)}"
        for n in range(20)
    ]
    samples += [generate_text(n, 300, vocabulary=2) for n in range(5)]
    samples += [
        "x " * 49,
        "x " * 120,
        "y " + "x " * 50,
        "p q " * 40,
        "q p " * 25,
        generate_text("twice", 60) * 2,
    ]
    texts = {(index * 37) % 101: text for index, text in enumerate(samples)}
    result = collect_sorted_tuples(
        remove_repeated_passages(documents(spark, texts), window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert {row[0]: row[1:] for row in result} == brute_force.without_repeats(
        texts, window
    )


def test_reports_removed_spans_and_handles_edge_cases(spark):
    passage = generate_text("passage", 50)
    long_text = generate_text("long", 200_000)
    rows = [
        (1, passage),
        (1, passage),
        (2, f"é\t{passage}\n\nend"),
        (3, passage.upper()),
        (4, None),
        (5, " "),
        (6, long_text),
        (7, f"new {long_text}"),
        (None, passage),
    ]
    assert collect_sorted_tuples(remove_repeated_passages(documents(spark, rows))) == [
        (1, 50, 0, [], passage),
        (2, 52, 50, [(1, 51)], "é end"),
        (3, 50, 0, [], passage.upper()),
        (4, 0, 0, [], ""),
        (5, 0, 0, [], ""),
        (6, 200_000, 0, [], long_text),
        (7, 200_001, 200_000, [(1, 200_001)], "new"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert remove_repeated_passages(documents(spark, rows)).count() == len(rows)
