"""Test contamination detection against brute-force edit distance, using synthetic questions."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from serieslake.llm.decontamination import (
    flag_contamination,
    find_leaks,
    myers_search,
    expand_with_long_lines,
)
from tests.llm import brute_force
from tests.llm.samples import documents, apply_random_edits, generate_text
from tests.rows import collect_sorted_tuples

QUESTION = "Which of the three rates fell most in März, and by how much?"


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_myers_search_matches_dynamic_programming(pattern, text):
    assert myers_search(pattern, text) == brute_force.find_best_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [600, 1 << 20])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    items = {
        n: generate_text(n, size, vocabulary=12)
        for n, size in enumerate([1, 4, 5, 9, 20, 20, 70, 150])
    }
    variants = [apply_random_edits(items[4 + n % 4], n // 2, n) for n in range(80)]
    texts = {
        n: f"{generate_text(('a', n), n % 7, 12)} {variant} {generate_text(('b', n), n % 5, 12)}"
        for n, variant in enumerate(variants)
    }
    expected = []
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            distance, end = brute_force.find_best_match(item.split(), text.split())
            if distance <= len(item.split()) // 5:
                expected.append((doc_id, item_id, distance, len(item.split()), end))
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, items), block_bytes=block_bytes
    )
    assert collect_sorted_tuples(leaks_df) == expected
    assert max(distance for _, _, distance, _, _ in expected) > 20


def test_handles_edge_case_documents_and_items(spark):
    items_df = benchmark(
        spark, [(7, QUESTION), (7, QUESTION), (3, QUESTION), (8, None), (9, "?!")]
    )
    rows = [
        (1, f"{generate_text(1, 200_000)} {QUESTION.upper().replace(' ', ' | ')}"),
        (2, QUESTION.replace("three", "four")),
        (2, "a second row of the same document"),
        (3, QUESTION[:30]),
        (4, QUESTION[30:]),
        (5, None),
        (6, ""),
        (None, QUESTION),
    ]
    assert collect_sorted_tuples(
        flag_contamination(documents(spark, rows).coalesce(1), items_df)
    ) == [
        (1, True, [3, 7], 0),
        (2, True, [3, 7], 1),
        *((doc_id, False, [], None) for doc_id in (3, 4, 5, 6)),
    ]


def test_expand_with_long_lines_matches_individual_lines(spark):
    items_df = benchmark(spark, {1: f"{QUESTION}\nNone.\n{generate_text(1, 30)}"})
    docs_df = documents(spark, {1: QUESTION, 2: "None."})
    assert find_leaks(docs_df, items_df).isEmpty()
    assert collect_sorted_tuples(
        find_leaks(docs_df, expand_with_long_lines(items_df)), "doc_id", "item_id"
    ) == [(1, 1)]


def test_handles_empty_tables(spark):
    assert flag_contamination(
        documents(spark, []), benchmark(spark, {1: QUESTION})
    ).isEmpty()
    result_df = flag_contamination(
        documents(spark, {1: QUESTION}), benchmark(spark, [])
    )
    assert collect_sorted_tuples(result_df) == [(1, False, [], None)]
