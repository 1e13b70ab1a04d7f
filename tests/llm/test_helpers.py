"""Tests for staging, deduplication by ID, batch slicing, word hashing and union-find."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from serieslake.llm import staging, union_find
from serieslake.llm.batches import Texts, slices
from serieslake.llm.corpus import deduplicate_by_id
from serieslake.llm.staging import BROADCAST_SETTING, broadcast_threshold, stage
from serieslake.llm.words import NON_SPACE, Words
from tests.comparison import get_size_estimate_bits, get_query_plan
from tests.llm import brute_force
from tests.llm.samples import documents
from tests.rows import collect_sorted_tuples


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, set_conf):
    staged = stage(spark.range(100).selectExpr("id", "repeat('x', 1000) AS text"))
    assert staged.count == 100 and 100_000 < staged.size < 110_000
    for threshold, join_strategy in (
        (staged.size, "BroadcastHashJoin"),
        (staged.size - 1, "SortMergeJoin"),
    ):
        set_conf(BROADCAST_SETTING, str(threshold))
        assert join_strategy in get_query_plan(
            spark.range(10**9).join(staged.lookup, "id")
        )


def test_broadcast_threshold_can_be_lowered_temporarily(spark):
    staged = stage(spark.range(100))
    large_df = spark.range(10**9)
    with broadcast_threshold(spark, 0):
        assert "SortMergeJoin" in get_query_plan(large_df.join(staged.lookup, "id"))
    assert "BroadcastHashJoin" in get_query_plan(large_df.join(staged.lookup, "id"))


@pytest.mark.parametrize("words", [1, 1024])
def test_prefiltered_join_matches_inner_join_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(staging, "_FILTER_WORDS", words)
    small_df = spark.range(-300, 300).selectExpr(
        "nullif(id div 2 * 7, 0) AS key", "id AS own"
    )
    large_df = spark.range(-5000, 5000).selectExpr("nullif(id div 2, 0) AS key", "id")
    assert collect_sorted_tuples(
        stage(small_df).matches(large_df, "key")
    ) == collect_sorted_tuples(large_df.join(small_df, "key"))


def test_deduplicate_by_id_keeps_one_row_per_id_and_drops_null_ids(spark):
    rows = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (1, None),
        (None, "c"),
        (2, None),
        (3, None),
        (3, None),
    ]
    docs = documents(spark, rows)
    assert deduplicate_by_id(docs).columns == docs.columns
    assert collect_sorted_tuples(deduplicate_by_id(docs), "doc_id", "text") == [
        (1, "b"),
        (2, None),
        (3, None),
    ]


def test_slices_are_bounded_and_keep_every_row():
    batch = pa.record_batch({"text": ["x" * size for size in (5, 5, 100, 0, 9, 9)]})
    assert [
        len(batch_slice) for batch_slice in slices([batch, batch.slice(0, 0)], limit=10)
    ] == [2, 1, 3]


@given(st.lists(st.none() | st.text("ab é\0\n\x0b\x85", max_size=40)))
def test_word_hashes_match_only_for_equal_words(texts):
    words = Words.of(
        Texts.of(pa.array(["skipped", *texts], pa.string())[1:]), NON_SPACE
    )
    expected = [word for text in texts for word in brute_force.words(text)]
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    word_hash_pairs = set(zip(expected, words.hashes()))
    assert len(word_hash_pairs) == len(set(expected)) == len(np.unique(words.hashes()))


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_incremental_union_find_matches_brute_force(spark, shape):
    rng, nodes = random.Random(shape), range(-20, 60)
    edges = {
        "chain": [(node, node + 1) for node in nodes[:-1]],
        "star": [(nodes[-1], node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)],
    }[shape]
    forest = None
    for edge_batch in (edges[::2], edges[1::2]):
        table = pa.table(list(zip(*edge_batch)), ["a", "b"])
        forest = union_find.union(spark.createDataFrame(table), forest)
    roots = brute_force.components(edges, nodes)
    assert collect_sorted_tuples(forest.rows) == [
        (node, root) for node, root in roots.items() if node != root
    ]


def test_union_find_size_estimate_does_not_compound_across_iterations(spark):
    forest = union_find.union(spark.range(32).selectExpr("id AS a", "id + 1 AS b"))
    assert collect_sorted_tuples(forest.rows) == [(node, 0) for node in range(1, 33)]
    assert get_size_estimate_bits(forest.rows) < 20
