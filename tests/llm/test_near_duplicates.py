"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit

from serieslake.llm import near_duplicates as near
from serieslake.llm import sketches
from serieslake.llm.arrays import lengths_to_offsets, mix64
from serieslake.llm.linking import Candidates, JaccardVerifier
from serieslake.llm.sketches import Sets, compute_similarity_sketches
from tests.llm import brute_force
from tests.llm.samples import documents, apply_random_edits, generate_text
from tests.rows import collect_sorted_tuples


def make_near_duplicate_texts() -> dict[int, str]:
    """Build edited copies above and below the threshold, a transitive chain, and texts sharing a passage."""
    texts = [
        apply_random_edits(generate_text(n % 3, 150), 1 + n % 7, n) for n in range(90)
    ]
    texts += [generate_text("chain", 100)]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], 2, step))
    texts += [
        f"{generate_text('passage', 60)} {generate_text(('own', n), 5 + n)}"
        for n in range(30)
    ]
    return {
        (index * 37) % 1009 - 500: text for index, text in enumerate(texts + texts[:20])
    }


def test_connected_components_match_brute_force(spark, no_broadcasts):
    result = near.find_near_duplicates(documents(spark, make_near_duplicate_texts()))
    assert collect_sorted_tuples(result) == brute_force.near_duplicates(
        make_near_duplicate_texts()
    )


def test_single_bucket_yields_exact_components_without_comparing_all_pairs(spark):
    texts_df = documents(spark, make_near_duplicate_texts()).select(
        col("doc_id").alias("id"), "text"
    )
    comparison_counts = []
    exact_verifier = sketches.exact_jaccard(0.75, partial(near.word_shingles, width=5))

    def overlaps_spy(pairs_df):
        comparison_counts.append(pairs_df.count())
        return exact_verifier.overlaps(pairs_df)

    counting_verifier = JaccardVerifier(0.75, overlaps_spy, exact_verifier.parities)
    candidates = Candidates.of(texts_df.withColumn("bands", array(lit(0))))
    expected = brute_force.near_duplicates(make_near_duplicate_texts())
    forest = candidates.components(texts_df, counting_verifier, tile_side=16)
    assert collect_sorted_tuples(forest.rows) == [
        (doc_id, root) for doc_id, _, root, is_canonical in expected if not is_canonical
    ]
    assert sum(comparison_counts) < len(expected) ** 2 / 2 / 20


def test_handles_threshold_boundary_short_texts_and_edge_cases(spark):
    long_text = generate_text("long", 200_000)
    texts = {
        1: "a b c d e f g h",
        2: "A\tb\x0bc\nd  e f\r\ng",
        3: "a b c d e f",
        4: "Two words",
        5: " two WORDS ",
        6: "É",
        7: "é",
        8: None,
        9: "",
        10: " \n",
        11: long_text,
        12: f"{long_text} and more",
        13: "x x x x x x x x",
        14: "x x x x x",
    }
    rows = [*texts.items(), (1, texts[1]), (None, texts[1])]
    result = collect_sorted_tuples(near.find_near_duplicates(documents(spark, rows)))
    assert result == brute_force.near_duplicates(texts)
    assert [row[2] for row in result] == [1, 1, 3, 4, 4, 6, 7, 8, 9, 10, 11, 11, 13, 13]


def test_empty_input_returns_empty_result(spark):
    assert near.find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(union):
    num_trials, num_bins = 300, 240
    elements = mix64(np.arange(num_trials * union)).reshape(num_trials, union)
    full_sketches, subset_sketches = (
        compute_similarity_sketches(
            Sets(members.ravel(), lengths_to_offsets([members.shape[1]] * num_trials)),
            num_bins,
        )
        for members in (elements, elements[:, : union * 3 // 4])
    )
    assert (full_sketches != sketches.EMPTY_BIN).all() and (
        subset_sketches != sketches.EMPTY_BIN
    ).all()
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.006)
    assert estimates.std() < 1.1 * (0.75 * 0.25 / num_bins) ** 0.5
    assert (
        (full_sketches == subset_sketches)
        .reshape(num_trials, 48, 5)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = ["one", generate_text(1, 30), "", generate_text(2, 3000)]
    batch_sketches = compute_similarity_sketches(
        near.word_shingles(pa.array(texts), 5), 64
    )
    for text, sketch in zip(texts, batch_sketches):
        assert (
            compute_similarity_sketches(near.word_shingles(pa.array([text]), 5), 64)
            == sketch
        ).all()
