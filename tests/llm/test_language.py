"""Tests for language identification on synthetic languages and Kneser-Ney against its recursive definition."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from serieslake.llm.kneser_ney import KneserNey
from serieslake.llm.language import fit_language_model, identify_languages
from tests.comparison import assert_same_rows
from tests.llm.samples import documents
from tests.rows import collect_sorted_tuples

SYLLABLES = {
    "aa": "ka ri to mu sen la".split(),
    "bb": "ak ir ot um nes al".split(),
    "cc": "ção lha 語 𠀋 ém ri".split(),
    "never learned": "zyx qwo fjord ka".split(),
}


def generate_language_text(lang: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_examples_df(spark, rows):
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], ["lang", "text"]
    )
    return spark.createDataFrame(table, "lang string, text string").selectExpr(
        "*", "1 AS spare"
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, generate_language_text(lang, seed, 5 + seed % 60))
        for lang in ("aa", "bb", "cc")
        for seed in range(1500)
    ]
    return make_examples_df(
        spark, [*rows, rows[0], (None, "no language"), ("aa", None), ("digits", "12")]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def packed(gram: str) -> int:
    return int.from_bytes(gram.encode("utf-16-be"), "big")


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    text = generate_language_text("aa", 0, 40)
    counts = {4: Counter(text[start : start + 4] for start in range(len(text) - 3))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def reference_probability(gram: str) -> float:
        if not gram:
            return 2**-16
        ngram_counts = counts[len(gram)]
        counts_of_counts = Counter(counts[len(gram)].values())
        discount = (counts_of_counts[1] + 1) / (
            counts_of_counts[1] + 2 * counts_of_counts[2] + 2
        )
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return reference_probability(gram[1:])
        backoff_mass = discount * len(context_counts) * reference_probability(gram[1:])
        return (max(ngram_counts[gram] - discount, 0) + backoff_mass) / sum(
            context_counts
        )

    model = KneserNey(
        np.array([*map(packed, counts[4])], np.uint64), np.array([*counts[4].values()])
    )
    for gram in [*counts[4], "kaka", "xxri", "kar語", "語語語語"]:
        assert 2 ** -model.bits(np.array([packed(gram)], np.uint64))[
            0
        ] == pytest.approx(reference_probability(gram))
    for context in ("kar", "xxk", "xxx"):
        grams = np.arange(2**16, dtype=np.uint64) + np.uint64(packed(context) << 16)
        assert (2 ** -model.bits(grams)).sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, model):
    languages = list(SYLLABLES) * 200
    texts = {
        n: generate_language_text(lang, 10_000 + n, 8 + n % 50)
        for n, lang in enumerate(languages)
    }
    result = collect_sorted_tuples(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    known_language_rows = [row for row in result if languages[row[0]] in model.models]
    assert all(
        predicted == languages[doc_id] for doc_id, predicted, _ in known_language_rows
    )
    assert np.mean([rejected for *_, rejected in known_language_rows]) < 0.05
    assert all(
        rejected
        for doc_id, _, rejected in result
        if languages[doc_id] == "never learned"
    )


def test_handles_edge_cases(spark, model):
    rows = [
        (None, "KARITO"),
        (1, None),
        (2, ""),
        (2, "12 ́_ ½!"),
        (3, "𠀋"),
        (4, generate_language_text("bb", 1, 200_000)),
    ]
    result = identify_languages(documents(spark, rows), model)
    assert [
        lang for _, lang in collect_sorted_tuples(result, "doc_id", "lang_pred")
    ] == "aa und und und cc bb".split()
    undetermined_df = result.filter("lang_pred = 'und'")
    assert (
        collect_sorted_tuples(undetermined_df, "score", "cross_entropy", "rejected")
        == [(0.0, None, True)] * 3
    )


def test_cross_entropy_is_independent_of_batch_case_and_separators(spark, model):
    rows = enumerate(["ka ri", "to mu sen", "... KA,\n12 ri!", "ka ri"])
    result = identify_languages(documents(spark, rows).coalesce(1), model).filter(
        "doc_id != 1"
    )
    assert result.select("cross_entropy").distinct().count() == 1


def test_small_max_ngrams_keeps_every_language(spark, training):
    model = fit_language_model(training, max_ngrams=150)
    texts = enumerate(generate_language_text(lang, 7) for lang in ("aa", "bb", "cc"))
    result = identify_languages(documents(spark, texts), model)
    assert collect_sorted_tuples(result, "doc_id", "lang_pred") == [
        (0, "aa"),
        (1, "bb"),
        (2, "cc"),
    ]


def test_model_exceeding_max_ngrams_matches_in_memory_scores(spark, training, model):
    stored_model = fit_language_model(training, max_ngrams=150)
    texts = [
        *enumerate(generate_language_text(lang, 20_000) for lang in SYLLABLES),
        (9, None),
        (9, "𠀋"),
        (9, "12"),
    ]
    docs = documents(spark, texts)
    assert stored_model.limits == {
        lang: pytest.approx(limits) for lang, limits in model.limits.items()
    }
    assert_same_rows(
        identify_languages(docs, stored_model), identify_languages(docs, model)
    )


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        make_examples_df(spark, [("yy", "same"), ("xx", "same")])
    )
    result = identify_languages(documents(spark, {1: "same"}), model)
    assert collect_sorted_tuples(result, "lang_pred", "score", "rejected") == [
        ("xx", 0.5, False)
    ]


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    result = identify_languages(
        documents(spark, {1: "ka"}), fit_language_model(make_examples_df(spark, []))
    )
    assert collect_sorted_tuples(result) == [(1, "und", 0.0, None, True)]
