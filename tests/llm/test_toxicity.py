"""Tests for the toxicity classifier trained on document-level labels. The insults are made-up words."""

import random

import pyarrow as pa
import pytest

from serieslake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.samples import documents, generate_text
from tests.rows import collect_sorted_tuples

INSULTS = ["Grobnik", "grobniks", "grobnika", "ÜBELWURZ", "übelwurzen"]


def text_of(doc_id: int) -> str:
    """Generate document text. Every fifth document has an insult in the sentence at index ``doc_id % 3``."""
    sentences = [
        generate_text((doc_id, n), 9, vocabulary=400) for n in range(3 + doc_id % 11)
    ]
    if doc_id % 5 == 0:
        sentences[doc_id % 3] += f" {random.Random(doc_id).choice(INSULTS)}"
    return ". ".join(sentences)


def make_labels_df(spark, rows):
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], ["doc_id", "toxic"]
    )
    return spark.createDataFrame(table, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, text_of(doc_id)) for doc_id in range(600)]
    rows += [rows[0], (None, "no id"), (600, None), (601, ""), (602, "unlabelled")]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(602)]
    labels += [labels[0], (5, 0), (None, 1), (602, None), (9999, 1)]
    return fit_toxicity_model(
        documents(spark, rows), make_labels_df(spark, labels), sample_rows=300
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    texts = {doc_id: text_of(doc_id) for doc_id in range(1000, 1300)}
    result = score_toxicity(documents(spark, texts), model)
    assert collect_sorted_tuples(result, "doc_id", "predicted", "offending.number") == [
        (doc_id, 0, []) if doc_id % 5 else (doc_id, 1, [doc_id % 3]) for doc_id in texts
    ]


def test_scoring_is_robust_to_document_length_and_edge_cases(spark, model):
    long_text = ". ".join(generate_text(n, 9, vocabulary=400) for n in range(20_000))
    rows = [
        (None, "İ...\n You grobnikest w1! Fine"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, long_text),
    ]
    result = score_toxicity(
        documents(spark, [*rows, (4, f"{long_text}. Grobnik")]), model
    )
    assert collect_sorted_tuples(result, "doc_id", "predicted", "offending.text") == [
        (None, 1, ["You grobnikest w1!"]),
        *((doc_id, 0, []) for doc_id in (1, 2, 2, 3)),
        (4, 1, ["Grobnik"]),
    ]
    assert result.filter("score BETWEEN 0 AND 1").count() == 6


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(2, 1)]])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs = documents(spark, {1: "Grobnik"})
    model = fit_toxicity_model(docs, make_labels_df(spark, labels))
    assert collect_sorted_tuples(score_toxicity(docs, model)) == [(1, 0.0, 0, [])]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_fits_model_on_only_positive_examples_with_null_text(spark):
    docs = documents(spark, {1: None})
    assert collect_sorted_tuples(
        score_toxicity(docs, fit_toxicity_model(docs, make_labels_df(spark, [(1, 1)]))),
        "predicted",
    ) == [(1,)]
