"""Tests for the corpus queries and pipeline on the sample tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from serieslake.llm import queries, queries_sql, tokenizer
from serieslake.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from serieslake.llm.piece_model import read_model
from serieslake.session import checkpoint
from tests.comparison import assert_same_tables
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text, run_sql
from tests.rows import collect_sorted_tuples


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_dedup, queries_sql.NEAR_DEDUP),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.license_scan, queries_sql.LICENSE_MENTIONS),
    ],
    ids=["near", "substring", "exact", "licences"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    expected = run_sql(sql, sample_dir)
    assert_same_tables(
        query(spark, sample_dir).select(expected.column_names).toArrow(), expected
    )


def test_line_dedup_matches_brute_force(spark, sample_dir):
    texts = dict(
        collect_sorted_tuples(DOCUMENTS.read(spark, sample_dir), "doc_id", "text")
    )
    deduplicated_texts = dict(
        collect_sorted_tuples(queries.line_dedup(spark, sample_dir), "doc_id", "text")
    )
    assert deduplicated_texts == brute_force.deduplicate_lines(texts)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labeled_df = scores_df.join(LABELS.read(spark, large_dir), "doc_id")
    true_positives_expr = "sum(toxic * predicted)"
    recall, precision = labeled_df.selectExpr(
        f"{true_positives_expr} / sum(toxic)", f"{true_positives_expr} / sum(predicted)"
    ).first()
    assert recall > 0.85 and precision > 0.95


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).filter("held_out")
    labeled_df = predictions_df.join(DOCUMENTS.read(spark, sample_dir), "doc_id")
    assert labeled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99


def test_benchmark_contamination_matches_substring_search(spark, sample_dir):
    items = collect_sorted_tuples(BENCHMARK.read(spark, sample_dir))
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in collect_sorted_tuples(
            DOCUMENTS.read(spark, sample_dir), "doc_id", "text"
        )
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        collect_sorted_tuples(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "item_ids"
        )
        == expected
    )


def test_encoding_round_trips_every_document(spark, sample_dir):
    encoded_df = queries.piece_encoding(spark, sample_dir)
    assert (
        encoded_df.filter("round_trip AND n_tokens > 0").count()
        == DOCUMENTS.read(spark, sample_dir).count()
    )


def test_pipeline_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = DOCUMENTS.read(spark, data_dir)
    texts = dict(
        collect_sorted_tuples(
            corpus_pipeline.drop_toxic(spark, docs, data_dir), "doc_id", "text"
        )
    )
    assert len(texts) < docs.count()
    texts = {
        doc_id: text
        for doc_id, text in brute_force.deduplicate_lines(texts).items()
        if text
    }
    canonical_ids = [
        doc_id
        for doc_id, _, _, is_canonical in brute_force.near_duplicates(texts)
        if is_canonical
    ]
    items = [item for _, item in collect_sorted_tuples(BENCHMARK.read(spark, data_dir))]
    items += [
        line for item in items for line in item.split("\n") if len(line.split()) >= 8
    ]
    expected = [
        (doc_id, texts[doc_id])
        for doc_id in canonical_ids
        if not any(item in texts[doc_id] for item in items)
    ]
    assert len(expected) < len(canonical_ids)
    assert (
        collect_sorted_tuples(
            tokenizer.decode(corpus_pipeline.run(spark, data_dir), read_model())
        )
        == expected
    )


def test_stages_preserve_schema_and_handle_edge_cases(spark, sample_dir):
    item = BENCHMARK.read(spark, sample_dir).first().text
    text = generate_text(1, 100)
    rewrapped = "\n".join(
        " ".join(text.split()[start : start + 10]) for start in range(0, 100, 10)
    )
    rows = [
        (-7, text),
        (-7, text),
        (-6, text),
        (-5, rewrapped),
        (-4, f"see {item}"),
        (None, "x"),
    ]
    docs = documents(
        spark, [*rows, (-3, None), (-2, ""), (-1, generate_text(2, 30_000))]
    )
    docs = docs.withColumn("n_chars", lit(None).cast("long"))
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        result = apply_stage(spark, docs, sample_dir)
        assert result.dtypes == docs.dtypes
        docs = checkpoint(result)
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    encoded_df = corpus_pipeline.encode(spark, docs, sample_dir)
    assert collect_sorted_tuples(encoded_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in (-7, -3, -2, -1)
    ]


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for filename in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_table(Path(sample_dir, filename)).slice(0, 0), tmp_path / filename
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
