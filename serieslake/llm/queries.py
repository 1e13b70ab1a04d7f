"""Queries that run the corpus operators with default parameters on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    sha2,
    sort_array,
)

from serieslake.llm import tokenizer
from serieslake.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    deduplicate_by_id,
    select_texts,
)
from serieslake.llm.decontamination import flag_contamination
from serieslake.llm.exact_duplicates import find_exact_duplicates
from serieslake.llm.language import fit_language_model, identify_languages
from serieslake.llm.licenses import scan_licenses
from serieslake.llm.line_duplicates import dedup_lines
from serieslake.llm.near_duplicates import find_near_duplicates
from serieslake.llm.piece_model import read_model
from serieslake.llm.repeated_passages import remove_repeated_passages
from serieslake.llm.toxicity import fit_toxicity_model, score_toxicity


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component and mark the lowest id in each as kept."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag toxic sentences, holding out 20% from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _is_held_out(0, of=5)
    model = fit_toxicity_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted", "offending"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the result's digest."""
    deduped = remove_repeated_passages(DOCUMENTS.read(spark, data_dir))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to its text."""
    return tokenizer.encode(DOCUMENTS.read(spark, data_dir), read_model(model_path))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest, and the retained id and size of its duplicate group."""
    docs = deduplicate_by_id(select_texts(DOCUMENTS.read(spark, data_dir)))
    digests = docs.select("doc_id", sha2("text", 256).alias("text_sha256"))
    return find_exact_duplicates(docs).join(digests, "doc_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions, detected licences and best match score."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        array_size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _join_distinct_labels(col("mentions.label")).alias("base_labels"),
        _join_distinct_labels(concat("mentions.label", "notices.label")).alias(
            "labels"
        ),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains, verbatim or lightly edited."""
    return flag_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduped = dedup_lines(DOCUMENTS.read(spark, data_dir))
    n_removed = array_size("removed").cast("long").alias("n_removed")
    return deduped.select("doc_id", "n_lines", n_removed, "text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _is_held_out(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def _is_held_out(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
