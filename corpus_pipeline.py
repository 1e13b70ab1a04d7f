"""Clean raw documents and tokenize them into a training corpus.

Each stage takes ``(spark, docs, data_dir)``. All but the last preserve the input columns,
including extra ones. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
``doc_id``. Null and empty texts pass every filter and produce no tokens. Empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from serieslake.llm import tokenizer
from serieslake.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    deduplicate_by_id,
    without,
)
from serieslake.llm.decontamination import find_leaks, expand_with_long_lines
from serieslake.llm.line_duplicates import drop_repeated_lines
from serieslake.llm.near_duplicates import find_near_duplicates
from serieslake.llm.piece_model import read_model
from serieslake.llm.toxicity import fit_toxicity_model, score_toxicity
from serieslake.session import build_session, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    docs = deduplicate_by_id(docs)
    model = fit_toxicity_model(docs, LABELS.read(spark, data_dir))
    return without(docs, score_toxicity(docs, model).filter("predicted = 1"))


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one line per cluster of similar lines, dropping documents that lose all their lines."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of near duplicates."""
    docs = deduplicate_by_id(docs)
    return without(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or one of its long lines.

    Lines are matched individually because line deduplication may have removed the rest of the
    item from a document.
    """
    docs = deduplicate_by_id(docs)
    return without(
        docs, find_leaks(docs, expand_with_long_lines(BENCHMARK.read(spark, data_dir)))
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return tokenizer.encode(deduplicate_by_id(docs), read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_duplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    docs = DOCUMENTS.read(spark, data_dir)
    for name, apply_stage in STAGES:
        stage_df = apply_stage(spark, docs, data_dir)
        path = scratch_path(spark, name)
        stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
