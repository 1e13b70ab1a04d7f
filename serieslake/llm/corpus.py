"""Corpus input tables and helpers for deduplicating and filtering documents by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, to_json

from serieslake.llm.staging import StagedTable, stage
from serieslake.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
LABELS = InputTable("labels", "doc_id long, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id long, text string")
PAGES = InputTable("pages", "page_id long, url string, html string")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    Only ids are shuffled to detect duplicates.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = stage(
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.count:
        return valid_docs
    row = col("row")
    duplicates = valid_docs.select("doc_id", struct("*").alias("row")).join(
        duplicate_ids.lookup, "doc_id"
    )
    max_row = max_by(row, struct(row["text"], to_json(row))).alias("row")
    return _exclude_ids(valid_docs, duplicate_ids).union(
        duplicates.groupBy("doc_id").agg(max_row).select("row.*")
    )


def without(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected_docs`` on ``doc_id``, preserving all columns."""
    return _exclude_ids(docs, stage(rejected_docs.select("doc_id")))


def _exclude_ids(docs: DataFrame, ids: StagedTable) -> DataFrame:
    return docs.alias("d").join(
        ids.lookup.alias("i"), expr("d.doc_id = i.doc_id"), "left_anti"
    )
