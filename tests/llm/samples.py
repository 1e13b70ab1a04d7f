"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "a",
    "count",
    "score",
    "kept",
    "removed",
    "row",
    "spans",
    "line",
    "toxic",
    "x.y",
]


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame in up to three partitions, adding conflicting columns."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).coalesce(3)


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(
        f"w{n}"
        for n in random.Random(str(seed)).choices(range(vocabulary), k=num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Insert, delete or replace words at random positions in ``text``."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_deleted] = [f"new{rng.randrange(10**6)}"] * num_inserted
    return " ".join(words)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
