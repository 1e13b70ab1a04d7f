"""Materialize intermediate tables that survive executor loss, and record their size."""

import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from serieslake.session import checkpoint, release_unused, scratch_path

BROADCAST_SETTING = "spark.serieslake.llm.broadcastBytes"
_BROADCAST_BYTES = 32 << 20
_SLOT_BYTES = 8
_LEAST_PARTITION_BYTES = 2 << 20
_LONG_STEP_SECONDS = 1
# Maximum number of 64-bit words in a Bloom filter, stored one per row (3 MB in total).
_FILTER_WORDS = 1 << 17


@dataclass(frozen=True)
class StagedTable:
    """A table in shared storage, with its row count and in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def lookup(self) -> DataFrame:
        """The rows with a join hint: broadcast if their measured size is within the threshold.

        Larger tables use a sort-merge join. Because they are read directly from storage, Spark can
        split partitions skewed by a hot key.
        """
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(_BROADCAST_BYTES)
        )
        return (
            broadcast(self.rows) if self.size <= int(limit) else self.rows.hint("merge")
        )

    def matches(self, large_df: DataFrame, *keys: str) -> DataFrame:
        """Inner join with a much larger table in which few rows have a match.

        The staged rows are never broadcast, because narrow rows take several times their size in a
        hash table. A fixed-size Bloom filter is broadcast instead, and only rows that pass it are
        shuffled. More keys increase the false positive rate but not memory usage.
        """
        key_hash = xxhash64(*keys)
        word = shiftright(key_hash, 12).bitwiseAND(_FILTER_WORDS - 1)
        positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        bit_a, bit_b = (
            call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
        )
        mask = bit_a.bitwiseOR(bit_b)
        bloom_filter = (
            self.rows.groupBy(word).agg(bit_or(mask)).toDF("filter_word", "filter_bits")
        )
        might_match = (word == col("filter_word")) & (
            mask.bitwiseAND(col("filter_bits")) == mask
        )
        candidates = large_df.join(broadcast(bloom_filter), might_match).drop(
            *bloom_filter.columns
        )
        return candidates.join(self.rows.hint("merge"), list(keys))


def stage(rows: DataFrame) -> StagedTable:
    """Checkpoint ``rows`` to shared storage, measuring row count and size in the same pass.

    Small results are coalesced so that few tasks read them back. After a long-running step, shuffle
    files and broadcasts that are no longer needed are released.
    """
    return _stage(rows, checkpoint)


def stage_to_parquet(rows: DataFrame) -> StagedTable:
    """Like ``stage``, but materialize as Parquet files. Use this in iterative algorithms.

    A checkpoint inherits Spark's size estimate for its plan, and a join's estimate is the product
    of its inputs' estimates. Repeatedly joining checkpoints therefore doubles the number of digits
    in the estimate each time, until it exhausts the heap. Parquet scans are estimated by file size.
    """
    return _stage(rows, _materialize_as_parquet)


def _materialize_as_parquet(rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _stage(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> StagedTable:
    field_bytes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    total_bytes = coalesce(
        F.sum(sum(field_bytes, lit(_SLOT_BYTES).cast("long"))), lit(0)
    )
    metrics = Observation()
    start_time = time.monotonic()
    staged = materialize(
        rows.observe(metrics, F.count("*").alias("count"), total_bytes.alias("size"))
    )
    count = metrics.get["count"]
    size = metrics.get["size"]
    if time.monotonic() - start_time > _LONG_STEP_SECONDS:
        release_unused(rows.sparkSession)
    # Avoid coalescing to a single partition, or Spark would run all downstream steps in one task.
    return StagedTable(staged.coalesce(2 + size // _LEAST_PARTITION_BYTES), count, size)


def broadcast_threshold(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Set the broadcast threshold for joins built in this context, unless already configured.

    A broadcast takes several times its measured size, both while being built and as a hash table.
    """
    return preferring(spark, BROADCAST_SETTING, str(size))


@contextmanager
def preferring(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    slot = lit(_SLOT_BYTES).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return 2 * slot + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            2 * slot,
        )
    if not isinstance(kind, ArrayType):
        return slot
    if isinstance(kind.elementType, NumericType):
        return slot * (3 + coalesce(array_size(value), lit(0)))
    total_bytes = aggregate(
        value, 3 * slot, lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType)
    )
    return coalesce(total_bytes, slot)
