"""Exact duplicate detection using composable polynomial fingerprints and byte-level verification.

The fingerprint of bytes ``s`` is the sum of ``s[i] * base ** i`` modulo a prime, so the fingerprint
of a concatenation is ``h(a) + base ** len(a) * h(b)``. Chunks can therefore be hashed independently,
in any order and on any executor, then shifted by their byte offset and summed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from serieslake.llm.arrays import concat_ranges, sum_segments
from serieslake.llm.batches import Texts, map_slices
from serieslake.llm.corpus import deduplicate_by_id, select_texts
from serieslake.llm.staging import StagedTable, stage

HASH_MODULUS = (1 << 31) - 1
# Primitive roots of the prime modulus; each contributes 31 bits to the fingerprint.
HASH_BASES = (742_938_285, 950_706_376)
CHUNK_BYTES = 1 << 16
# Up to this chunk size, the sum of the polynomial terms does not overflow 64 bits.
_MAX_CHUNK_BYTES = 1 << 24
_DUPLICATES_PER_SALT = 1024


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, bases: tuple[int, ...] = HASH_BASES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Among documents with identical text, the one with the largest id is kept. Null text is treated
    as empty. ``deduplicate_by_id`` handles null and duplicate ids. Empty input returns no rows.

    Each document is compared with the canonical document for its fingerprint. Mismatches are
    regrouped under a new canonical document, so a hash collision costs an extra iteration but
    never affects correctness.
    """
    texts = deduplicate_by_id(select_texts(docs))
    pending = stage(compute_fingerprints(texts, chunk_bytes, bases))
    all_ids = pending.rows.select("doc_id")
    duplicates = all_ids.select("doc_id", col("doc_id").alias("keep_id")).limit(0)
    while pending.count:
        compared = stage(
            _compare_with_canonical(
                texts, _select_canonical_docs(pending.rows), chunk_bytes
            )
        )
        duplicates = duplicates.union(
            compared.rows.filter("same").select("doc_id", "keep_id")
        )
        pending = stage(
            compared.rows.filter("NOT same").select("doc_id", "fingerprint")
        )
    group_sizes = stage(
        duplicates.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    )
    keep_id = coalesce("keep_id", "doc_id")
    return all_ids.join(
        duplicates.join(group_sizes.lookup, "keep_id"), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def compute_fingerprints(
    texts: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    bases: tuple[int, ...] = HASH_BASES,
) -> DataFrame:
    """Return the ``fingerprint`` of each ``doc_id``: its byte length, then one hash per base.

    The result does not depend on ``chunk_bytes``. Texts longer than one chunk are split and
    repartitioned across the cluster; the rest are hashed in their input partition.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {_MAX_CHUNK_BYTES}")
    powers_by_base = {base: _modular_powers(base, chunk_bytes) for base in bases}
    hash_cols = [f"hash_{i}" for i in range(len(powers_by_base))]

    def compute_shifted_hashes(batch: pa.RecordBatch) -> list:
        chunks = Texts.of(batch["chunk"])
        lengths = np.diff(chunks.bounds)
        positions = concat_ranges(0, lengths)
        columns = [batch["doc_id"], lengths]
        for base, powers in powers_by_base.items():
            hashes = (
                sum_segments(powers[positions] * chunks.octets, chunks.bounds)
                % HASH_MODULUS
            )
            shifts = [
                pow(base, offset, HASH_MODULUS)
                for offset in batch["offset"].to_pylist()
            ]
            columns.append(hashes * shifts % HASH_MODULUS)
        return columns

    is_large = octet_length("text") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        texts.filter(is_large), chunk_bytes
    ).repartition("doc_id", "offset")
    schema = ", ".join(f"{name} long" for name in ["doc_id", "length", *hash_cols])
    chunks = _split_into_chunks(texts.filter(~is_large), chunk_bytes).union(
        large_doc_chunks
    )
    chunk_hashes = map_slices(chunks, compute_shifted_hashes, schema)
    fingerprint = array(
        F.sum("length"), *(F.sum(name) % HASH_MODULUS for name in hash_cols)
    )
    return chunk_hashes.groupBy("doc_id").agg(fingerprint.alias("fingerprint"))


def _modular_powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), HASH_MODULUS) % HASH_MODULUS]
        )
    return powers


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each ``text`` into one or more rows with a binary ``chunk`` and its ``offset``."""
    max_offset = greatest(length("text") - 1, lit(0))
    return (
        texts.withColumn("text", col("text").cast("binary"))
        .withColumn("offset", explode(sequence(lit(0), max_offset, lit(chunk_bytes))))
        .withColumn("chunk", substring("text", col("offset") + 1, chunk_bytes))
        .drop("text")
    )


def _select_canonical_docs(fingerprints: DataFrame) -> StagedTable:
    """Return documents that share a fingerprint, with their group's largest id as ``keep_id``."""
    groups = fingerprints.groupBy("fingerprint").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("members")
    )
    return stage(
        fingerprints.join(stage(groups.filter("members > 1")).lookup, "fingerprint")
    )


def _compare_with_canonical(
    texts: DataFrame, candidates: StagedTable, chunk_bytes: int
) -> DataFrame:
    """Compare each candidate with its canonical document chunk by chunk; ``same`` flags a match.

    Large groups are salted to avoid join skew, with the canonical chunks replicated to every salt.
    """
    chunks = _split_into_chunks(
        stage(texts.join(candidates.lookup, "doc_id")).rows, chunk_bytes
    )
    num_salts = ceil(col("members") / _DUPLICATES_PER_SALT)
    canonical_chunks = chunks.filter("doc_id = keep_id").select(
        "keep_id",
        "offset",
        col("chunk").alias("expected"),
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
    )
    return (
        chunks.withColumn("salt", pmod(xxhash64("doc_id"), num_salts))
        .join(canonical_chunks.hint("merge"), ["keep_id", "offset", "salt"])
        .groupBy("doc_id", "keep_id", "fingerprint")
        .agg(bool_and(col("chunk") == col("expected")).alias("same"))
    )
