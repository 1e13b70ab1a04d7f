"""MinHash and exact Jaccard similarity of character shingles, using only DataFrame functions."""

import random
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    expr,
    flatten,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from serieslake.llm.linking import PARITY_WORDS, JaccardVerifier

# Shingles are sliced from UTF-32, whose fixed width allows constant-time character access.
_BYTES_PER_CHAR = 4
# One column per shingle in an exploded row. Batching amortizes the aggregation's group lookup.
# The count is a power of two, so a row's start and an offset within it have no bits in common.
_HASH_COLUMNS = [f"hash_{offset}" for offset in range(16)]
_VALUE_BITS = 52
_NUM_DONOR_BINS = 3
# Sentinel between two lines' hashes. Colliding with it is no likelier than any hash collision.
_SET_SEPARATOR = 2**63 - 1


def compute_minhash_bands(
    lines: DataFrame, width: int, bands: int, band_size: int
) -> DataFrame:
    """Replace ``text`` with its LSH ``bands``. The other columns must uniquely identify each line.

    Uses one-permutation MinHash: shingles are binned by hash, and each bin keeps its minimum.
    An empty bin is densified from its first non-empty donor bin. Bands that remain entirely
    empty, as happens with very short lines, are omitted.
    """
    num_bins = bands * band_size
    key_columns = lines.drop("text").columns
    # The bin index sits above the value bits. XORing it with a bin's index sorts that bin first.
    binned = {
        name: shiftrightunsigned(name, 64 - _VALUE_BITS) * num_bins
        for name in _HASH_COLUMNS
    }
    occupied_mask = expr(
        " | ".join(f"(1L << int({name} >> {_VALUE_BITS}))" for name in _HASH_COLUMNS)
    )

    def min_hash_in_bin(bin_index: int) -> Column:
        xor_terms = ", ".join(
            f"{name} ^ {bin_index << _VALUE_BITS}L" for name in _HASH_COLUMNS
        )
        return expr(
            f"min(if((occupied & (1L << {bin_index})) = 0, NULL, least({xor_terms})))"
        )

    bin_columns = [f"bin_{index}" for index in range(num_bins)]
    rng = random.Random(0)
    bin_minima = (
        min_hash_in_bin(index).alias(name) for index, name in enumerate(bin_columns)
    )
    densified = [
        coalesce(name, *rng.choices(bin_columns, k=_NUM_DONOR_BINS))
        for name in bin_columns
    ]
    # xxhash64 ignores null inputs, so every empty band maps to bucket 0.
    buckets = (
        xxhash64(lit(band), *densified[band::bands]).bitwiseXOR(xxhash64(lit(band)))
        for band in range(bands)
    )
    return (
        _hash_shingles(lines, width)
        .withColumns(binned)
        .withColumn("occupied", occupied_mask)
        .groupBy(*key_columns)
        .agg(*bin_minima)
        .select(*key_columns, array_remove(array(*buckets), 0).alias("bands"))
    )


def exact_jaccard(threshold: float, width: int) -> JaccardVerifier:
    """Build a verifier that compares lines by their full shingle sets."""
    return JaccardVerifier(
        threshold,
        partial(_compute_overlaps, width=width),
        partial(_compute_parity_sketches, width=width),
    )


def _hash_shingles(lines: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into rows of shingle hashes, one hash per column in ``_HASH_COLUMNS``.

    The last row is padded with the last shingle. A higher-order function over positions would be
    more concise, but Spark interprets lambdas, at six times the cost of this generated code.
    """
    shingle_bytes = width * _BYTES_PER_CHAR
    stride = len(_HASH_COLUMNS) * _BYTES_PER_CHAR
    hash_exprs = (
        f"xxhash64(substring(chars, least(start | {offset * _BYTES_PER_CHAR}, last), {shingle_bytes})) AS {name}"
        for offset, name in enumerate(_HASH_COLUMNS)
    )
    return (
        lines.withColumn("chars", encode("text", "UTF-32"))
        .withColumn("last", greatest(length("chars") - shingle_bytes + 1, lit(1)))
        .withColumn("start", explode(sequence(lit(1), "last", lit(stride))))
        .selectExpr(*lines.drop("text").columns, *hash_exprs)
    )


def _hash_shingles_to_arrays(lines: DataFrame, width: int) -> DataFrame:
    """Apply ``_hash_shingles`` and pack each row into a ``hashes`` array for ``collect_list``."""
    hashed = _hash_shingles(lines, width)
    return hashed.withColumn("hashes", array(*_HASH_COLUMNS)).drop(*_HASH_COLUMNS)


def _compute_overlaps(pairs: DataFrame, width: int) -> DataFrame:
    """Compute the intersection and union sizes of each pair's shingle sets.

    ``array_distinct`` preserves order, so the separator's position gives the first set's size.
    """
    sides = pairs.select(
        "a", "b", posexplode(array("text_a", "text_b")).alias("side", "text")
    )
    hashes_a, hashes_b = (
        flatten(collect_list(when(col("side") == side, col("hashes"))))
        for side in (0, 1)
    )
    combined_hashes = array_distinct(
        concat(hashes_a, array(lit(_SET_SEPARATOR)), hashes_b)
    )
    union_size = size("both") - 1
    size_a = array_position("both", _SET_SEPARATOR) - 1
    return (
        _hash_shingles_to_arrays(sides, width)
        .groupBy("a", "b")
        .agg(
            combined_hashes.alias("both"),
            size(array_distinct(hashes_b)).alias("size_b"),
        )
        .withColumns(
            {"union": union_size, "intersection": size_a + col("size_b") - union_size}
        )
    )


def _compute_parity_sketches(texts: DataFrame, width: int) -> DataFrame:
    hashed = _hash_shingles_to_arrays(texts.repartition("id"), width)
    distinct_hashes = array_distinct(flatten(collect_list("hashes")))
    shingle_sets = hashed.groupBy("id").agg(distinct_hashes.alias("hashes"))
    sketch_words = (
        shingle_sets.select("id", explode("hashes").alias("hash"))
        .groupBy("id", expr(f"pmod(hash >> 6, {PARITY_WORDS}) AS word"))
        .agg(count("*").alias("size"), expr("bit_xor(1L << int(hash & 63)) AS bits"))
    )
    parity_exprs = (
        f"bit_or(if(word = {n}, bits, 0L)) AS parity_{n}" for n in range(PARITY_WORDS)
    )
    return sketch_words.groupBy("id").agg(
        F.sum("size").alias("size"), *map(expr, parity_exprs)
    )
