"""Approximate search for highly correlated profiles using locality-sensitive hashing (LSH).

Random hyperplanes (Charikar, 2002) hash profiles into buckets in several bands, so similar ones
very likely share a bucket and few others do. A task checks one *tile* (a pair of blocks of bounded
size) with one matrix product. A regular bucket is a single tile and an oversized one is split into
many; no candidate is ever dropped, and tasks emit only verified pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from serieslake.functions.numbers import dot_product
from serieslake.operators.relational import with_group_aggregates
from serieslake.session import checkpoint

_BUCKET_KEY = ["band", "signature"]
_TILE_KEY = [*_BUCKET_KEY, "left_block", "right_block"]
_TILE_COLUMNS = [*_TILE_KEY, "block", "series_code", "profile", "earlier"]


@dataclass(frozen=True)
class SimilaritySearch:
    """LSH similarity search over rows of ``series_code`` and standardised ``profile``.

    A pair exactly at ``min_correlation`` is missed with probability ``miss_rate``, and more similar
    pairs far less often. Signature length grows with the number of profiles, which keeps a typical
    bucket near ``bucket_size``. A bucket larger than ``block_size`` is treated as oversized.
    """

    min_correlation: float
    miss_rate: float = 1e-3
    bucket_size: int = 128
    block_size: int = 1024
    max_broadcast_buckets: int = 500_000
    seed: int = 0

    def pairs(self, profiles: DataFrame) -> DataFrame:
        """Return distinct matching pairs (``series_a`` < ``series_b``) with ``correlation``."""
        min_correlation = self.min_correlation

        def verify_candidates(tile: pa.Table) -> pa.Table:
            left, right, correlation = _find_correlated_pairs(tile, min_correlation)
            # Deduplicate across bands: emit a pair only from the first bucket it shares.
            is_first = np.ones(len(left), dtype=bool)
            for signatures in _to_matrix(tile["earlier"]).T:
                is_first &= signatures[left] != signatures[right]
            codes = tile["series_code"]
            arrays = [
                codes.take(left[is_first]),
                codes.take(right[is_first]),
                correlation[is_first],
            ]
            return pa.table(arrays, names=["a", "b", "correlation"])

        regular, oversized = self._by_crowding(self._buckets(profiles))
        tiles = self._tiles(regular, oversized.withColumn("settled", lit(False)))
        return tiles.applyInArrow(
            verify_candidates, "a string, b string, correlation double"
        ).select(
            least("a", "b").alias("series_a"),
            greatest("a", "b").alias("series_b"),
            "correlation",
        )

    def links(self, profiles: DataFrame) -> DataFrame:
        """Return far fewer edges ``a``-``b`` than ``pairs``, with the same connected components.

        A tile emits at most one edge per member. In an oversized bucket, members similar to a
        random pivot are marked ``settled``: they link to the pivot and are not compared with each
        other. This keeps large clusters of near-duplicates cheap to process.
        """
        min_correlation = self.min_correlation

        def build_edges(tile: pa.Table) -> pa.Table:
            left, right, _ = _find_correlated_pairs(tile, min_correlation)
            roots = _find_component_roots(len(tile), left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(tile)))
            codes = tile["series_code"]
            return pa.table(
                {"a": codes.take(non_roots), "b": codes.take(roots[non_roots])}
            )

        regular, oversized = self._by_crowding(self._buckets(profiles))
        pivot = (
            F.min,
            struct(xxhash64("series_code", "band"), "series_code", "profile"),
        )
        pivot_corr = dot_product(col("profile"), col("pivot.profile")) / array_size(
            "profile"
        )
        oversized = checkpoint(
            with_group_aggregates(oversized, _BUCKET_KEY, "series_code", pivot=pivot)
            .withColumn("settled", pivot_corr >= min_correlation)
            .withColumn("pivot", col("pivot.series_code"))
        )
        tile_edges = self._tiles(regular, oversized).applyInArrow(
            build_edges, "a string, b string"
        )
        return tile_edges.union(
            oversized.where("settled").select("series_code", "pivot")
        )

    def shape(self, profile_count: int) -> tuple[int, int]:
        """Return the bits per signature and the number of bands for ``profile_count`` profiles."""
        bits = max(1, math.ceil(math.log2(max(profile_count, 1) / self.bucket_size)))
        collision_prob = (1 - math.acos(self.min_correlation) / math.pi) ** bits
        if collision_prob >= 1:
            return bits, 1
        return bits, math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def _buckets(self, profiles: DataFrame) -> DataFrame:
        """Return one row per profile and band, with its ``signature`` and the ``earlier`` ones."""
        profiles = checkpoint(profiles)
        bits, bands = self.shape(profiles.count())
        seed = self.seed

        @pandas_udf("array<bigint>")
        def compute_signatures(batch: pd.Series) -> pd.Series:
            vectors = np.stack(batch.to_numpy())
            hyperplanes = np.random.RandomState(seed).normal(
                size=(vectors.shape[1], bands * bits)
            )
            sign_bits = (vectors @ hyperplanes > 0).reshape(len(vectors), bands, bits)
            return pd.Series(list(sign_bits @ (1 << np.arange(bits))))

        return (
            checkpoint(profiles.withColumn("signatures", compute_signatures("profile")))
            .select("*", posexplode("signatures").alias(*_BUCKET_KEY))
            .withColumn("earlier", F.slice("signatures", 1, col("band")))
            .drop("signatures")
        )

    def _by_crowding(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``members`` into rows in regular buckets and rows in oversized buckets.

        If there are too many oversized buckets to broadcast, all buckets are treated as oversized.
        This requires more shuffles but gives the same result.
        """
        sizes = members.groupBy(*_BUCKET_KEY).count()
        oversized_buckets = checkpoint(
            sizes.where(col("count") > self.block_size).drop("count")
        )
        oversized_count = oversized_buckets.count()
        empty = members.where("false")
        if oversized_count == 0:
            return members, empty
        if oversized_count > self.max_broadcast_buckets:
            return empty, members
        keys = broadcast(oversized_buckets)
        return members.join(keys, _BUCKET_KEY, "left_anti"), members.join(
            keys, _BUCKET_KEY, "left_semi"
        )

    def _tiles(self, regular: DataFrame, oversized: DataFrame) -> GroupedData:
        """Hash-partition oversized buckets into blocks and group by each block pair to compare.

        Open (not ``settled``) members fill the first blocks and settled ones the rest. An open
        block is paired with every block, including itself; a settled block only with open ones.
        """
        is_settled = col("settled")
        with_counts = with_group_aggregates(
            oversized,
            _BUCKET_KEY,
            "series_code",
            open_count=(F.sum, (~is_settled).cast("int")),
            settled_count=(F.sum, is_settled.cast("int")),
        )
        open_blocks = ceil(col("open_count") / self.block_size)
        settled_blocks = ceil(col("settled_count") / self.block_size)
        series_hash = xxhash64("series_code")
        block = when(
            is_settled, open_blocks + pmod(series_hash, settled_blocks)
        ).otherwise(pmod(series_hash, open_blocks))
        partner_count = when(is_settled, open_blocks).otherwise(
            open_blocks + settled_blocks
        )
        split = (
            with_counts.where(col("open_count") > 0)
            .withColumn("block", block)
            .withColumn("partner", explode(sequence(lit(0), partner_count - 1)))
            .withColumn("left_block", least("block", "partner"))
            .withColumn("right_block", greatest("block", "partner"))
        )
        unsplit = regular.selectExpr(
            "*", "0 AS block", "0 AS left_block", "0 AS right_block"
        )
        return (
            unsplit.select(_TILE_COLUMNS)
            .union(split.select(_TILE_COLUMNS))
            .groupBy(_TILE_KEY)
        )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    flat = lists.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(lists), len(flat) // len(lists))


def _find_correlated_pairs(
    tile: pa.Table, min_correlation: float
) -> tuple[np.ndarray, ...]:
    """Return row indices and correlations of the matching pairs between a tile's two blocks."""
    vectors = _to_matrix(tile["profile"])
    block = tile["block"].to_numpy()
    left_block = tile["left_block"][0].as_py()
    right_block = tile["right_block"][0].as_py()
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)
    correlations = (vectors[left] / vectors.shape[1]) @ vectors[right].T
    rows, columns = np.nonzero(correlations >= min_correlation)
    if left_block == right_block:
        rows, columns = rows[rows < columns], columns[rows < columns]
    return left[rows], right[columns], np.minimum(correlations[rows, columns], 1.0)


def _find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's connected component over edges ``left``-``right``."""
    roots = np.arange(node_count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
