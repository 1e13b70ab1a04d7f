"""Connected components of similar sets from MinHash buckets, without materializing all pairs.

1. Compare each bucket member with one representative, the hub. This merges most of a
   near-duplicate cluster at a cost linear in its size.
2. Only members still outside their hub's component can add edges. Join them to the rest of their
   bucket in bounded-size tiles, using a parity sketch in the join condition to prune nearly all
   dissimilar pairs. Verify the few remaining pairs exactly.

Bucket sizes are never capped, and the result matches an all-pairs comparison within each bucket.
All steps are DataFrame operations.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from serieslake.llm import union_find
from serieslake.llm.staging import StagedTable, preferring, stage

TILE_SIZE = 512
# A much larger value would make Spark's generated join code too long for the JVM to compile.
PARITY_WORDS = 24

_TILE_KEY = ["bucket", "strays_strip", "crowd_strip"]
_TWO_LEVEL_AGG_CONF = "spark.sql.codegen.aggregate.map.twolevel.enabled"


@dataclass(frozen=True)
class JaccardVerifier:
    """The Jaccard similarity threshold and the functions used to compare shingle sets.

    ``overlaps`` maps rows of ``a``, ``b``, ``text_a`` and ``text_b`` to ``a``, ``b`` and the sizes
    of the sets' ``intersection`` and ``union``. ``parities`` maps rows of ``id`` and ``text`` to
    ``id``, the set's ``size``, and the sketch columns ``parity_0``, ``parity_1`` and so on, in
    which each shingle toggles one bit selected by its hash.
    """

    threshold: float
    overlaps: Callable[[DataFrame], DataFrame]
    parities: Callable[[DataFrame], DataFrame]

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def reached(self, intersection: Column, union: Column) -> Column:
        """Check whether the similarity meets the threshold, using exact arithmetic so ties pass."""
        return self.allows(union - intersection, union + intersection)

    def allows(self, diff_size: Column, total_size: Column) -> Column:
        """Check the threshold given two sets' symmetric difference size and their summed sizes."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        # These integers stay below 2 ** 53, so doubles are exact and need no overflow check.
        return diff_size.cast("double") * (denominator + numerator) <= total_size.cast(
            "double"
        ) * (denominator - numerator)


@dataclass(frozen=True)
class Candidates:
    """The ``members`` (bucket, id, crowd) of shared LSH buckets, and their ``ids`` (id, reach).

    ``crowd`` is the bucket size, and ``reach`` is the total size of an id's shared buckets.
    """

    members: StagedTable
    ids: StagedTable

    @classmethod
    def of(cls, signatures: DataFrame) -> "Candidates":
        """Build candidates from rows of ``id`` and ``bands``, an array with one bucket per band."""
        exploded = signatures.select("id", explode("bands").alias("bucket"))
        bucket_sizes = exploded.groupBy("bucket").agg(count("*").alias("crowd"))
        # Nearly all bucket keys are unique, so the first-level aggregate hash map would rarely hit.
        with preferring(exploded.sparkSession, _TWO_LEVEL_AGG_CONF, "false"):
            shared_buckets = stage(bucket_sizes.filter("crowd > 1"))
        members = stage(shared_buckets.matches(exploded, "bucket"))
        return cls(
            members,
            stage(members.rows.groupBy("id").agg(F.sum("crowd").alias("reach"))),
        )

    def components(
        self, texts: DataFrame, verifier: JaccardVerifier, tile_side: int = TILE_SIZE
    ) -> StagedTable:
        """Build the union-find forest of verified pairs from each ``id``'s staged ``text``."""

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            pair_rows = stage(pairs.distinct()).rows
            for side in "ab":
                pair_rows = pair_rows.join(
                    texts.toDF(side, f"text_{side}").hint("merge"), side
                )
            overlaps = verifier.overlaps(pair_rows)
            return overlaps.filter(
                verifier.reached(overlaps["intersection"], overlaps["union"])
            )

        texts = texts.select("id", "text")
        hub_edges = self._spokes()
        forest = union_find.union(
            verify_pairs(hub_edges.select("hub", "id").toDF("a", "b"))
        )
        unresolved = _find_unresolved_bucket_edges(hub_edges, forest)
        if not unresolved.count:
            return forest
        buckets = stage(
            unresolved.rows.groupBy("id").agg(collect_list("bucket").alias("buckets"))
        )
        sketches = verifier.parities(texts.join(buckets.lookup, "id", "left_semi"))
        with_sketches = unresolved.rows.join(
            stage(sketches.join(buckets.lookup, "id")).lookup, "id"
        )
        return union_find.union(
            verify_pairs(_generate_candidate_pairs(with_sketches, verifier, tile_side)),
            forest,
        )

    def _spokes(self) -> DataFrame:
        """Pair each non-hub member with its bucket's ``hub``.

        The hub is the member with the largest total bucket size across all bands. It tends to be
        the centre of its cluster, and the same in every band.
        """
        with_reach = self.members.rows.join(self.ids.lookup, "id")
        hubs = with_reach.groupBy("bucket").agg(
            F.max(struct("reach", "id"))["id"].alias("hub")
        )
        return self.members.rows.join(stage(hubs).lookup, "bucket").filter("id != hub")


def _find_unresolved_bucket_edges(
    hub_edges: DataFrame, forest: StagedTable
) -> StagedTable:
    """Return the hub edges of buckets with members outside the hub's component (``strays``)."""
    labelled = union_find.find(
        hub_edges.filter("crowd > 2"), forest, component="id", hub_component="hub"
    )
    labelled = labelled.withColumn("stray", col("component") != col("hub_component"))
    unresolved = stage(
        labelled.filter("stray").groupBy("bucket").agg(count("*").alias("strays"))
    )
    return stage(
        labelled.drop("hub", "hub_component").join(unresolved.lookup, "bucket")
    )


def _generate_candidate_pairs(
    members: DataFrame, verifier: JaccardVerifier, tile_side: int
) -> DataFrame:
    """Pair unmatched (``stray``) members with those of other components, pruning by parity sketch.

    Shared shingles toggle the same bits, so the Hamming distance between two sketches is a lower
    bound on the sets' symmetric difference. Each pair is emitted only by its lowest shared bucket.
    """

    def assign_tiles(df: DataFrame, salted: str, replicated: str) -> DataFrame:
        num_strips = {
            name: ceil(col(name) / tile_side) for name in (salted, replicated)
        }
        df = df.withColumn(f"{salted}_strip", pmod(xxhash64("id"), num_strips[salted]))
        df = df.withColumn(
            f"{replicated}_strip", explode(sequence(lit(0), num_strips[replicated] - 1))
        )
        # Tiles are already bounded. Repartition explicitly so neither join side is split again.
        return df.repartition(*_TILE_KEY)

    parity_columns = [name for name in members.columns if name.startswith("parity_")]
    # No value is null or large. Encoding that in the schema avoids per-pair null/overflow checks.
    members = members.fillna(0, parity_columns).withColumn(
        "size", col("size").cast("double")
    )
    unmatched = assign_tiles(members.filter("stray"), "strays", "crowd").alias("x")
    all_members = assign_tiles(members, "crowd", "strays").alias("y")
    hamming = sum(
        expr(f"double(bit_count(x.{name} ^ y.{name}))") for name in parity_columns
    )
    min_diff_size = greatest(hamming, F.abs(col("x.size") - col("y.size")))
    # A single condition makes the predicates evaluate in this order, cheapest first.
    is_candidate = (
        expr("x.component != y.component AND (x.id < y.id OR NOT y.stray)")
        & verifier.allows(min_diff_size, col("x.size") + col("y.size"))
        & expr("bucket = array_min(array_intersect(x.buckets, y.buckets))")
    )
    pairs = unmatched.join(all_members.hint("merge"), _TILE_KEY).filter(is_candidate)
    return pairs.select(col("x.id").alias("a"), col("y.id").alias("b"))
