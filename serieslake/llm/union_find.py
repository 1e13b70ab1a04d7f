"""Union-find over DataFrames.

A forest is a table of ``id`` and ``root`` in which every id points directly to the minimum id in
its set. Roots and singletons have no row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from serieslake.llm.staging import StagedTable, stage_to_parquet

_LINKS_PER_TASK = 500_000


def find(df: DataFrame, forest: StagedTable, **root_columns: str) -> DataFrame:
    """Look up roots in ``forest``. Each keyword maps an output column to an input id column."""
    for output_col, id_col in root_columns.items():
        root_lookup = forest.lookup.toDF(id_col, "found_root")
        df = df.join(root_lookup, id_col, "left")
        df = df.withColumn(output_col, coalesce("found_root", id_col)).drop(
            "found_root"
        )
    return df


def union(edges: DataFrame, forest: StagedTable | None = None) -> StagedTable:
    """Merge the sets containing ``a`` and ``b`` for every edge, and return the resulting forest.

    Each round hooks every root to its smallest neighbor, compresses the new paths and relabels the
    edges with the new roots. Two rounds at least halve the number of sets that still have edges.
    Only minima are aggregated, so no task has to hold all members of a set.
    """
    pending = stage_to_parquet(
        _normalize_edges(find(edges, forest, a="a", b="b") if forest else edges)
    )
    forest = forest or StagedTable(pending.rows.limit(0), 0, 0)
    while pending.count:
        n_partitions = 1 + (pending.count + forest.count) // _LINKS_PER_TASK
        active_edges = pending.rows.coalesce(n_partitions)
        min_neighbors = active_edges.groupBy("id").agg(F.min("root").alias("root"))
        new_roots = _compress_paths(
            stage_to_parquet(min_neighbors.coalesce(n_partitions))
        )
        if forest.count:
            relabeled = find(forest.rows, new_roots, root="root").select("id", "root")
            forest = stage_to_parquet(
                relabeled.union(new_roots.rows).coalesce(n_partitions)
            )
        else:
            forest = new_roots
        if new_roots.count == pending.count:
            break
        remaining = find(active_edges.toDF("a", "b"), new_roots, a="a", b="b")
        pending = stage_to_parquet(_normalize_edges(remaining).coalesce(n_partitions))
    return forest


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger id to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest("a", "b").alias("id"), least("a", "b").alias("root")
    return edges.filter("a != b").select(*endpoints).distinct()


def _compress_paths(parents: StagedTable) -> StagedTable:
    """Apply pointer jumping until every id points to its root. Each pass halves path lengths."""
    while not parents.rows.join(parents.lookup.toDF("root", "above"), "root").isEmpty():
        parents = stage_to_parquet(
            find(parents.rows, parents, root="root").select("id", "root")
        )
    return parents
