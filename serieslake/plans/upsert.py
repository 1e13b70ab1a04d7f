"""Upsert a batch of snapshots into the silver and gold tables without rescanning bronze.

Only the series in the batch are joined, and only partitions with changed rows are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from serieslake.operators import changes, cleaning
from serieslake.schemas import OBSERVATION_KEY, SILVER_COLUMNS
from serieslake.session import checkpoint
from serieslake.sources.table import Table


def merge_into_silver(batch: DataFrame, silver: Table) -> DataFrame:
    """Deduplicate ``batch``, merge it into silver and return the ``action`` taken on each point."""
    merged = _merge_affected_partitions(cleaning.winning_points(batch), silver)
    silver.upsert(merged.filter("differs"))
    return merged.filter(col("action") != "kept").select(*OBSERVATION_KEY, "action")


def upsert_silver(batch: DataFrame, silver: Table) -> DataFrame:
    """Merge ``batch`` into silver and return the full table, with each row's ``action``."""
    actions = merge_into_silver(batch, silver)
    return (
        silver.read()
        .join(actions, OBSERVATION_KEY, "left")
        .select(*SILVER_COLUMNS, coalesce("action", lit("kept")).alias("action"))
    )


def upsert_layers(batch: DataFrame, silver: Table, gold: Table) -> DataFrame:
    """Merge ``batch`` into silver and gold, and return the restated months."""
    return merge_latest_points(cleaning.winning_points(batch), silver, gold)


def merge_latest_points(
    latest_points: DataFrame, silver: Table, gold: Table
) -> DataFrame:
    """Merge already deduplicated points into silver and gold, and return the restated months.

    Gold is written first so that a retry recomputes the same months. If silver were written first
    and the job then failed, the retry would detect no changes and leave gold stale.
    """
    merged = _merge_affected_partitions(latest_points, silver)
    gold.recover()
    affected = gold.read_series(merged.filter(changes.is_value_changed()))
    months = changes.restate_months(affected, changes.recompute_changed_months(merged))
    restated = checkpoint(months.filter(col("reason").isNotNull()))
    gold.upsert(restated)
    silver.upsert(merged.filter("differs"))
    return restated


def _merge_affected_partitions(latest_points: DataFrame, silver: Table) -> DataFrame:
    """Merge ``latest_points`` with silver rows for the same series in the affected partitions."""
    silver.recover()
    if not silver.has_data():
        return checkpoint(changes.merge_observations(silver.read(), latest_points))
    latest_points = checkpoint(latest_points)
    series_codes = latest_points.select("series_code").distinct()
    existing = silver.read_near(latest_points).join(
        series_codes, "series_code", "left_semi"
    )
    return checkpoint(changes.merge_observations(existing, latest_points))
