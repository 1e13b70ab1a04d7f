"""Repair silver and gold after snapshots are removed from bronze.

A merge can only insert and update. When a snapshot is replaced or rolled back, the points it
superseded apply again, so the affected series are rebuilt from bronze.
"""

import dataclasses
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence, when

from serieslake.functions.dates import month_number
from serieslake.operators import changes, cleaning, indicators
from serieslake.plans import upsert
from serieslake.schemas import MONTH_KEY, OBSERVATION_KEY
from serieslake.session import checkpoint
from serieslake.sources.lake import BRONZE, Lake

ROLLED_BACK_SNAPSHOTS = dataclasses.replace(
    BRONZE, name="set_aside", key=[*BRONZE.key, "snapshot_id"]
)

# Number of salt values used to spread one series' run months across tasks.
_SALTS = 12


def apply_landed_snapshots(snapshots: DataFrame, lake: Lake) -> None:
    """Update silver and gold from ``snapshots`` already written to bronze.

    The snapshots may have replaced earlier ones. The result matches a full rebuild.
    """
    latest_points = checkpoint(cleaning.winning_points(snapshots))
    lake.silver.recover()
    if lake.silver.has_data():
        bronze_keys = checkpoint(snapshots.select(*BRONZE.key).distinct())
        stored = lake.silver.read_series(bronze_keys).join(
            bronze_keys, list(BRONZE.key), "left_semi"
        )
        stale_series = checkpoint(
            changes.unsupported(stored, latest_points).select("series_code").distinct()
        )
        if not stale_series.isEmpty():
            _replace_series_in_layers(
                lake, stale_series, *_recompute_layers(lake, stale_series)
            )
            latest_points = latest_points.join(stale_series, "series_code", "left_anti")
    upsert.merge_latest_points(latest_points, lake.silver, lake.gold)


def roll_back(lake: Lake, source: str, first_run: date, last_run: date) -> DataFrame:
    """Roll back all snapshots of ``source`` from ``first_run`` to ``last_run``, inclusive.

    The snapshots move to the ``set_aside`` table. Returns each affected observation with its
    ``old_value``, its replacement value and its recomputed monthly metrics. ``action`` is
    ``deleted``, ``restored`` (value changed) or ``confirmed`` (value unchanged).

    Silver identifies the rows still to repair and is written last, so a rerun completes the work.
    """
    should_roll_back = col("source").eqNullSafe(source) & col("run_date").between(
        first_run, last_run
    )
    for table in (lake.bronze, lake.silver):
        table.recover()
    snapshots = checkpoint(lake.bronze.required().read().filter(should_roll_back))
    lake.table(ROLLED_BACK_SNAPSHOTS).upsert(snapshots)
    lake.bronze.merge(snapshots, lambda stored, _: stored.filter(~should_roll_back))

    affected = lake.silver.required().read().filter(should_roll_back)
    affected = checkpoint(
        affected.select(*OBSERVATION_KEY, col("value").alias("old_value"))
    )
    silver, gold = _recompute_layers(lake, affected)
    _replace_series_in_layers(lake, affected, silver, gold)
    action = (
        when(col("value").isNull(), "deleted")
        .when(col("value") == col("old_value"), "confirmed")
        .otherwise("restored")
    )
    observations = indicators.with_year_month(
        affected.join(silver, OBSERVATION_KEY, "left")
    )
    return observations.join(gold, MONTH_KEY, "left").select(
        *affected.columns,
        "value",
        "run_date",
        action.alias("action"),
        "avg_value",
        "obs_count",
        "mom_pct",
    )


def _recompute_layers(lake: Lake, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recompute the silver and gold rows of the given series from bronze."""
    silver = checkpoint(cleaning.winning_points(_read_series_snapshots(lake, series)))
    return silver, checkpoint(indicators.to_gold(silver))


def _read_series_snapshots(lake: Lake, series: DataFrame) -> DataFrame:
    """Read the snapshots of the given series, co-located by series and run month.

    The salted join's shuffle co-locates duplicate points, and a hash join avoids sorting arrays.
    """
    codes = series.select("series_code").distinct()
    salted_codes = codes.withColumn("salt", explode(sequence(lit(0), lit(_SALTS - 1))))
    salt = coalesce(pmod(month_number("run_date"), lit(_SALTS)), lit(0))
    stored = lake.bronze.read_buckets(codes).withColumn("salt", salt)
    return stored.join(
        salted_codes.hint("shuffle_hash"), salted_codes.columns, "left_semi"
    ).drop("salt")


def _replace_series_in_layers(
    lake: Lake, series: DataFrame, silver: DataFrame, gold: DataFrame
) -> None:
    lake.gold.replace_series(series, gold)
    lake.silver.replace_series(series, silver)
