"""Individual transformation steps from bronze to silver to gold, for inspection in isolation."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.operators import cleaning, indicators
from serieslake.schemas import SILVER_COLUMNS
from serieslake.sources.inputs import OBSERVATIONS, SNAPSHOTS

_POINT = ["snapshot_id", "position", "series_code", "source", "run_date"]


def flatten_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ingested point, with the date and value as raw strings."""
    snapshots = cleaning.deduplicate_snapshots(SNAPSHOTS.read(spark, data_dir))
    return cleaning.flatten_points(snapshots).select(*_POINT, "date_text", "value_text")


def type_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and value of every ingested point; invalid fields become null."""
    typed_points = cleaning.type_points(flatten_points(spark, data_dir))
    return typed_points.select(*_POINT, "obs_date", "value")


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested points with a non-null date and value."""
    return cleaning.valid_points(type_points(spark, data_dir))


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest point per series and date, with its snapshot ID and position."""
    candidates = cleaning.deduplicate_points(
        SNAPSHOTS.read(spark, data_dir), per=["source"]
    )
    latest_points = cleaning.dedup_observations(candidates)
    return latest_points.select(*SILVER_COLUMNS, "snapshot_id", "position")


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the calendar month to each observation."""
    return indicators.with_year_month(OBSERVATIONS.read(spark, data_dir))


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum, maximum and count per series and month."""
    return indicators.monthly_stats(OBSERVATIONS.read(spark, data_dir))


def previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statistics with the mean of the series' previous observed month."""
    return indicators.with_previous(monthly_stats(spark, data_dir))


def mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statistics with the percent change from the previous observed month."""
    return indicators.with_pct_change(previous_month(spark, data_dir))
