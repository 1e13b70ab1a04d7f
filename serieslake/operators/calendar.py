"""Estimate the next release date of each series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    last_day,
    lit,
    months_between,
    next_day,
    weekday,
    when,
)

from serieslake.functions.numbers import lower_median
from serieslake.operators.cleaning import deduplicate_points
from serieslake.operators.relational import scalar_aggregate
from serieslake.operators.revisions import first_run_dates
from serieslake.operators.series import series_date_window
from serieslake.schemas import OBSERVATION_KEY

_MIN_MONTH_DAYS = 28
_MEAN_MONTH_DAYS = 30.4375
_SATURDAY = 5


def release_calendar(bronze: DataFrame, stopped_after_days: int = 180) -> DataFrame:
    """Return ``latest_date``, ``next_date``, ``due_on`` and ``status`` per series in ``bronze``.

    The next date is the latest date plus the median gap between all valid dates. The gap is applied
    in calendar months if the series mostly falls on the same day of the month, and weekends are
    skipped for weekday-only series. The due date adds the median lag from observation date to first
    ingestion, excluding dates loaded by the series' first run, whose true lag is unknown.
    Future-dated points are ignored.

    ``days_overdue`` is measured at the latest run across all series. The status is ``on_time`` or
    ``overdue``, or ``stopped`` if overdue with no observation within ``stopped_after_days``. A
    series with a single date is ``stopped`` or ``unknown``, and one with no dates is ``no_data``.
    """
    gap = col("gap_days")
    last_run = col("last_run")
    is_stale = datediff(last_run, "latest_date") > stopped_after_days
    status = (
        when(col("latest_date").isNull(), "no_data")
        .when(col("due_on") >= last_run, "on_time")
        .when(is_stale, "stopped")
        .when(gap.isNull(), "unknown")
        .otherwise("overdue")
    )
    days_overdue = when(gap.isNotNull(), greatest(datediff(last_run, "due_on"), lit(0)))
    return (
        _infer_release_cadence(bronze)
        .withColumn("last_run", scalar_aggregate(bronze, F.max("run_date")))
        .withColumn("next_date", _next_observation_date())
        .withColumn("due_on", date_add("next_date", coalesce("lag_days", lit(0))))
        .withColumns({"days_overdue": days_overdue, "status": status})
        .select(
            "series_code",
            "latest_date",
            "next_date",
            "due_on",
            "days_overdue",
            "status",
        )
    )


def _infer_release_cadence(bronze: DataFrame) -> DataFrame:
    non_future_points = deduplicate_points(bronze, with_first=True).filter(
        "obs_date <= run_date"
    )
    dates = non_future_points.groupBy(*OBSERVATION_KEY).agg(
        F.min("run_date").alias("first_seen")
    )
    lag = when(col("first_seen") > col("first_run"), datediff("first_seen", "obs_date"))
    is_whole_month_gap = months_between("obs_date", "before") % 1 == 0
    return (
        first_run_dates(bronze)
        .join(dates, "series_code", "left")
        .withColumn("before", F.lag("obs_date").over(series_date_window()))
        .withColumns({"gap_days": datediff("obs_date", "before"), "lag_days": lag})
        .groupBy("series_code")
        .agg(
            F.max("obs_date").alias("latest_date"),
            *(
                lower_median(name).cast("int").alias(name)
                for name in ("gap_days", "lag_days")
            ),
            (2 * count_if(is_whole_month_gap) > count("before")).alias("by_month"),
            bool_and(weekday("obs_date") < _SATURDAY).alias("on_working_days"),
        )
    )


def _next_observation_date() -> Column:
    latest = col("latest_date")
    gap = col("gap_days")
    next_by_month = add_months(latest, F.round(gap / _MEAN_MONTH_DAYS).cast("int"))
    next_by_month = when(latest == last_day(latest), last_day(next_by_month)).otherwise(
        next_by_month
    )
    next_by_day = date_add(latest, gap)
    should_skip_weekend = col("on_working_days") & (weekday(next_by_day) >= _SATURDAY)
    return (
        when(col("by_month") & (gap >= _MIN_MONTH_DAYS), next_by_month)
        .when(should_skip_weekend, next_day(next_by_day, "Monday"))
        .otherwise(next_by_day)
    )
