"""Window metrics over each series' ordered observations. NaN and infinities are ignored.

Each metric needs one shuffle, by series; later windows and aggregations reuse that partitioning.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from serieslake.functions.dates import format_year_month
from serieslake.functions.numbers import is_finite
from serieslake.operators.relational import scalar_aggregate
from serieslake.operators.series import aggregate_months, series_date_window

# Dividing by this power of two is exact, and lets the largest doubles be squared without overflow.
_OVERFLOW_THRESHOLD = 2.0**600


def rolling_stats(silver: DataFrame, days: int = 90) -> DataFrame:
    """Compute the rolling count, mean, sample standard deviation, min and max.

    The window covers each observation and the ``days`` before it.
    """
    window = Window.partitionBy("series_code").orderBy("day").rangeBetween(-days, 0)
    value = col("value")

    def aggregate_without_overflow(agg_fn: Callable[[Column], Column]) -> Column:
        unscaled = agg_fn(value).over(window)
        scaled = agg_fn(value / _OVERFLOW_THRESHOLD).over(window)
        return when(is_finite(unscaled), unscaled).otherwise(
            scaled * _OVERFLOW_THRESHOLD
        )

    aggregations = {
        "window_count": count(value).over(window),
        "avg_value": aggregate_without_overflow(avg),
        "stddev_value": aggregate_without_overflow(stddev_samp),
        "min_value": F.min(value).over(window),
        "max_value": F.max(value).over(window),
    }
    observations = silver.filter(is_finite()).withColumn("day", unix_date("obs_date"))
    return observations.withColumns(aggregations).select(
        "series_code", "obs_date", *aggregations
    )


def forward_fill_daily(silver: DataFrame, max_age_days: int = 90) -> DataFrame:
    """Forward-fill daily until the next observation, ``max_age_days`` or the table's last date."""
    last_age = least(
        datediff(lead("obs_date").over(series_date_window()), "obs_date") - 1,
        datediff(scalar_aggregate(silver, F.max("obs_date")), "obs_date"),
        lit(max_age_days),
    )
    calendar_date = date_add("obs_date", "age_days").alias("calendar_date")
    return (
        silver.filter(is_finite())
        .withColumn("last_age", last_age)
        .withColumn("age_days", explode(sequence(lit(0), "last_age")))
        .select("series_code", calendar_date, "obs_date", "value", "age_days")
    )


def find_constant_runs(silver: DataFrame, min_observations: int = 2) -> DataFrame:
    """Find runs of consecutive observations with the same value, and the value after each run."""
    return (
        silver.filter(is_finite())
        .withColumn("moved", col("value") != lag("value").over(series_date_window()))
        .withColumn("next_value", lead("value").over(series_date_window()))
        .withColumn("spell", count_if("moved").over(series_date_window()))
        .groupBy("series_code", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("obs_count"),
            min_by("value", "obs_date").alias("value"),
            max_by("next_value", "obs_date").alias("next_value"),
        )
        .filter(col("obs_count") >= min_observations)
        .drop("spell")
    )


def return_volatility(silver: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Compute the monthly mean and sample standard deviation of log returns.

    Returns are taken between consecutive positive observations at most ``max_gap_days`` apart.
    """
    value = col("value")
    returns = silver.filter(is_finite() & (value > 0)).withColumns(
        {
            "log_return": log(value / lag("value").over(series_date_window())),
            "gap_days": datediff(
                "obs_date", lag("obs_date").over(series_date_window())
            ),
        }
    )
    aggregations = {
        "return_count": count("*"),
        "mean_return": avg("log_return"),
        "volatility": stddev_samp("log_return"),
    }
    return (
        aggregate_months(
            returns.filter(col("gap_days") <= max_gap_days), **aggregations
        )
        .filter(col("return_count") >= 2)
        .select("series_code", format_year_month(), *aggregations)
    )


def max_drawdown(silver: DataFrame) -> DataFrame:
    """Compute each all-positive series' maximum drawdown, with peak, trough and recovery dates."""
    value, day = col("value"), col("obs_date")
    drawdown = struct(try_divide(value, "peak").alias("ratio"), day, "peak")
    reaches_peak = value >= col("worst.peak")
    return (
        silver.filter(is_finite())
        .withColumn("peak", F.max(value).over(series_date_window()))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("series_code")))
        .groupBy("series_code")
        .agg(
            F.min(when(reaches_peak, day)).alias("peak_date"),
            F.min("worst.obs_date").alias("trough_date"),
            F.min(when(reaches_peak & (day > col("worst.obs_date")), day)).alias(
                "recovery_date"
            ),
            ((F.min("worst.ratio") - 1) * 100).alias("drawdown_pct"),
            F.min(value).alias("lowest"),
        )
        .filter((col("lowest") > 0) & (col("drawdown_pct") < 0))
        .drop("lowest")
    )
