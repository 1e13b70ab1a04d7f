"""Monthly metrics per series: the gold table and related aggregates at other grains and lags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    create_map,
    explode,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    substring,
    when,
)

from serieslake.functions.dates import format_year_month, month_number
from serieslake.functions.numbers import is_finite, pct_change
from serieslake.operators.series import aggregate_months, by_month, lag_calendar_month
from serieslake.schemas import GOLD_COLUMNS


def with_year_month(silver: DataFrame) -> DataFrame:
    """Add ``year_month``, the ``yyyy-MM`` of each observation."""
    return silver.withColumn("year_month", format_year_month(month_number("obs_date")))


def gold_aggregations(exact_scale: int | None = None) -> dict[str, Column]:
    """Return the gold aggregations over ``value``: unweighted mean, minimum, maximum and count.

    With ``exact_scale``, values are summed as decimals of that scale so the mean does not depend
    on partitioning. Months with a value that cannot be cast fall back to the floating-point mean.
    """
    mean = avg("value")
    if exact_scale is not None:
        decimal_value = col("value").try_cast(f"decimal(36, {exact_scale})")
        exact_mean = F.sum(decimal_value).cast("double") / count("value")
        mean = when(count(decimal_value) == count("value"), exact_mean).otherwise(mean)
    return {
        "avg_value": mean,
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "obs_count": count("value"),
    }


def monthly_stats(silver: DataFrame, exact_scale: int | None = None) -> DataFrame:
    """Compute mean, min, max and count per series and observed month, including partial months."""
    aggs = gold_aggregations(exact_scale)
    return aggregate_months(silver, **aggs).select(
        "series_code", format_year_month(), *aggs
    )


def with_previous(monthly: DataFrame) -> DataFrame:
    """Add ``prev_avg_value``: the mean of the previous observed month, even across a gap."""
    window = Window.partitionBy("series_code").orderBy("year_month")
    return monthly.withColumn("prev_avg_value", lag("avg_value").over(window))


def with_pct_change(lagged: DataFrame, scale: int = 2) -> DataFrame:
    """Add ``mom_pct``: the percent change of the mean from ``prev_avg_value``."""
    change = pct_change(col("avg_value"), col("prev_avg_value"), scale)
    return lagged.withColumn("mom_pct", change)


def to_gold(silver: DataFrame, exact_scale: int | None = None) -> DataFrame:
    """Compute monthly statistics and month-over-month change for each series."""
    return with_pct_change(with_previous(monthly_stats(silver, exact_scale))).select(
        *GOLD_COLUMNS
    )


def finite_monthly_means(silver: DataFrame) -> DataFrame:
    """Compute ``avg_value`` per series and ``month`` number, excluding NaN and infinities."""
    return aggregate_months(silver.filter(is_finite()), avg_value=avg("value"))


def monthly_closes(silver: DataFrame, **aggs: Column) -> DataFrame:
    """Compute the last finite value (``close``) and any ``aggs`` per series and ``month`` number.

    ``change`` is the difference from the previous calendar month's close, if there is one.
    """
    finite = silver.filter(is_finite())
    closes = aggregate_months(finite, close=max_by("value", "obs_date"), **aggs)
    return closes.withColumn("change", col("close") - lag_calendar_month("close"))


def monthly_open_close(silver: DataFrame) -> DataFrame:
    """Return each month's first and last finite observations and the close-to-close change."""
    aggs = {
        "open_date": F.min("obs_date"),
        "open_value": min_by("value", "obs_date"),
        "close_date": F.max("obs_date"),
    }
    return monthly_closes(silver, **aggs).select(
        "series_code",
        format_year_month(),
        *aggs,
        col("close").alias("close_value"),
        col("change").alias("close_change"),
    )


def year_over_year(silver: DataFrame) -> DataFrame:
    """Return each monthly mean, the mean exactly twelve months earlier, and the percent change."""
    year_ago = F.max("avg_value").over(by_month().rangeBetween(-12, -12))
    return (
        aggregate_months(silver, avg_value=avg("value"))
        .select(
            "series_code",
            format_year_month(),
            "avg_value",
            year_ago.alias("year_ago_value"),
        )
        .withColumn("yoy_pct", pct_change(col("avg_value"), col("year_ago_value")))
    )


def period_rollup(silver: DataFrame) -> DataFrame:
    """Roll up the gold metrics by quarter, year and all time, weighting observations equally.

    Observations are pre-aggregated by month, so only the monthly rows are exploded per grain.
    """
    monthly = aggregate_months(silver, total=F.sum("value"), **gold_aggregations())
    year = substring(format_year_month(), 1, 4)
    quarter = floor(col("month") % 12 / 3) + 1
    periods = create_map(
        *(lit("quarter"), concat(year, lit("-Q"), quarter.cast("string"))),
        *(lit("year"), year),
        *(lit("all"), lit("all")),
    )
    return (
        monthly.select("*", explode(periods).alias("grain", "period"))
        .groupBy("series_code", "grain", "period")
        .agg(
            (F.sum("total") / F.sum("obs_count")).alias("avg_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("obs_count").alias("obs_count"),
            count("*").alias("month_count"),
        )
    )
