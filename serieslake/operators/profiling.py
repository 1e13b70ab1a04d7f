"""Data quality profiling for stored series: frequency, gaps, outliers and duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    sha2,
    sort_array,
    unix_date,
    when,
)

from serieslake.functions.dates import format_year_month, month_number
from serieslake.functions.numbers import is_finite, lower_median
from serieslake.operators.relational import (
    with_columns_evaluated_once,
    with_group_aggregates,
)
from serieslake.operators.series import (
    aggregate_months,
    series_date_window,
    collect_histories,
    lag_calendar_month,
)
from serieslake.session import checkpoint

# Inclusive range of the median gap, in days, that identifies each frequency.
FREQUENCIES = {
    "daily": (1, 4),
    "weekly": (5, 10),
    "monthly": (28, 31),
    "quarterly": (89, 92),
}


def _with_gap_days(silver: DataFrame) -> DataFrame:
    lagged = silver.withColumn(
        "before_date", lag("obs_date").over(series_date_window())
    )
    return lagged.withColumn("gap_days", datediff("obs_date", "before_date"))


def series_profile(silver: DataFrame) -> DataFrame:
    """Profile each series: counts, date range, range and median of finite values, and frequency."""
    median_gap = col("usual_gap_days")
    matches = (
        when(median_gap.between(*bounds), name) for name, bounds in FREQUENCIES.items()
    )
    return (
        _with_gap_days(silver)
        .withColumn("finite", when(is_finite(), col("value")))
        .groupBy("series_code")
        .agg(
            count("*").alias("obs_count"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count_if(col("finite").isNull()).alias("non_finite_count"),
            F.min("finite").alias("min_value"),
            lower_median("finite").alias("median_value"),
            F.max("finite").alias("max_value"),
            lower_median("gap_days").cast("int").alias("usual_gap_days"),
        )
        .withColumn("frequency", coalesce(*matches, lit("other")))
    )


def observation_gaps(
    silver: DataFrame, tolerance_days: int = 4, factor: float = 1.5
) -> DataFrame:
    """Find gaps exceeding both ``tolerance_days`` and ``factor`` times the series' median gap."""
    gap = col("gap_days")
    median_gap = col("usual_gap_days")
    median_gap_expr = lower_median("gap_days").over(Window.partitionBy("series_code"))
    months_between = month_number("obs_date") - month_number("before_date") - 1
    return (
        _with_gap_days(silver)
        .withColumn("usual_gap_days", median_gap_expr.cast("int"))
        .filter((gap > tolerance_days) & (gap > median_gap * factor))
        .select(
            "series_code",
            "before_date",
            col("obs_date").alias("after_date"),
            gap,
            median_gap,
            greatest(months_between, lit(0)).alias("missing_months"),
        )
    )


def month_coverage(silver: DataFrame, min_share: float = 0.75) -> DataFrame:
    """Flag which gold rows cover a complete month and have a comparable month-over-month change.

    A month is ``complete`` with at least ``min_share`` of its series' median monthly count. Its
    change is ``comparable`` if it and the previous calendar month are both complete.
    """
    median_count = (
        lower_median("obs_count").over(Window.partitionBy("series_code")).cast("bigint")
    )
    is_comparable = col("complete") & coalesce(
        lag_calendar_month("complete"), lit(False)
    )
    return (
        aggregate_months(silver, obs_count=count("*"))
        .withColumn("usual_count", median_count)
        .withColumn("complete", col("obs_count") >= col("usual_count") * min_share)
        .withColumn("comparable", is_comparable)
        .select(
            "series_code",
            format_year_month(),
            "obs_count",
            "usual_count",
            "complete",
            "comparable",
        )
    )


def value_spikes(
    silver: DataFrame, neighbours: int = 5, threshold: float = 10.0
) -> DataFrame:
    """Find finite values over ``threshold`` median absolute deviations from the rolling median.

    Applies a Hampel filter to each value and its ``neighbours`` on each side. Values near the ends
    of a series, and those whose window has zero median absolute deviation (MAD), are skipped.
    """
    width = 2 * neighbours + 1
    values = collect_list("value").over(
        series_date_window().rowsBetween(-neighbours, neighbours)
    )
    windowed = (
        silver.filter(is_finite())
        .withColumn("around", values)
        .filter(array_size("around") == width)
    )
    median = col("local_median")
    mad = col("local_spread")
    deviations = array(
        *(F.abs(col("around")[index] - median) for index in range(width))
    )
    windowed = with_columns_evaluated_once(
        windowed, local_median=sort_array("around")[neighbours]
    )
    windowed = with_columns_evaluated_once(
        windowed, local_spread=sort_array(deviations)[neighbours]
    )
    return windowed.filter(
        (mad > 0) & (F.abs(col("value") - median) > mad * threshold)
    ).select("series_code", "obs_date", "value", median, mad)


def duplicate_series(silver: DataFrame, min_observations: int = 12) -> DataFrame:
    """Find series with identical histories, with each group's canonical (lowest) code and size.

    Histories are matched by SHA-256 digest to avoid pairwise comparison.
    """
    # Adding zero turns -0.0 into 0.0, so equal numbers have the same string representation.
    normalized = silver.withColumns(
        {"day": unix_date("obs_date"), "value": col("value") + 0.0}
    )
    digests = collect_histories(normalized, "day", "value").select(
        "series_code",
        sha2(col("history").cast("string"), 256).alias("digest"),
        array_size("history").cast("bigint").alias("obs_count"),
    )
    groups = with_group_aggregates(
        checkpoint(digests.filter(col("obs_count") >= min_observations)),
        ["digest"],
        "series_code",
        canonical_code=(F.min, col("series_code")),
        group_size=(F.sum, lit(1)),
    )
    return groups.filter(col("group_size") > 1).select(
        "series_code", "canonical_code", "group_size", "obs_count"
    )
