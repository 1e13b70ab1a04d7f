"""Decompose each series into level, trend, seasonality and regimes. NaN and infinities are ignored.

Spark has no built-ins for recurrences, linear solves or dynamic programming. For those, each
series' history is collected into one row, whose size is bounded by its date range, and the rows
are passed to NumPy in batches through a pandas UDF.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    avg,
    col,
    inline,
    pandas_udf,
    when,
)

from serieslake.functions.dates import format_year_month
from serieslake.functions.numbers import is_finite
from serieslake.operators.indicators import finite_monthly_means, monthly_closes
from serieslake.operators.series import by_month, collect_histories


def _apply_per_series(
    df: DataFrame,
    order_by: str,
    column: str,
    kernel: Callable[[np.ndarray], tuple],
    *outputs: str,
) -> DataFrame:
    """Apply ``kernel`` to each series' ``column``, adding ``outputs`` and the series' ``length``.

    The kernel takes a series' values in order and returns one list of the same length per output
    column.
    """

    @pandas_udf(", ".join(f"{name} array<double>" for name in outputs))
    def apply(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([kernel(values) for values in batch], columns=outputs)

    zipped = arrays_zip(
        "history", *(col("derived")[name].alias(name) for name in outputs)
    )
    return (
        collect_histories(df, order_by, column)
        .withColumns(
            {"derived": apply(f"history.{column}"), "length": array_size("history")}
        )
        .select("series_code", "length", inline(zipped))
        .select("series_code", "length", "history.*", *outputs)
    )


def exponential_smoothing(
    silver: DataFrame, level_weight: float = 0.3, slope_weight: float = 0.1
) -> DataFrame:
    """Apply Holt's linear smoothing, adding ``expected_value``, ``level`` and ``slope`` per row."""
    kernel = partial(_holt_smooth, level_weight=level_weight, slope_weight=slope_weight)
    return _apply_per_series(
        silver.where(is_finite()),
        "obs_date",
        "value",
        kernel,
        "expected_value",
        "level",
        "slope",
    ).drop("length")


def _holt_smooth(
    values: np.ndarray, level_weight: float, slope_weight: float
) -> tuple[list, list, list]:
    first, *rest = values.tolist()
    forecasts, levels, slopes = [None], [first], [0.0]
    for value in rest:
        forecast = levels[-1] + slopes[-1]
        level = level_weight * value + (1 - level_weight) * forecast
        slopes.append(
            slope_weight * (level - levels[-1]) + (1 - slope_weight) * slopes[-1]
        )
        levels.append(level)
        forecasts.append(forecast)
    return forecasts, levels, slopes


def decompose_trend_cycle(
    silver: DataFrame, smoothness: float = 14_400, min_months: int = 24
) -> DataFrame:
    """Split each series' monthly means into a Hodrick-Prescott ``trend`` and ``cycle``."""

    def kernel(means: np.ndarray) -> tuple[np.ndarray]:
        return (_hodrick_prescott(means, smoothness),)

    return (
        _apply_per_series(
            finite_monthly_means(silver), "month", "avg_value", kernel, "trend"
        )
        .where(col("length") >= min_months)
        .select("series_code", format_year_month(), "avg_value", "trend")
        .withColumn("cycle", col("avg_value") - col("trend"))
    )


def _hodrick_prescott(values: np.ndarray, smoothness: float) -> np.ndarray:
    """Solve ``(I + smoothness * D'D) trend = values``, where D is the second-difference matrix.

    The system is symmetric and pentadiagonal, so an LDL' factorisation takes linear time.
    """
    count = len(values)
    if count < 3:
        return values
    penalties = np.full(count - 2, float(smoothness))
    main_diag = (1 + np.convolve(penalties, [1, 4, 1])).tolist()
    subdiag1 = np.convolve(penalties, [0, -2, -2]).tolist()
    subdiag2 = np.convolve(penalties, [0, 0, 1]).tolist()
    mean = values.mean()

    # Pad with two leading entries so that every row can index the previous two.
    pivots = [1.0, 1.0]
    forward = [0.0, 0.0]
    factors1 = [0.0, 0.0]
    factors2 = [0.0, 0.0]
    for row, value in enumerate((values - mean).tolist()):
        factor2 = subdiag2[row] / pivots[-2]
        factor1 = (subdiag1[row] - subdiag2[row] * factors1[-1]) / pivots[-1]
        pivots.append(
            main_diag[row] - factor1 * factor1 * pivots[-1] - factor2 * subdiag2[row]
        )
        forward.append(value - factor1 * forward[-1] - factor2 * forward[-2])
        factors1.append(factor1)
        factors2.append(factor2)

    trend = [rhs / pivot for rhs, pivot in zip(forward, pivots)]
    for row in range(count + 1, 1, -1):
        trend[row - 1] -= factors1[row] * trend[row]
        trend[row - 2] -= factors2[row] * trend[row]
    return np.array(trend[2:]) + mean


def detect_level_shifts(
    silver: DataFrame, min_segment: int = 6, min_months: int = 24
) -> DataFrame:
    """Split each series' monthly closes into the best-fitting piecewise-constant segments.

    The segmentation minimises the squared error around the segment means plus a penalty per change
    point of ``2 ln(n)`` times the variance of the series' ``n`` closes.
    """

    def kernel(closes: np.ndarray) -> tuple[np.ndarray]:
        return (_find_segment_starts(closes, min_segment),)

    return (
        _apply_per_series(monthly_closes(silver), "month", "close", kernel, "segment")
        .where(col("length") >= min_months)
        .groupBy("series_code", "segment")
        .agg(
            format_year_month(F.min("month")).alias("first_month"),
            format_year_month(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            avg("close").alias("mean_value"),
        )
        .drop("segment")
    )


def _find_segment_starts(values: np.ndarray, min_segment: int) -> np.ndarray:
    """Return the start index of each value's segment in a minimum-cost segmentation.

    Uses optimal partitioning (Jackson et al., 2005). The total sum of squares is the same for every
    segmentation, so only each segment's explained sum of squares, ``sum**2 / length``, is compared.
    """
    count = len(values)
    labels = np.zeros(count)
    if count < 2 * min_segment or values.min() == values.max():
        return labels
    scaled = (values - values[0]) / np.ptp(values)
    cumsum = np.concatenate([[0.0], np.cumsum(scaled - scaled.mean())])
    penalty = 2 * np.log(count) * scaled.var()

    lengths = np.arange(count, 0, -1)
    min_cost = np.full(count + 1, np.inf)
    min_cost[0] = -penalty
    last_start = np.zeros(count + 1, dtype=int)
    for end in range(min_segment, count + 1):
        starts = slice(end - min_segment + 1)
        costs = (
            min_cost[starts]
            - (cumsum[end] - cumsum[starts]) ** 2 / lengths[-end:][starts]
        )
        last_start[end] = costs.argmin()
        min_cost[end] = costs[last_start[end]] + penalty

    end = count
    while end:
        labels[last_start[end] : end] = last_start[end]
        end = last_start[end]
    return labels


def seasonal_adjustment(silver: DataFrame) -> DataFrame:
    """Split monthly means into ``trend`` and ``seasonal`` by classical additive decomposition.

    The trend is a centred 12-month moving average and needs 13 consecutive months. A series is kept
    only if every month of the year has at least one trend value.
    """
    outer_window = by_month().rangeBetween(-6, 6)
    inner_window = by_month().rangeBetween(-5, 5)
    moving_avg = (
        F.sum("avg_value").over(outer_window) + F.sum("avg_value").over(inner_window)
    ) / 24
    season_window = Window.partitionBy("series_code", "month_of_year")
    series_window = Window.partitionBy("series_code")
    effect_per_season = when(col("month") == col("first_of_season"), col("effect"))
    return (
        finite_monthly_means(silver)
        .withColumn("trend", when(F.count("*").over(outer_window) == 13, moving_avg))
        .withColumn("month_of_year", col("month") % 12)
        .withColumn("effect", avg(col("avg_value") - col("trend")).over(season_window))
        .withColumn("first_of_season", F.min("month").over(season_window))
        .withColumn("seasons", F.count(effect_per_season).over(series_window))
        .withColumn(
            "seasonal", col("effect") - avg(effect_per_season).over(series_window)
        )
        .where(col("seasons") == 12)
        .select("series_code", format_year_month(), "avg_value", "trend", "seasonal")
        .withColumn("adjusted_value", col("avg_value") - col("seasonal"))
    )
