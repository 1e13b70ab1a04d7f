"""One-month-ahead forecasts of each series' monthly close.

One small model is fitted per series, using aggregates and windows after a single shuffle by series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    regr_count,
    regr_intercept,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from serieslake.functions.dates import format_year_month, year_of_month
from serieslake.functions.numbers import is_finite, has_multiple_values
from serieslake.operators.indicators import monthly_closes
from serieslake.operators.series import by_month, lag_calendar_month

# The full history is used. Each row is weighted by its row number raised to these exponents,
# which down-weights older observations in the seasonal average and in the experts' errors.
_SEASON_DECAY = 1
_ERROR_DECAY = 2

# Controls how strongly the ensemble favors experts with lower error.
_EXPERT_WEIGHT_EXPONENT = 12


def series_autoregression(silver: DataFrame, min_pairs: int = 12) -> DataFrame:
    """Fit an AR(1) model to each series' monthly changes and forecast the next close."""
    paired_lag = when(col("change").isNotNull(), col("earlier"))
    next_change = col("intercept") + col("slope") * col("change")
    return (
        monthly_closes(silver)
        .withColumn("earlier", lag_calendar_month("change"))
        .groupBy("series_code")
        .agg(
            regr_count("change", "earlier").alias("pair_count"),
            regr_intercept("change", "earlier").alias("intercept"),
            regr_slope("change", "earlier").alias("slope"),
            has_multiple_values(paired_lag).alias("fits"),
            F.max("month").alias("month"),
            max_by("close", "month").alias("close"),
            max_by("change", "month").alias("change"),
        )
        .filter((col("pair_count") >= min_pairs) & col("fits"))
        .select(
            "series_code",
            "pair_count",
            "intercept",
            "slope",
            format_year_month(col("month") + 1).alias("forecast_month"),
            (col("close") + next_change).alias("forecast"),
        )
    )


def with_forecasts(closes: DataFrame) -> DataFrame:
    """Add ``previous_close`` and a ``forecast`` based only on prior months to ``monthly_closes``.

    An ensemble of four experts predicts the monthly change: a naive no-change model, an
    autoregression, the seasonal average for that calendar month, and that average corrected by
    last month's residual. They are refitted every month and weighted by their recent accuracy on
    the series.
    """
    history_window = by_month().rowsBetween(Window.unboundedPreceding, -1)
    season_window = Window.partitionBy("series_code", col("month") % 12).orderBy(
        "month"
    )
    season_history_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
    recency = when(col("change").isNotNull(), col("number"))
    seasonal_mean = F.sum(col("change") * recency**_SEASON_DECAY).over(
        season_history_window
    )
    seasonal_mean /= F.sum(recency**_SEASON_DECAY).over(season_history_window)

    def predict_ar1(name: str) -> Column:
        """Predict column ``name`` with an AR(1) model fitted on the series' prior months."""
        slope = coalesce(
            regr_slope(name, f"last_{name}").over(history_window), lit(0.0)
        )
        mean = avg(name).over(history_window)
        clipped_slope = greatest(lit(-1.0), least(slope, lit(1.0)))
        return mean + clipped_slope * coalesce(col(f"last_{name}") - mean, lit(0.0))

    seasonal = col("seasonal")
    experts = {
        "flat": lit(0.0),
        "momentum": predict_ar1("change"),
        "season": seasonal,
        "corrected_season": seasonal + predict_ar1("surprise"),
    }
    error_weight = recency**_ERROR_DECAY
    errors = {name: F.abs(col("change") - col(name)) * error_weight for name in experts}
    scored = (
        closes.withColumn("number", row_number().over(by_month()))
        .withColumn("seasonal", seasonal_mean)
        .withColumn("surprise", col("change") - seasonal)
        .withColumn("previous_close", lag_calendar_month("close"))
        .withColumns(
            {
                f"last_{name}": lag_calendar_month(name)
                for name in ("change", "surprise")
            }
        )
        .withColumns(
            {
                name: coalesce(prediction, lit(0.0))
                for name, prediction in experts.items()
            }
        )
        .withColumns(
            {
                f"{name}_error": F.sum(error).over(history_window)
                for name, error in errors.items()
            }
        )
    )
    min_error = least(*(f"{name}_error" for name in experts))
    weights = {
        name: coalesce(
            try_divide(min_error, f"{name}_error") ** _EXPERT_WEIGHT_EXPONENT, lit(1.0)
        )
        for name in experts
    }
    change = sum(weight * col(name) for name, weight in weights.items()) / sum(
        weights.values()
    )
    forecast = col("previous_close") + when(is_finite(change), change).otherwise(0.0)
    return scored.select(*closes.columns, "previous_close", forecast.alias("forecast"))


def backtest(silver: DataFrame, test_year: int, min_history: int = 36) -> DataFrame:
    """Return forecast and actual monthly closes in ``test_year`` for series with enough history."""
    year = year_of_month(col("month"))
    history_months = count_if(year < test_year).over(Window.partitionBy("series_code"))
    return (
        with_forecasts(monthly_closes(silver.filter(F.year("obs_date") <= test_year)))
        .withColumn("history", history_months)
        .filter((year == test_year) & (col("history") >= min_history))
        .filter(col("previous_close").isNotNull())
        .withColumnRenamed("close", "actual")
        .select(
            "series_code", format_year_month(), "previous_close", "actual", "forecast"
        )
    )
