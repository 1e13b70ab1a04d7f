"""Economic and statistical metrics computed from the observations."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.operators import comovement, daily, decomposition, indicators, money
from serieslake.operators.series import EXCHANGE_RATE, INFLATION
from serieslake.sources.inputs import CATALOG, OBSERVATIONS


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly mean with the same month of the previous year.

    Unlike the month-over-month change, this is not affected by seasonality.
    """
    return indicators.year_over_year(OBSERVATIONS.read(spark, data_dir))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by quarter, by year and over its full history.

    Averaging the monthly means in gold instead would overweight short months.
    """
    return indicators.period_rollup(OBSERVATIONS.read(spark, data_dir))


def monthly_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's opening and closing values and the close-to-close change.

    Quotes and policy rates are usually reported by their close, not their mean.
    """
    return indicators.monthly_open_close(OBSERVATIONS.read(spark, data_dir))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min and max over a trailing 90-day window.

    These provide a recent baseline for each value.
    """
    return daily.rolling_stats(OBSERVATIONS.read(spark, data_dir))


def daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every series onto a common daily calendar.

    Series with different frequencies can then be joined on date.
    """
    return daily.forward_fill_daily(OBSERVATIONS.read(spark, data_dir))


def level_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive observations with the same value in each series.

    For a policy rate, a run is the time between decisions; for a quote, it suggests a stale feed.
    """
    return daily.find_constant_runs(OBSERVATIONS.read(spark, data_dir))


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly volatility of log returns for frequently observed series.

    Two months with the same mean can differ widely in volatility.
    """
    return daily.return_volatility(OBSERVATIONS.read(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' deepest fall from a peak.

    It shows a long decline that no single monthly move reveals.
    """
    return daily.max_drawdown(OBSERVATIONS.read(spark, data_dir))


def compounded_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound percentage rates per month, year to date and over the trailing twelve months.

    Gold stores the mean rate, which does not represent the cumulative return or cost.
    """
    return money.compounded_rates(
        OBSERVATIONS.read(spark, data_dir), CATALOG.read(spark, data_dir)
    )


def real_interest_rates(
    spark: SparkSession, data_dir: str, inflation_code: str = INFLATION
) -> DataFrame:
    """Compute the inflation-adjusted monthly return of every daily rate.

    This shows whether money invested at that rate gained or lost purchasing power.
    """
    silver = OBSERVATIONS.read(spark, data_dir)
    catalog = CATALOG.read(spark, data_dir)
    return money.real_interest_rates(silver, catalog, inflation_code)


def inflation_adjusted(
    spark: SparkSession, data_dir: str, inflation_code: str = INFLATION
) -> DataFrame:
    """Convert local-currency series to constant prices, with the latest month as the base.

    Removing growth caused by inflation makes values comparable across years.
    """
    silver = OBSERVATIONS.read(spark, data_dir)
    catalog = CATALOG.read(spark, data_dir)
    return money.inflation_adjusted(silver, catalog, inflation_code)


def currency_conversion(
    spark: SparkSession, data_dir: str, rate_code: str = EXCHANGE_RATE
) -> DataFrame:
    """Return every monetary series in both local and foreign currency.

    Each value uses the exchange rate as of its observation date, never a later one.
    """
    silver = OBSERVATIONS.read(spark, data_dir)
    catalog = CATALOG.read(spark, data_dir)
    return money.convert_currencies(silver, catalog, rate_code)


def headline_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' lagged correlation with the policy rate, exchange rate and inflation.

    The lag with the strongest correlation suggests the headline indicator's pass-through time.
    """
    return comovement.headline_correlation(OBSERVATIONS.read(spark, data_dir))


def exponential_smoothing(
    spark: SparkSession,
    data_dir: str,
    level_weight: float = 0.3,
    slope_weight: float = 0.1,
) -> DataFrame:
    """Compute an exponentially smoothed level and slope for every observation.

    No future data is used, so ``expected_value`` is a baseline free of look-ahead bias.
    """
    silver = OBSERVATIONS.read(spark, data_dir)
    return decomposition.exponential_smoothing(silver, level_weight, slope_weight)


def trend_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly means into trend and cycle components.

    The cycle component shows whether a series is above or below its long-run trend.
    """
    return decomposition.decompose_trend_cycle(OBSERVATIONS.read(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series into regimes separated by level shifts.

    A shift marks a policy or methodology change, so values are not comparable across regimes.
    """
    return decomposition.detect_level_shifts(OBSERVATIONS.read(spark, data_dir))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the seasonal component from monthly means.

    This keeps recurring effects, such as a December spike, from being mistaken for real changes.
    """
    return decomposition.seasonal_adjustment(OBSERVATIONS.read(spark, data_dir))
