"""Rate compounding, inflation adjustment and currency conversion.

The inflation and exchange-rate lookups are broadcast. Each comes from one series and has at most
one row per month or day, so its size does not grow with the number of series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    desc,
    exp,
    explode,
    expm1,
    lit,
    log1p,
    max_by,
    sequence,
    when,
)

from serieslake.functions.dates import format_year_month, year_of_month
from serieslake.functions.numbers import is_finite
from serieslake.operators.indicators import finite_monthly_means
from serieslake.operators.series import (
    EXCHANGE_RATE,
    INFLATION,
    aggregate_months,
    by_month,
    filter_by_series,
)

# Catalog units used to select the input series.
DAILY_RATE_UNIT = "% per day"
MONTHLY_RATE_UNIT = "% per month"
LOCAL_CURRENCY = "LCU"
FOREIGN_CURRENCY = "FCU"


def filter_by_units(silver: DataFrame, catalog: DataFrame, *units: str) -> DataFrame:
    """Keep the series whose catalog unit exactly matches one of ``units``, and add ``unit``."""
    matching_series = catalog.filter(col("unit").isin(*units)).select(
        "series_code", "unit"
    )
    return silver.join(matching_series, "series_code")


def _monthly_log_growth(rates: DataFrame) -> DataFrame:
    """Compute ``growth``, the log of each month's compounded factor, so compounding is a sum."""
    valid_rates = rates.filter(is_finite() & (col("value") > -100))
    return aggregate_months(valid_rates, growth=F.sum(log1p(col("value") / 100)))


def _log_growth_to_percent(growth: Column | str) -> Column:
    return expm1(growth) * 100


def compounded_rates(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compound daily and monthly percent rates by month, year to date and trailing twelve months.

    The twelve-month rate is null unless all twelve months have observations.
    """
    ytd_window = Window.partitionBy("series_code", year_of_month(col("month"))).orderBy(
        "month"
    )
    ttm_window = by_month().rangeBetween(-11, 0)
    ttm_growth = when(
        count("*").over(ttm_window) == 12, F.sum("growth").over(ttm_window)
    )
    return _monthly_log_growth(
        filter_by_units(silver, catalog, DAILY_RATE_UNIT, MONTHLY_RATE_UNIT)
    ).select(
        "series_code",
        format_year_month(),
        _log_growth_to_percent("growth").alias("month_pct"),
        _log_growth_to_percent(F.sum("growth").over(ytd_window)).alias("ytd_pct"),
        _log_growth_to_percent(ttm_growth).alias("twelve_month_pct"),
    )


def real_interest_rates(
    silver: DataFrame, catalog: DataFrame, inflation_code: str = INFLATION
) -> DataFrame:
    """Compute the nominal and inflation-adjusted monthly return of each daily rate series."""
    inflation = _monthly_log_growth(filter_by_series(silver, inflation_code)).select(
        "month", col("growth").alias("inflation")
    )
    return (
        _monthly_log_growth(filter_by_units(silver, catalog, DAILY_RATE_UNIT))
        .join(broadcast(inflation), "month", "left")
        .select(
            "series_code",
            format_year_month(),
            _log_growth_to_percent("growth").alias("nominal_pct"),
            _log_growth_to_percent("inflation").alias("inflation_pct"),
            _log_growth_to_percent(col("growth") - col("inflation")).alias("real_pct"),
        )
    )


def inflation_adjusted(
    silver: DataFrame, catalog: DataFrame, inflation_code: str = INFLATION
) -> DataFrame:
    """Adjust local-currency monthly means to prices of the latest month with inflation data."""
    newest_first = Window.partitionBy("series_code").orderBy(desc("month"))
    later_growth = F.sum("growth").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    price_factors = _monthly_log_growth(
        filter_by_series(silver, inflation_code)
    ).select("month", exp(coalesce(later_growth, lit(0.0))).alias("price_factor"))
    real_value = (col("avg_value") * col("price_factor")).alias("real_value")
    return (
        finite_monthly_means(filter_by_units(silver, catalog, LOCAL_CURRENCY))
        .join(broadcast(price_factors), "month", "left")
        .select(
            "series_code", format_year_month(), "avg_value", "price_factor", real_value
        )
    )


def convert_currencies(
    silver: DataFrame,
    catalog: DataFrame,
    rate_code: str = EXCHANGE_RATE,
    max_age_days: int = 7,
) -> DataFrame:
    """Convert monetary values to both currencies at the latest rate up to ``max_age_days`` old.

    Exchange rates are first forward-filled to the dates they apply to, which turns the as-of join
    into an equi-join on the date.
    """
    value, rate = col("value"), col("rate")
    effective_rates = (
        filter_by_series(silver, rate_code)
        .filter(is_finite() & (value > 0))
        .withColumnRenamed("obs_date", "rate_date")
        .withColumn("age", explode(sequence(lit(0), lit(max_age_days))))
        .groupBy(date_add("rate_date", "age").alias("obs_date"))
        .agg(
            F.max("rate_date").alias("rate_date"),
            max_by(value, "rate_date").alias("rate"),
        )
    )
    is_local = col("unit") == LOCAL_CURRENCY
    return (
        filter_by_units(
            silver.filter(is_finite()), catalog, LOCAL_CURRENCY, FOREIGN_CURRENCY
        )
        .join(broadcast(effective_rates), "obs_date", "left")
        .select(
            "series_code",
            "obs_date",
            "unit",
            "rate_date",
            rate,
            when(is_local, value).otherwise(value * rate).alias("lcu_value"),
            when(is_local, value / rate).otherwise(value).alias("fcu_value"),
        )
    )
