"""Time series filters, windows and aggregations shared by the silver operators."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, collect_list, lag, sort_array, struct, when

from serieslake.functions.dates import month_number

# Codes of the headline series.
POLICY_RATE = "11"
EXCHANGE_RATE = "1"
INFLATION = "433"


def filter_by_series(df: DataFrame, code: str) -> DataFrame:
    """Filter to one series. Codes are compared as strings, so ``007`` does not match ``7``."""
    return df.filter(col("series_code") == str(code))


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by observation date."""
    return Window.partitionBy("series_code").orderBy("obs_date")


def by_month() -> WindowSpec:
    """Return a window partitioned by series and ordered by month number."""
    return Window.partitionBy("series_code").orderBy("month")


def lag_calendar_month(column: str) -> Column:
    """Return ``column`` from the series' previous calendar month, or null if it has no row."""
    is_consecutive = lag("month").over(by_month()) == col("month") - 1
    return when(is_consecutive, lag(column).over(by_month()))


def aggregate_months(silver: DataFrame, **aggregations: Column) -> DataFrame:
    """Compute the given aggregations per series and ``month`` number."""
    grouped = silver.groupBy("series_code", month_number("obs_date").alias("month"))
    return grouped.agg(*(expr.alias(name) for name, expr in aggregations.items()))


def collect_histories(df: DataFrame, order_by: str, *columns: str) -> DataFrame:
    """Collect ``order_by`` and ``columns`` into a ``history`` per series, sorted by ``order_by``.

    ``df`` must have one row per series and day or month to keep the array size bounded.
    """
    history = sort_array(collect_list(struct(order_by, *columns)))
    # Partial aggregation does not shrink collect_list data, so shuffle the rows before grouping.
    return (
        df.repartition("series_code")
        .groupBy("series_code")
        .agg(history.alias("history"))
    )
