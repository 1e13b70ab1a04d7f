"""Propose repairs for outliers caused by a misplaced decimal point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    log10,
    shiftright,
    sort_array,
    transform,
    try_divide,
)

from serieslake.functions.dates import format_year_month
from serieslake.functions.numbers import is_finite, pct_change
from serieslake.operators.indicators import with_year_month
from serieslake.operators.relational import with_columns_evaluated_once
from serieslake.operators.series import aggregate_months, series_date_window, by_month
from serieslake.schemas import MONTH_KEY, OBSERVATION_KEY


def propose_repairs(
    silver: DataFrame,
    neighbours: int = 5,
    mad_threshold: float = 10.0,
    tolerance: float = 0.1,
) -> DataFrame:
    """Find outliers that are close to their ``local_median`` once rescaled by a power of ten.

    Each finite value's window includes itself and up to ``neighbours`` finite values on each side.
    Series with ``neighbours`` or fewer finite values are skipped. An outlier is more than
    ``mad_threshold`` median absolute deviations (MAD) from the median. ``proposed_value`` is
    ``value / 10 ** exponent`` and must be within the relative ``tolerance`` of the median.
    """
    value = col("value")
    median = col("local_median")
    window_values = collect_list("value").over(
        series_date_window().rowsBetween(-neighbours, neighbours)
    )
    candidates = silver.filter(is_finite()).withColumn("around", window_values)
    candidates = candidates.filter(array_size("around") > neighbours)
    exponent = F.round(log10(F.abs(value)) - log10(F.abs(median))).cast("int")
    mad = _lower_median(transform("around", lambda x: F.abs(x - median)))
    return (
        with_columns_evaluated_once(
            candidates, local_median=_lower_median(col("around"))
        )
        .withColumn("exponent", exponent)
        .withColumn("proposed_value", try_divide(value, F.pow(10.0, "exponent")))
        .filter(col("exponent") != 0)
        .filter(F.abs(col("proposed_value") - median) <= F.abs(median) * tolerance)
        .filter(F.abs(value - median) > mad * mad_threshold)
        .select(*OBSERVATION_KEY, value, median, "exponent", "proposed_value")
    )


def effect_on_gold(silver: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the gold rows the proposals would change, with ``old_`` and ``new_`` metrics.

    Includes months with a proposal and months that use them as their month-over-month baseline.
    """
    repaired = silver.join(proposals, "series_code", "left_semi").join(
        proposals.select(*OBSERVATION_KEY, "proposed_value"), OBSERVATION_KEY, "left"
    )
    versions = {"old": col("value"), "new": coalesce("proposed_value", "value")}
    metrics = {
        f"{version}_{name}_value": agg_func(values)
        for name, agg_func in {"avg": avg, "min": F.min, "max": F.max}.items()
        for version, values in versions.items()
    }
    prev_averages = {
        f"{v}_prev_avg_value": lag(f"{v}_avg_value").over(by_month()) for v in versions
    }
    mom_changes = {
        f"{v}_mom_pct": pct_change(col(f"{v}_avg_value"), col(f"{v}_prev_avg_value"))
        for v in versions
    }
    is_affected = F.max("proposals").over(by_month().rowsBetween(-1, 0)) > 0
    return (
        aggregate_months(repaired, proposals=count("proposed_value"), **metrics)
        .withColumns({"changes": is_affected, **prev_averages})
        .filter("changes")
        .select(
            "series_code", format_year_month(), "proposals", *metrics, *prev_averages
        )
        .withColumns(mom_changes)
    )


def with_effects(proposals: DataFrame, effects: DataFrame) -> DataFrame:
    """Join each proposal to its month's mean and change, before and after all repairs."""
    metric_columns = ["old_avg_value", "new_avg_value", "old_mom_pct", "new_mom_pct"]
    joined = with_year_month(proposals).join(effects, MONTH_KEY)
    return joined.select(*proposals.columns, "year_month", *metric_columns)


def _lower_median(values: Column) -> Column:
    return sort_array(values)[shiftright(array_size(values) - 1, 1)]
