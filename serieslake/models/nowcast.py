"""Nowcast current-month inflation from point-in-time values of higher-frequency series.

The baseline is an AR(1) forecast from the last published value. Each series observed more often
than inflation gets a *bridge regression* of the baseline residuals on its own monthly change. The
regressions are combined by Bayesian model averaging, with a 50% prior on the null model that none
is predictive. This lets a few informative series stand out among thousands, while pure noise has
little effect on the baseline.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    exp,
    explode,
    greatest,
    lag,
    last_day,
    lead,
    least,
    lit,
    log1p,
    max_by,
    regr_slope,
    sequence,
    stddev_pop,
    struct,
    trim,
    trunc,
    try_divide,
    var_pop,
    when,
)

from serieslake.functions.dates import format_year_month, month_number
from serieslake.functions.numbers import is_finite
from serieslake.operators.revisions import revision_history
from serieslake.operators.series import (
    INFLATION,
    aggregate_months,
    filter_by_series,
    lag_calendar_month,
)
from serieslake.schemas import OBSERVATION_KEY
from serieslake.session import checkpoint

# Clip changes to this many standard deviations to limit outliers such as misplaced decimal points.
_MAX_DEVIATIONS = 3.0

# Sort key that orders an observation's values by publication. Silver rows have no version.
_PUBLICATION_ORDER = ("run_date", "version")


@dataclass(frozen=True)
class _Baseline:
    """AR(1) inflation model that reverts to ``mean`` with monthly coefficient ``persistence``."""

    mean: float | None
    persistence: float

    def expect(self, last_value: Column, horizon: Column | int) -> Column:
        mean = lit(self.mean).cast("double")
        return coalesce(
            mean + F.pow(lit(self.persistence), horizon) * (last_value - mean), mean
        )


def inflation_nowcast(
    silver: DataFrame,
    bronze: DataFrame,
    catalog: DataFrame,
    inflation_code: str = INFLATION,
) -> DataFrame:
    """Return a nowcast for each ``bronze`` run date whose month's inflation was still unpublished.

    Columns: ``run_date``, ``year_month``, ``baseline_pct``, ``nowcast_pct``, ``series_used`` and,
    for evaluation only, the eventual ``published_pct``. To avoid look-ahead bias, the model is
    fitted on ``silver`` rows that predate the first run, and no estimate uses data from a later
    run. Estimates are null if there is no inflation history.
    """
    run_dates = checkpoint(bronze.select("run_date").distinct())
    first_run, last_run = run_dates.agg(F.min("run_date"), F.max("run_date")).first()
    first_run = first_run or date.max
    rate_flags = catalog.select(
        "series_code", trim("unit").startswith("%").alias("is_rate")
    )

    history = silver.filter(
        is_finite() & (greatest("run_date", "obs_date") < first_run)
    )
    monthly = aggregate_months(history, mean=avg("value"), obs_count=count("*"))
    inflation = filter_by_series(monthly, inflation_code).withColumn(
        "last", lag_calendar_month("mean")
    )
    aggregates = avg("mean"), regr_slope("mean", "last"), avg("obs_count")
    mean, slope, obs_per_month = inflation.agg(*aggregates).first()
    baseline = _Baseline(mean, min(max(slope or 0.0, -1.0), 1.0))
    residuals = inflation.select(
        "month", (col("mean") - baseline.expect(col("last"), 1)).alias("miss")
    )
    bridge_models = _fit_bridge_regressions(monthly, rate_flags, residuals).filter(
        col("pace") > lit(obs_per_month)
    )

    points = checkpoint(
        _get_published_points(silver, bronze, first_run, inflation_code)
    )
    published = filter_by_series(points, inflation_code).withColumn(
        "month", month_number("obs_date")
    )
    actuals = published.groupBy("month").agg(
        max_by("value", struct(*_PUBLICATION_ORDER)).alias("published_pct")
    )
    horizon = col("month") - col("latest.month")
    return (
        run_dates.withColumn("month", month_number("run_date"))
        .join(_latest_by_day(published, last_run), "run_date", "left")
        .filter(col("latest").isNull() | (horizon > 0))
        .withColumn("baseline_pct", baseline.expect(col("latest.value"), horizon))
        .join(_compute_daily_corrections(points, bridge_models), "run_date", "left")
        .fillna(0, ["correction", "series_used"])
        .join(actuals, "month", "left")
        .select(
            "run_date",
            format_year_month(),
            "baseline_pct",
            (col("baseline_pct") + col("correction")).alias("nowcast_pct"),
            "series_used",
            "published_pct",
        )
    )


def _monthly_change(mean: Column, previous_mean: Column) -> Column:
    """Return the monthly difference for series quoted in percent, or else the relative change."""
    denominator = when(col("is_rate"), 1.0).otherwise(
        F.abs(mean) + F.abs(previous_mean)
    )
    return try_divide(mean - previous_mean, denominator)


def _fit_bridge_regressions(
    monthly: DataFrame, rate_flags: DataFrame, residuals: DataFrame
) -> DataFrame:
    """Fit a bridge regression per series and compute its log Bayes factor, ``log_evidence``.

    Zellner's unit-information g-prior (equivalent to one month of data) shrinks the slope and
    limits the evidence for series with a short history, regardless of goodness of fit.
    """
    models = (
        monthly.join(rate_flags, "series_code", "left")
        .withColumn("move", _monthly_change(col("mean"), lag_calendar_month("mean")))
        .filter(is_finite("move"))
        .join(broadcast(residuals), "month")
        .groupBy("series_code", "is_rate")
        .agg(
            count("*").alias("months"),
            avg("obs_count").alias("pace"),
            avg("move").alias("usual_move"),
            stddev_pop("move").alias("deviation"),
            regr_slope("miss", "move").alias("slope"),
            var_pop("miss").alias("miss_variance"),
        )
    )
    months = col("months")
    r_squared = try_divide((col("slope") * col("deviation")) ** 2, "miss_variance")
    unexplained = greatest(1 - r_squared, lit(0.0))
    twice_log_evidence = (months - 2) * log1p(months) - (months - 1) * log1p(
        months * unexplained
    )
    shrunk_slope = col("slope") * months / (months + 1)
    return models.filter(is_finite(r_squared)).withColumns(
        {"log_evidence": twice_log_evidence / 2, "slope": shrunk_slope}
    )


def _get_published_points(
    silver: DataFrame, bronze: DataFrame, first_run: date, inflation_code: str
) -> DataFrame:
    """Return recent finite values with their run dates, excluding future-dated observations."""
    start_date = (first_run.replace(day=1) - timedelta(days=1)).replace(day=1)
    silver_points = silver.select(*OBSERVATION_KEY, "value", "run_date")
    bronze_points = (
        revision_history(bronze)
        .withColumnRenamed("valid_from", "run_date")
        .drop("valid_to")
    )
    in_scope = (col("obs_date") >= start_date) | (col("series_code") == inflation_code)
    points = bronze_points.unionByName(silver_points, allowMissingColumns=True)
    return points.filter(in_scope & is_finite() & (col("obs_date") <= col("run_date")))


def _latest_by_day(published: DataFrame, last_run: date | None) -> DataFrame:
    """Forward-fill the ``latest`` published month and value to every day up to ``last_run``."""
    series_window = Window.partitionBy("series_code").orderBy("run_date")
    valid_until = date_sub(lead("run_date").over(series_window), 1)
    return (
        published.groupBy("series_code", "run_date")
        .agg(F.max(struct("month", *_PUBLICATION_ORDER, "value")).alias("latest"))
        .withColumn("latest", F.max("latest").over(series_window))
        .withColumn("until", coalesce(valid_until, greatest("run_date", lit(last_run))))
        .select(explode(sequence("run_date", "until")).alias("run_date"), "latest")
    )


def _compute_daily_corrections(
    points: DataFrame, bridge_models: DataFrame
) -> DataFrame:
    """Compute each day's model-averaged baseline ``correction`` and ``series_used`` count."""
    predictor_points = points.join(bridge_models, "series_code", "left_semi")
    features = checkpoint(
        running_means(predictor_points).join(bridge_models, "series_code")
    )
    centered_change = _monthly_change(col("mean"), col("previous_mean")) - col(
        "usual_move"
    )
    limit = col("deviation") * _MAX_DEVIATIONS
    predictions = features.filter(is_finite(centered_change)).select(
        explode(sequence("day", "until")).alias("run_date"),
        (col("slope") * greatest(-limit, least(centered_change, limit))).alias("vote"),
        "log_evidence",
    )
    # Subtract each day's maximum log evidence before exponentiating to avoid overflow.
    daily_max = predictions.groupBy("run_date").agg(
        greatest(F.max("log_evidence"), lit(0)).alias("peak")
    )
    weight = exp(col("log_evidence") - col("peak"))
    null_model_weight = exp(-col("peak"))
    return (
        predictions.join(broadcast(daily_max), "run_date")
        .groupBy("run_date")
        .agg(
            (F.sum(weight * col("vote")) / F.sum(weight + null_model_weight)).alias(
                "correction"
            ),
            count("*").alias("series_used"),
        )
    )


def running_means(points: DataFrame) -> DataFrame:
    """Compute each series' month-to-date ``mean`` and prior-month ``previous_mean``.

    Each row is valid from ``day`` to ``until``. A new or revised point contributes a delta to its
    month's sum and count. Each delta is applied twice: to its own month, and to the next month as
    the base period for comparison.
    """
    revision_window = Window.partitionBy(*OBSERVATION_KEY).orderBy(*_PUBLICATION_ORDER)
    is_base_period = col("months_on") == 1
    deltas = {
        "total": col("value") - coalesce("known", lit(0.0)),
        "size": col("known").isNull().cast("int"),
    }
    period_deltas = {
        name: when(~is_base_period, delta) for name, delta in deltas.items()
    }
    period_deltas |= {
        f"base_{name}": when(is_base_period, delta) for name, delta in deltas.items()
    }
    month_window = Window.partitionBy("series_code", "target").orderBy("day")
    running_totals = {name: F.sum(name).over(month_window) for name in period_deltas}
    valid_until = date_sub(lead("day").over(month_window), 1)
    return (
        points.withColumn("known", lag("value").over(revision_window))
        .filter(~col("known").eqNullSafe(col("value")))
        .withColumn("months_on", explode(array(lit(0), lit(1))))
        .withColumn("target", add_months(trunc("obs_date", "month"), "months_on"))
        .filter(col("run_date") <= last_day("target"))
        .groupBy("series_code", "target", greatest("run_date", "target").alias("day"))
        .agg(*(F.sum(delta).alias(name) for name, delta in period_deltas.items()))
        .select(
            "series_code",
            "day",
            coalesce(valid_until, last_day("target")).alias("until"),
            (running_totals["total"] / running_totals["size"]).alias("mean"),
            (running_totals["base_total"] / running_totals["base_size"]).alias(
                "previous_mean"
            ),
        )
    )
