"""Estimate the probability that a newly published value is revised within a given horizon.

Revision rates vary widely between series, and most series have few releases. A beta-binomial model
shrinks each series' rate towards the pooled rate, with the amount of shrinkage determined by the
between-series variance.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from serieslake.operators.revisions import served_values, filter_since_first_run
from serieslake.schemas import OBSERVATION_KEY
from serieslake.session import checkpoint

HORIZON_DAYS = 30

# Bounds on the intraclass correlation: the fraction of variance due to differences between series.
_LEAST_CORRELATION = 1e-3
_GREATEST_CORRELATION = 0.5


def label_releases(bronze: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Label tracked observations with ``first_seen`` and a within-horizon ``revised`` flag."""
    within_horizon = datediff("appeared", "first_seen") <= horizon_days
    releases = (
        served_values(bronze)
        .groupBy(*OBSERVATION_KEY, col("first.run_date").alias("appeared"))
        .agg(count("*").alias("new_values"))
        .withColumn(
            "first_seen", F.min("appeared").over(Window.partitionBy(*OBSERVATION_KEY))
        )
        .filter(within_horizon)
        .groupBy(*OBSERVATION_KEY, "first_seen")
        .agg((F.sum("new_values") > 1).alias("revised"))
    )
    return filter_since_first_run(releases, bronze)


def revision_risk(
    bronze: DataFrame,
    train_until: date,
    score_from: date,
    score_until: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict the revision ``probability`` of each release first seen in the scoring period.

    The model is trained on releases first seen on or before ``train_until``. Their labels must be
    known by ``score_from`` to avoid data leakage.
    """
    if train_until + timedelta(days=horizon_days) > score_from:
        raise ValueError(
            "The training labels would not yet be known when scoring starts"
        )
    releases = checkpoint(label_releases(bronze, horizon_days))
    training_counts = (
        releases.filter(col("first_seen") <= train_until)
        .groupBy("series_code")
        .agg(count("*").alias("releases"), count_if("revised").alias("revisions"))
    )
    prior_mean, prior_strength = _fit_beta_prior(training_counts)
    probability = (col("revisions") + prior_mean * prior_strength) / (
        col("releases") + prior_strength
    )
    return (
        releases.filter(col("first_seen").between(score_from, score_until))
        .join(training_counts, "series_code", "left")
        .fillna(0, ["releases", "revisions"])
        .select(*releases.columns, probability.alias("probability"))
    )


def _fit_beta_prior(training_counts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and effective sample size by the method of moments."""
    releases = col("releases").cast("double")
    revisions = col("revisions").cast("double")
    num_series, num_releases, num_revised, sum_sq_sizes, weighted_sum_sq_rates = (
        training_counts.agg(
            count("*"),
            F.sum(releases),
            F.sum(revisions),
            F.sum(releases * releases),
            F.sum(revisions * revisions / releases),
        ).first()
    )
    if not num_series:
        return 0.5, 1.0
    pooled_rate = num_revised / num_releases
    scale = num_releases - sum_sq_sizes / num_releases - (num_series - 1)
    if pooled_rate in (0, 1) or scale <= 0:
        return pooled_rate, 1 / _LEAST_CORRELATION
    chi_square = (weighted_sum_sq_rates - num_revised * pooled_rate) / (
        pooled_rate * (1 - pooled_rate)
    )
    correlation = (chi_square - (num_series - 1)) / scale
    return (
        pooled_rate,
        1 / min(max(correlation, _LEAST_CORRELATION), _GREATEST_CORRELATION) - 1,
    )
