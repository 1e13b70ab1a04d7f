"""Similarity search and model fitting across all series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from serieslake.models import forecasting, nowcast, revision_odds, structure
from serieslake.operators import comovement
from serieslake.operators.comovement import MonthRange
from serieslake.sources.inputs import CATALOG, OBSERVATIONS, SNAPSHOTS

PROFILE_MONTHS = MonthRange("2021-10", "2023-09")


def _load_change_profiles(
    spark: SparkSession, data_dir: str, months: MonthRange
) -> DataFrame:
    return comovement.build_change_profiles(OBSERVATIONS.read(spark, data_dir), months)


def similar_series(
    spark: SparkSession, data_dir: str, months: MonthRange = PROFILE_MONTHS
) -> DataFrame:
    """Find pairs of series with nearly identical monthly change profiles.

    This detects rescaled copies and near-duplicates that an exact value comparison would miss.
    """
    return comovement.find_similar_series(
        _load_change_profiles(spark, data_dir, months)
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, months: MonthRange = PROFILE_MONTHS
) -> DataFrame:
    """Group series with nearly identical change profiles into connected components.

    A single series can then represent each group.
    """
    return comovement.comovement_groups(_load_change_profiles(spark, data_dir, months))


def series_clusters(
    spark: SparkSession, data_dir: str, months: MonthRange = PROFILE_MONTHS
) -> DataFrame:
    """Assign series to eight clusters based on their monthly change profiles.

    A large ``distance`` indicates an outlier.
    """
    return structure.cluster_series(_load_change_profiles(spark, data_dir, months))


def common_factors(
    spark: SparkSession, data_dir: str, months: MonthRange = PROFILE_MONTHS
) -> DataFrame:
    """Extract the three common factors that explain the most variance in monthly changes.

    They reduce thousands of series to three that can be plotted on one chart.
    """
    return structure.extract_common_factors(
        _load_change_profiles(spark, data_dir, months), months
    )


def series_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoregressive model per series and forecast the next monthly close.

    A positive slope indicates momentum; a negative slope indicates that changes tend to reverse.
    """
    return forecasting.series_autoregression(OBSERVATIONS.read(spark, data_dir))


def monthly_forecast(
    spark: SparkSession, data_dir: str, test_year: int = 2023
) -> DataFrame:
    """Backtest one-month-ahead forecasts against the actual values in ``test_year``.

    Rows include ``previous_close`` as a naive baseline; a model is useful only where it beats this.
    """
    return forecasting.backtest(OBSERVATIONS.read(spark, data_dir), test_year)


def revision_risk(
    spark: SparkSession,
    data_dir: str,
    train_until: date = date(2024, 3, 31),
    score_from: date = date(2024, 5, 1),
    score_until: date = date(2024, 5, 31),
) -> DataFrame:
    """Estimate the 30-day revision probability of each value first seen in the scoring period.

    A dashboard can label high-risk values as provisional.
    """
    snapshots = SNAPSHOTS.read(spark, data_dir)
    return revision_odds.revision_risk(snapshots, train_until, score_from, score_until)


def inflation_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate current-month inflation for each run date, using data available as of that date.

    The official figure is published weeks after month end, while daily series are available sooner.
    """
    silver = OBSERVATIONS.read(spark, data_dir)
    catalog = CATALOG.read(spark, data_dir)
    return nowcast.inflation_nowcast(silver, SNAPSHOTS.read(spark, data_dir), catalog)
