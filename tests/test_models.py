"""Model tests for holdout accuracy, look-ahead bias and agreement with NumPy reference results."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, sequence, when

from serieslake.models import forecasting, nowcast, revision_odds, structure
from serieslake.queries import modelling
from serieslake.queries.modelling_sql import BACKTEST_MONTHS, LABELLED_RELEASES
from serieslake.sources.inputs import OBSERVATIONS, SNAPSHOTS
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.profiles import Profiles, make_profiles_df, load_profiles, standardise
from tests.rows import make_df, make_snapshot, collect_sorted_tuples


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_backtest_has_finite_forecast_for_every_eligible_month(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    backtest = modelling.monthly_forecast(spark, data_dir)
    assert_matches_sql(backtest.drop("forecast"), BACKTEST_MONTHS, data_dir)
    assert np.isfinite(backtest.toArrow()["forecast"].to_numpy()).all()


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_forecast_outperforms_previous_close_baseline(spark, request, folder):
    forecasts = (
        modelling.monthly_forecast(spark, request.getfixturevalue(folder))
        .toArrow()
        .to_pandas()
    )
    abs_errors = (
        forecasts[["forecast", "previous_close"]].sub(forecasts.actual, axis=0).abs()
    )
    series_errors = (
        abs_errors.groupby(forecasts.series_code).sum().query("previous_close > 0")
    )
    assert (series_errors.forecast / series_errors.previous_close).median() < 0.85


def test_forecast_ignores_target_and_future_months(spark, sample_dir):
    silver = OBSERVATIONS.read(spark, sample_dir)
    multiplier = when(col("obs_date") >= date(2023, 6, 1), -7).otherwise(1)

    def backtest_through_june(observations):
        backtest = forecasting.backtest(observations, 2023)
        return backtest.where("year_month <= '2023-06'").drop("actual")

    perturbed = silver.withColumn("value", col("value") * multiplier)
    assert_same_rows(backtest_through_june(perturbed), backtest_through_june(silver))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_release_labels_reflect_revisions_within_thirty_days(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labelled = revision_odds.label_releases(SNAPSHOTS.read(spark, data_dir))
    assert_matches_sql(labelled, LABELLED_RELEASES, data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_revision_risk_outperforms_base_rate(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    releases = run_sql(LABELLED_RELEASES, data_dir).to_pandas()
    base_rate = releases.revised[releases.first_seen <= date(2024, 3, 31)].mean()
    scored = modelling.revision_risk(spark, data_dir).toArrow().to_pandas()
    assert (
        len(scored)
        == releases.first_seen.between(date(2024, 5, 1), date(2024, 5, 31)).sum()
    )
    assert scored.probability.between(0, 1).all()
    brier_score = ((scored.probability - scored.revised) ** 2).mean()
    assert brier_score < 0.9 * ((base_rate - scored.revised) ** 2).mean()


def test_revision_risk_ignores_later_runs(spark, sample_dir):
    snapshots = SNAPSHOTS.read(spark, sample_dir)
    cutoff = date(2024, 5, 6)

    def score_releases(bronze):
        scored = revision_odds.revision_risk(
            bronze, date(2024, 3, 31), date(2024, 5, 1), cutoff
        )
        return scored.drop("revised")

    assert_same_rows(
        score_releases(snapshots.where(col("run_date") <= cutoff)),
        score_releases(snapshots),
    )
    with pytest.raises(ValueError, match="not yet be known"):
        revision_odds.revision_risk(
            snapshots, date(2024, 4, 15), date(2024, 5, 1), cutoff
        )


def assert_good_clusters(
    rows: list[tuple], profiles: Profiles, num_clusters: int
) -> None:
    codes, labels, distances = (np.array(column) for column in zip(*rows))
    assert list(codes) == sorted(profiles) and set(labels) == set(range(num_clusters))
    points = np.array([profiles[code] for code in codes])
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(points)), labels], atol=1e-9
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (distances**2).sum() <= 0.85 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir", "odd_dir"])
def test_series_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = load_profiles(data_dir)
    num_clusters = min(8, len({tuple(profile) for profile in profiles.values()}))
    assert_good_clusters(
        collect_sorted_tuples(modelling.series_clusters(spark, data_dir)),
        profiles,
        num_clusters,
    )


def test_duplicate_profiles_do_not_produce_empty_clusters(spark):
    changes = np.random.RandomState(1).normal(size=(50, 24))
    profiles = {
        str(index): standardise(changes[min(index, 49)]) for index in range(2000)
    }
    rows = collect_sorted_tuples(
        structure.cluster_series(make_profiles_df(spark, profiles))
    )
    assert_good_clusters(rows, profiles, 8)


def test_clustering_raises_when_convergence_threshold_is_not_met(spark):
    profiles = {
        str(power): standardise(np.arange(24.0) ** power) for power in (1, 2, 3)
    }
    with pytest.raises(structure.ClusteringError):
        structure.cluster_series(
            make_profiles_df(spark, profiles), clusters=2, settled=1.1, attempts=1
        )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_factors_match_numpy_svd(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, singular_values, vectors = np.linalg.svd(list(load_profiles(data_dir).values()))
    factors, months, values, variance_ratios = zip(
        *collect_sorted_tuples(modelling.common_factors(spark, data_dir))
    )
    assert (factors[::24], months[0], months[-1]) == ((1, 2, 3), "2021-10", "2023-09")
    sign_aligned_vectors = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors[:3]
    ]
    np.testing.assert_allclose(values, np.ravel(sign_aligned_vectors), atol=1e-9)
    np.testing.assert_allclose(
        variance_ratios[::24],
        (singular_values**2 / (singular_values**2).sum())[:3],
        atol=1e-9,
    )


def test_factors_are_empty_with_fewer_series_than_factors(spark):
    profiles = {str(power): standardise(np.arange(24.0) ** power) for power in (1, 2)}
    assert structure.extract_common_factors(
        make_profiles_df(spark, profiles), modelling.PROFILE_MONTHS
    ).isEmpty()


@pytest.fixture(scope="module")
def economy(spark):
    """Return synthetic silver, bronze and catalog DataFrames for the nowcast tests.

    Inflation is driven by one fortnightly price series; the twenty weekly series are noise.
    """
    rng = np.random.RandomState(7)
    months = [date(2018 + index // 12, index % 12 + 1, 1) for index in range(78)]
    points = {}
    for code in ["fuel", *map(str, range(100, 120))]:
        log_returns = rng.normal(0, 0.04, len(months))
        levels = zip(months, 50 * np.exp(log_returns.cumsum()))
        days = (2, 16) if code == "fuel" else (2, 9, 16, 23)
        points[code] = [
            (month.replace(day=day), level) for month, level in levels for day in days
        ]
        if code == "fuel":
            inflation = 0.4 + 10 * log_returns + rng.normal(0, 0.05, len(months))
            points["433"] = list(zip(months, inflation))

    def get_points_as_of(code: str, run_date: date) -> list[tuple]:
        publication_lag = timedelta(days=40 if code == "433" else 1)
        return [
            (obs_date, value)
            for obs_date, value in points[code]
            if obs_date + publication_lag <= run_date
        ]

    silver_run_date = date(2023, 12, 20)
    silver = [
        (c, None, *point, silver_run_date)
        for c in points
        for point in get_points_as_of(c, silver_run_date)
    ]
    bronze = []
    for run_date in (
        month.replace(day=day) for month in months[72:] for day in (1, 12, 27)
    ):
        for code in points:
            raw_points = [
                (f"{obs_date:%d/%m/%Y}", str(value))
                for obs_date, value in get_points_as_of(code, run_date)[-9:]
            ]
            invalid_points = [
                None,
                (f"{run_date:%d/%m/%Y}", "NaN"),
                ("01/01/2030", "1e9"),
            ]
            bronze.append(
                make_snapshot(
                    len(bronze), code, run_date.isoformat(), raw_points + invalid_points
                )
            )
    catalog = make_df(
        spark, "series_catalog", [("fuel", "Fuel", "LCU"), ("100", "Rate", "%")]
    )
    return (
        make_df(spark, "observations", silver),
        make_df(spark, "snapshots", bronze),
        catalog,
    )


def test_nowcast_identifies_informative_series(economy):
    nowcasts = nowcast.inflation_nowcast(*economy).toArrow().to_pandas()
    assert len(nowcasts) == 18
    without_predictors = nowcasts[nowcasts.series_used == 0]
    assert [run_date.day for run_date in without_predictors.run_date] == [1] * 6
    assert (without_predictors.nowcast_pct == without_predictors.baseline_pct).all()
    eval_rows = nowcasts[nowcasts.series_used == 21].dropna()
    mae = (
        eval_rows[["nowcast_pct", "baseline_pct"]]
        .sub(eval_rows.published_pct, axis=0)
        .abs()
        .mean()
    )
    assert len(eval_rows) == 10 and mae.nowcast_pct < 0.4 * mae.baseline_pct


def test_nowcast_uses_series_with_short_history(economy):
    silver, bronze, catalog = economy
    short_history = silver.where("series_code != 'fuel' OR obs_date >= '2022-11-01'")
    nowcasts = (
        nowcast.inflation_nowcast(short_history, bronze, catalog).toArrow().to_pandas()
    )
    eval_rows = nowcasts[nowcasts.series_used == 21].dropna()
    mae = (
        eval_rows[["nowcast_pct", "baseline_pct"]]
        .sub(eval_rows.published_pct, axis=0)
        .abs()
        .mean()
    )
    assert len(eval_rows) == 10 and mae.nowcast_pct < 0.6 * mae.baseline_pct


def test_running_means_are_point_in_time_correct(spark):
    rng = Random(4)
    days = [date(2023, 12, 1) + timedelta(days=n) for n in range(200)]
    points = []
    for version in range(120):
        obs_date = rng.choice(days[:110:7])
        run_date = obs_date + timedelta(days=rng.choice([0, 0, 1, 9, 45, 80]))
        points.append(
            (run_date, version, rng.choice("ab"), obs_date, rng.choice([0.0, 1, 7]))
        )

    def compute_mean_as_of(code: str, as_of: date, month: date) -> float | None:
        latest_values = {
            p[3]: p[4] for p in sorted(points) if p[2] == code and p[0] <= as_of
        }
        values = [
            value
            for point_date, value in latest_values.items()
            if point_date.replace(day=1) == month
        ]
        return sum(values) / len(values) if values else None

    expected = []
    for code, day in ((code, day) for code in "ab" for day in days):
        month = day.replace(day=1)
        previous_month = (month - timedelta(days=1)).replace(day=1)
        expected.append(
            (
                code,
                day,
                compute_mean_as_of(code, day, month),
                compute_mean_as_of(code, day, previous_month),
            )
        )

    columns = ["run_date", "version", "series_code", "obs_date", "value"]
    means = nowcast.running_means(
        spark.createDataFrame(pa.table(list(zip(*points)), names=columns))
    )
    daily_means = means.withColumn("day", explode(sequence("day", "until"))).drop(
        "until"
    )
    assert collect_sorted_tuples(daily_means) == [
        row for row in expected if row[2:] != (None, None)
    ]


def test_nowcast_ignores_later_runs(economy):
    silver, bronze, catalog = economy
    cutoff_filter = col("run_date") <= date(2024, 3, 12)
    full_result = nowcast.inflation_nowcast(silver, bronze, catalog).where(
        cutoff_filter
    )
    truncated_result = nowcast.inflation_nowcast(
        silver, bronze.where(cutoff_filter), catalog
    )
    assert_same_rows(
        truncated_result.drop("published_pct"), full_result.drop("published_pct")
    )
