"""Tests for time series metrics on small inputs with hand-calculated expected results."""

from math import e, inf, nan

import pytest

from serieslake.queries import analysis, dashboard, modelling
from tests.rows import make_observations, monthly


def test_year_over_year_uses_exact_12_month_lag(ask):
    values = [-2, 0, None, 8, *[None] * 8, -1, 5, 7]
    assert ask(analysis.year_over_year, observations=monthly("a", values))[3:] == [
        ("a", "2016-01", -1, -2, -50),
        ("a", "2016-02", 5, 0, None),
        ("a", "2016-03", 7, None, None),
    ]


def test_period_rollup_weights_observations_equally(ask):
    assert ask(
        analysis.period_rollup,
        observations=make_observations("a", {-1: 6, 0: 1, 1: 2, 89: 9, 90: 2}),
    ) == [
        ("a", "all", "all", 4, 1, 9, 5, 4),
        ("a", "quarter", "2022-Q4", 6, 6, 6, 1, 1),
        ("a", "quarter", "2023-Q1", 4, 1, 9, 3, 2),
        ("a", "quarter", "2023-Q2", 2, 2, 2, 1, 1),
        ("a", "year", "2022", 6, 6, 6, 1, 1),
        ("a", "year", "2023", 3.5, 1, 9, 4, 3),
    ]


def test_monthly_open_close_skips_non_finite_values_and_compares_only_adjacent_months(
    ask,
):
    rows = make_observations("a", {0: nan, 1: 3, 20: 5, 30: inf, 31: 4.5, 95: 9})
    assert ask(analysis.monthly_open_close, observations=rows) == [
        ("a", "2023-01", "2023-01-02", 3, "2023-01-21", 5, None),
        ("a", "2023-02", "2023-02-01", 4.5, "2023-02-01", 4.5, -0.5),
        ("a", "2023-04", "2023-04-06", 9, "2023-04-06", 9, None),
    ]


def test_rolling_window_includes_day_90_and_excludes_day_91(ask):
    assert ask(
        analysis.rolling_stats,
        observations=make_observations("a", {0: 1, 45: 3, 50: nan, 90: 5, 91: 7}),
    ) == [
        ("a", "2023-01-01", 1, 1, None, 1, 1),
        ("a", "2023-02-15", 2, 2, 1.414214, 1, 3),
        ("a", "2023-04-01", 3, 3, 2, 1, 5),
        ("a", "2023-04-02", 3, 5, 2, 3, 7),
    ]


def test_rolling_stats_do_not_overflow_on_extreme_values(ask):
    rows = make_observations(
        "a", {0: 1.7e308, 1: 1.7e308, 2: 0, 3: -1.7e308, 4: -1.7e308}
    )
    stats = ask(
        analysis.rolling_stats,
        "window_count",
        "avg_value",
        "stddev_value",
        observations=rows,
    )
    assert stats[1] == (2, 1.7e308, 0) and stats[4] == (5, 0, pytest.approx(1.7e308))


def test_forward_fill_stops_after_90_days_or_at_table_max_date(ask):
    filled = ask(
        analysis.daily_fill,
        observations=make_observations("a", {0: 1, 93: 2})
        + make_observations("b", {94: nan}),
    )
    assert len(filled) == 93 and filled[-3:] == [
        ("a", "2023-04-01", "2023-01-01", 1, 90),
        ("a", "2023-04-04", "2023-04-04", 2, 0),
        ("a", "2023-04-05", "2023-04-04", 2, 1),
    ]


def test_returning_to_previous_value_starts_new_constant_run(ask):
    rows = make_observations("a", {0: 2, 1: nan, 20: 2, 21: 3, 22: 2, 23: 2, 24: 2})
    assert ask(analysis.level_spells, observations=rows) == [
        ("a", "2023-01-01", "2023-01-21", 2, 2, 3),
        ("a", "2023-01-23", "2023-01-25", 3, 2, None),
    ]


def test_volatility_excludes_returns_spanning_more_than_7_days(ask):
    rows = make_observations("a", {0: 1, 3: 0, 7: e, 15: e**5, 16: e**8, 31: 1, 32: 2})
    assert ask(analysis.return_volatility, observations=rows) == [
        ("a", "2023-01", 2, 2, 1.414214)
    ]


def test_max_drawdown_breaks_ties_by_earliest_date(ask):
    rows = (
        monthly("a", [4, 4, 2, 4, 8, 4]) + monthly("b", [5, 4]) + monthly("c", [5, 0])
    )
    assert ask(analysis.max_drawdown, observations=rows + monthly("d", [1, 2])) == [
        ("a", "2015-01-01", "2015-03-01", "2015-04-01", -50),
        ("b", "2015-01-01", "2015-02-01", None, -20),
    ]


def test_trailing_compounded_rate_requires_all_12_months(ask):
    rows = monthly("a", [100, *[0] * 10, 50, 10, -100, 10]) + monthly("b", [1])
    catalog = [("a", "", "% per month"), ("b", "", "% per month ")]
    assert ask(analysis.compounded_rates, observations=rows, series_catalog=catalog)[
        10:
    ] == [
        ("a", "2015-11", 0, 100, None),
        ("a", "2015-12", 50, 200, 200),
        ("a", "2016-01", 10, 10, 65),
        ("a", "2016-03", 10, 21, None),
    ]


def test_real_interest_rate_divides_by_inflation_factor(ask):
    rows = make_observations("11", {0: 10, 1: 10, 31: 1}) + make_observations(
        "433", {0: 10}
    )
    catalog = [("11", "", "% per day")]
    assert ask(
        analysis.real_interest_rates, observations=rows, series_catalog=catalog
    ) == [
        ("11", "2023-01", 21, 10, 10),
        ("11", "2023-02", 1, None, None),
    ]


def test_inflation_adjustment_uses_latest_inflation_month_as_base(ask):
    rows = monthly("a", [10, 10, 10, 10, 10]) + monthly("433", [7, 100, None, 50])
    assert ask(
        analysis.inflation_adjusted,
        observations=rows,
        series_catalog=[("a", "", "LCU")],
    ) == [
        ("a", "2015-01", 10, 3, 30),
        ("a", "2015-02", 10, 1.5, 15),
        ("a", "2015-03", 10, None, None),
        ("a", "2015-04", 10, 1, 10),
        ("a", "2015-05", 10, None, None),
    ]


def test_exchange_rate_is_forward_filled_up_to_7_days_and_never_backfilled(ask):
    rows = (
        make_observations("1", {1: 4, 2: 0})
        + make_observations("local", {0: 8, 8: 8, 9: 8})
        + make_observations("foreign", {1: 3})
    )
    catalog = [("local", "", "LCU"), ("foreign", "", "FCU")]
    assert ask(
        analysis.currency_conversion, observations=rows, series_catalog=catalog
    ) == [
        ("foreign", "2023-01-02", "FCU", "2023-01-02", 4, 12, 3),
        ("local", "2023-01-01", "LCU", None, None, 8, None),
        ("local", "2023-01-09", "LCU", "2023-01-02", 4, 8, 2),
        ("local", "2023-01-10", "LCU", None, None, 8, None),
    ]


def test_correlation_requires_12_pairs_and_nonzero_variance(ask):
    rows = (
        monthly("11", [0, 1] * 7)
        + monthly("a", [5, 3] * 7)
        + monthly("line", range(13))
    )
    assert ask(analysis.headline_correlation, observations=rows) == [
        ("a", "11", 0, 13, -1),
        ("a", "11", 1, 12, 1),
        ("line", "11", 0, 12, None),
    ]


def test_seasonal_adjustment_removes_january_peak_and_requires_24_months(ask):
    values = [month + (12 if month % 12 == 0 else 0) for month in range(24)]
    rows = ask(
        analysis.seasonal_adjustment,
        observations=monthly("a", values) + monthly("b", values[1:]),
    )
    assert len(rows) == 24 and [rows[0], rows[6], rows[12]] == [
        ("a", "2015-01", 12, None, 11, 1),
        ("a", "2015-07", 6, 7, -1, 7),
        ("a", "2016-01", 24, 13, 11, 13),
    ]


def test_autoregression_forecasts_alternating_changes(ask):
    closes = [2 * month + month % 2 for month in range(14)]
    rows = (
        monthly("a", closes) + monthly("short", closes[1:]) + monthly("line", range(20))
    )
    assert ask(modelling.series_autoregression, observations=rows) == [
        ("a", 12, 4, -1, "2016-03", 28)
    ]


def test_top_movers_breaks_tie_at_rank_10_by_ascending_series_code(ask):
    rows = [row for n in range(9) for row in monthly(f"big{n}", [100, 120 + n])]
    rows += (
        monthly("9", [100, 105])
        + monthly("10", [100, 95])
        + monthly("endless", [1, inf])
    )
    movers = ask(
        dashboard.top_movers, observations=rows, series_catalog=[("10", "Ten", "")]
    )
    assert [movers[0], *movers[9:]] == [
        ("2015-02", 1, "big8", None, 28),
        ("2015-02", 10, "10", "Ten", -5),
    ]


def test_series_is_stale_when_more_than_90_days_behind(ask):
    rows = (
        make_observations("7", {0: 1})
        + make_observations("b", {1: 1})
        + make_observations("c", {91: nan})
    )
    catalog = [("007", "", ""), ("b", "", "")]
    assert ask(
        dashboard.series_freshness, observations=rows, series_catalog=catalog
    ) == [
        ("007", True, None, None, "no_data"),
        ("7", False, "2023-01-01", 91, "stale"),
        ("b", True, "2023-01-02", 90, "fresh"),
        ("c", False, "2023-04-02", 0, "fresh"),
    ]
