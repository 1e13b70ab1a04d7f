"""Validate trend decomposition, level shift detection and smoothing against brute-force results."""

import math
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from serieslake.operators import decomposition
from serieslake.queries import analysis, shared_sql
from tests.comparison import run_sql
from tests.rows import make_df, monthly, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_series(rows: list[tuple]) -> dict[str, list[tuple]]:
    grouped = defaultdict(list)
    for code, *rest in sorted(rows):
        grouped[code].append(tuple(rest))
    return grouped


def get_long_histories(agg_expr: str, data_dir: str) -> dict[str, list[tuple]]:
    sql = f"SELECT series_code, strftime(obs_date, '%Y-%m'), {agg_expr} FROM {shared_sql.FINITE}"
    rows = [
        tuple(row.values())
        for row in run_sql(f"{sql} GROUP BY ALL", data_dir).to_pylist()
    ]
    return {
        code: months
        for code, months in group_by_series(rows).items()
        if len(months) >= 24
    }


def test_trend_matches_dense_normal_equations_solution(spark, data_dir):
    result = group_by_series(
        collect_sorted_tuples(analysis.trend_cycle_split(spark, data_dir))
    )
    expected = get_long_histories("avg(value)", data_dir)
    assert result.keys() == expected.keys()
    for code, history in expected.items():
        months, means = zip(*history)
        second_diff = np.diff(np.eye(len(means)), 2, axis=0)
        trend = np.linalg.solve(
            np.eye(len(means)) + 14400 * second_diff.T @ second_diff, means
        )
        actual_months, *actual_values = zip(*result[code])
        assert actual_months == months
        tolerance = 1e-8 * np.abs(means).max()
        np.testing.assert_allclose(
            actual_values, [means, trend, means - trend], rtol=0, atol=tolerance
        )


def test_linear_series_equals_its_trend_across_gaps(spark):
    rows = monthly("line", [*range(10), None, math.nan, *range(10, 24)])
    rows += monthly("short", range(23))
    result = collect_sorted_tuples(
        decomposition.decompose_trend_cycle(make_df(spark, "observations", rows)),
        "trend",
    )
    assert [trend for (trend,) in result] == pytest.approx(list(range(24)), abs=1e-8)


def min_segmentation_cost(closes: np.ndarray, penalty: float) -> float:
    @cache
    def min_cost_from(start: int) -> float:
        if start == len(closes):
            return -penalty
        ends = range(start + 6, len(closes) + 1)
        costs = (
            closes[start:end].var() * (end - start) + penalty + min_cost_from(end)
            for end in ends
        )
        return min(costs, default=math.inf)

    return min_cost_from(0)


def test_level_shift_segments_cover_all_closes_at_minimum_cost(spark, data_dir):
    result = group_by_series(
        collect_sorted_tuples(analysis.level_shifts(spark, data_dir))
    )
    expected = get_long_histories("arg_max(value, obs_date)", data_dir)
    assert result.keys() == expected.keys()
    for code, history in expected.items():
        months = [month for month, _ in history]
        closes = np.array([close for _, close in history])
        penalty = 2 * math.log(len(closes)) * closes.var()
        cost, start = -penalty, 0
        for first_month, last_month, count, mean in result[code]:
            segment = closes[start : start + count]
            assert count >= 6 and (first_month, last_month) == (
                months[start],
                months[start + count - 1],
            )
            assert mean == pytest.approx(segment.mean(), rel=1e-9, abs=1e-9)
            cost = cost + segment.var() * count + penalty
            start = start + count
        assert start == len(closes)
        assert cost == pytest.approx(min_segmentation_cost(closes, penalty), rel=1e-9)


def test_detects_small_shift_in_large_values_and_no_shift_in_constant_series(spark):
    rows = monthly("step", [1e12] * 18 + [1e12 + 1] * 6) + monthly("flat", [0.1] * 30)
    shifts_df = decomposition.detect_level_shifts(make_df(spark, "observations", rows))
    assert collect_sorted_tuples(
        shifts_df, "series_code", "first_month", "month_count"
    ) == [
        ("flat", "2015-01", 30),
        ("step", "2015-01", 18),
        ("step", "2016-07", 6),
    ]


def test_smoothing_weights_are_configurable(spark):
    silver_df = make_df(spark, "observations", monthly("a", [10, math.nan, 14, 13]))
    smoothed_df = decomposition.exponential_smoothing(
        silver_df, level_weight=0.5, slope_weight=0.25
    )
    estimates = [row[3:] for row in collect_sorted_tuples(smoothed_df)]
    assert estimates == [(None, 10, 0), (10, 12, 0.5), (12.5, 12.75, 0.5625)]
