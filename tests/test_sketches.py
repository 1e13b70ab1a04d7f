"""Test that approximate results stay within their stated error bounds."""

import math

import pytest

from serieslake.queries import dashboard, ingestion, quality
from serieslake.queries.ingestion_sql import DAILY_DURATIONS
from serieslake.queries.quality_sql import EXACT_DISTINCT_OBSERVATIONS
from tests.comparison import run_sql
from tests.rows import collect_sorted_tuples


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(f"{sql} ORDER BY 1", data_dir).to_pylist()
    ]


def assert_quantiles(estimates, probabilities, values: list, rank_error: float) -> None:
    values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(math.floor((probability - rank_error) * count), 1)
        max_rank = min(math.ceil((probability + rank_error) * count + 1), count)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_change_quantiles(spark, data_dir):
    changes = dashboard.defined_changes(spark, data_dir).toArrow().to_pandas()
    by_month = changes[changes.mom_pct.map(math.isfinite)].groupby("year_month").mom_pct
    result = collect_sorted_tuples(dashboard.approx_change_quantiles(spark, data_dir))
    for row, (month, values) in zip(result, by_month, strict=True):
        assert row[:2] == (month, len(values))
        assert_quantiles(row[2:], [0.05, 0.5, 0.95], list(values), rank_error=0.001)


def test_fetch_latency(spark, data_dir):
    result = collect_sorted_tuples(ingestion.approx_fetch_latency(spark, data_dir))
    for row, exact in zip(
        result, query_exact_rows(DAILY_DURATIONS, data_dir), strict=True
    ):
        assert row[:3] == exact[:3]
        assert_quantiles(row[3:], [0.5, 0.95, 0.99], exact[3], rank_error=0.0001)


def test_distinct_observations(spark, data_dir):
    result = collect_sorted_tuples(
        quality.approx_distinct_observations(spark, data_dir)
    )
    for row, exact in zip(
        result, query_exact_rows(EXACT_DISTINCT_OBSERVATIONS, data_dir), strict=True
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.03)
