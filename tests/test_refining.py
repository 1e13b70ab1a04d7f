"""Tests for the bronze-to-silver and silver-to-gold transformations."""

import math
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from serieslake.operators import cleaning, indicators
from serieslake.schemas import SILVER_COLUMNS
from serieslake.sources.inputs import SNAPSHOTS
from tests import example
from tests.comparison import assert_same_rows
from tests.rows import day, make_df, monthly, make_snapshot, collect_sorted_tuples


def test_worked_example(spark):
    silver = cleaning.to_silver(make_df(spark, "snapshots", example.SNAPSHOTS))
    assert silver.count() == 11
    assert collect_sorted_tuples(indicators.to_gold(silver)) == example.GOLD


def test_invalid_point_does_not_overwrite_older_valid_point(spark):
    silver = cleaning.to_silver(make_df(spark, "snapshots", example.SNAPSHOTS))
    assert (
        "11",
        "feed",
        day("2024-01-31"),
        12.0,
        day("2024-03-01"),
    ) in collect_sorted_tuples(silver)


def test_fast_path_matches_chained_transforms(spark, odd_dir):
    bronze = SNAPSHOTS.read(spark, odd_dir)
    expected = (
        bronze.transform(cleaning.flatten_points)
        .transform(cleaning.type_points)
        .transform(cleaning.valid_points)
        .transform(cleaning.dedup_observations)
    )
    assert_same_rows(cleaning.to_silver(bronze), expected.select(*SILVER_COLUMNS))


_POINTS = st.lists(
    st.tuples(st.integers(1, 3), st.none() | st.integers(-5, 5)), max_size=4
)
_SNAPSHOTS = st.dictionaries(
    st.integers(-(2**63), 2**63 - 1),
    st.tuples(
        st.sampled_from(["7", "007"]),
        st.dates() | st.just(date(2024, 3, 1)),
        st.sampled_from([0, 254, 600]),
        _POINTS,
    ),
    min_size=4,
    max_size=25,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(_SNAPSHOTS)
def test_keeps_latest_valid_point_for_any_ids_dates_and_positions(spark, snapshots):
    rows, expected = [], {}
    for snapshot_id, (code, run_date, padding, points) in sorted(
        snapshots.items(), key=lambda item: (item[1][1], item[0])
    ):
        raw_points = [
            (f"0{day_of_month}/01/2024", str(value)) for day_of_month, value in points
        ]
        rows.append(
            make_snapshot(
                snapshot_id, code, run_date.isoformat(), [None] * padding + raw_points
            )
        )
        for day_of_month, value in points:
            if value is not None:
                expected[code, date(2024, 1, day_of_month)] = (value, run_date)
    silver = cleaning.to_silver(make_df(spark, "snapshots", rows[::-1] + rows)).drop(
        "source"
    )
    assert collect_sorted_tuples(silver) == sorted(
        (*key, *latest) for key, latest in expected.items()
    )


def test_non_finite_values_follow_ieee_arithmetic(spark):
    silver = make_df(spark, "observations", monthly("a", [1, math.inf, 2, math.nan]))
    changes = [
        change
        for _, change in collect_sorted_tuples(
            indicators.to_gold(silver), "year_month", "mom_pct"
        )
    ]
    assert changes[:2] == [None, math.inf]
    assert all(math.isnan(change) for change in changes[2:])


def test_exact_means_are_independent_of_summation_order(spark):
    values = {"cancels": [0.1, 0.2, -0.3], "infinite": [1.0, math.inf, 2.0]}
    rows = [
        (code, None, date(2024, 1, day_of_month), value, date(2024, 2, 1))
        for code in values
        for day_of_month, value in enumerate(values[code], 1)
    ]
    stats = indicators.monthly_stats(
        make_df(spark, "observations", rows), exact_scale=6
    )
    assert collect_sorted_tuples(stats, "series_code", "avg_value") == [
        ("cancels", 0.0),
        ("infinite", math.inf),
    ]
