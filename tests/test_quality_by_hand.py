"""Data quality checks on API responses, snapshots and series, with hand-computed expectations."""

from math import inf, nan

from serieslake.queries import ingestion, quality
from tests.rows import (
    make_response,
    make_observations,
    day,
    instant,
    monthly,
    run,
    make_snapshot,
)


def served(
    snapshot_id: int, run_date: str, values: dict, code="a", source="feed"
) -> tuple:
    """Build a 2024 snapshot row from a run date and observation dates given as ``MM-dd``."""
    points = [
        (f"{day(f'2024-{month_day}'):%d/%m/%Y}", str(value))
        for month_day, value in values.items()
    ]
    return make_snapshot(snapshot_id, code, f"2024-{run_date}", points, source)


def landed_at(timestamp: str, row: tuple) -> tuple:
    return *row[:-1], instant(timestamp)


def test_backfill_plan_splits_gaps_into_91_day_requests(ask):
    rows = [served(1, "01-01", {}), served(2, "04-01", {}), served(3, "07-02", {})]
    assert ask(
        ingestion.backfill_plan,
        snapshots=[*rows, make_snapshot(4, "a", "2024-10-03", None)],
    ) == [
        ("a", "2024-04-02", "2024-04-02", 1),
        ("a", "2024-07-03", "2024-10-01", 91),
        ("a", "2024-10-02", "2024-10-03", 2),
    ]


def test_same_day_runs_share_widest_fetch_window(ask):
    runs = [run(1, "2024-03-31 01:00", "a", 7), run(2, "2024-03-31 23:59", "a", 30)]
    columns = "run_date", "start_date", "requests_saved"
    rows = ask(
        ingestion.shared_fetch_plan,
        *columns,
        ingest_runs=[*runs, run(3, "2024-04-01", "a", 7)],
    )
    assert rows == [("2024-03-31", "2024-03-01", 1), ("2024-04-01", "2024-03-25", 0)]


def test_renamed_field_is_reported_as_schema_drift(ask):
    original = '{"valor": 1.5, "data": ""}'
    renamed = '{"data": "", "value": "1"}'
    rows = [
        make_response(1, 1, "a", f"[{original}, {original}]"),
        make_response(2, 1, "a", f"[{original}, 7, {renamed}]"),
    ]
    assert ask(ingestion.field_drift, api_responses=[*rows, rows[0]]) == [
        ("2024-03-01", "data,valor", 2, True),
        ("2024-03-01", "data,value", 1, False),
    ]


def test_most_fetched_series_one_percent_threshold_is_inclusive(ask):
    counts = {"hot": 296, "edge": 3, "seldom": 1}
    rows = [
        served(len(code), "01-01", {}, code)
        for code, count in counts.items()
        for _ in range(count)
    ]
    assert ask(ingestion.most_fetched_series, snapshots=rows) == [
        ("edge", 3),
        ("hot", 296),
    ]


def test_failure_streak_requires_three_consecutive_failures(ask):
    bodies = [None, "[", "[]", "", "{}", None, "[]", None, None, None, None]
    rows = [
        make_response(response_id, 1, "a", body)
        for response_id, body in enumerate(bodies)
    ]
    assert ask(ingestion.fetch_failure_streaks, api_responses=rows + rows) == [
        (
            "a",
            3,
            "2024-03-01T12:00:03",
            "2024-03-01T12:00:05",
            3,
            "2024-03-01T12:00:06",
        ),
        ("a", 7, "2024-03-01T12:00:07", "2024-03-01T12:00:10", 4, None),
    ]


def test_quarantined_point_gets_first_matching_reason(ask):
    valid_date = "01/02/2024"
    points = [
        (valid_date, "NaN"),
        None,
        (" ", "x"),
        ("31/02/2024", None),
        (valid_date, ""),
        (valid_date, "4,97"),
    ]
    rows = [make_snapshot(1, "a", "2024-03-01", points)] * 2
    assert ask(
        quality.point_quarantine, "position", "value_text", "reason", snapshots=rows
    ) == [
        (1, None, "null_point"),
        (2, "x", "missing_date"),
        (3, None, "bad_date"),
        (4, "", "missing_value"),
        (5, "4,97", "bad_value"),
    ]


def test_snapshot_validation_reports_every_violated_rule(ask):
    current_point = ("01/03/2024", None)
    future_point = ("02/03/2024", "1")
    rows = [
        make_snapshot(1, "a", "2024-03-01", [current_point, None, ("2/3/2024", "1")]),
        make_snapshot(2, "a", "2024-03-01", None, source=" "),
        make_snapshot(
            3, "a", "2024-03-01", [future_point, current_point, current_point]
        ),
        (4, "a", day("2024-03-01"), "feed", None, [], instant("2024-03-01")),
    ]
    assert ask(quality.snapshot_validation, "snapshot_id", "rule", snapshots=rows) == [
        (2, "no_points"),
        (2, "no_source"),
        (3, "future_date"),
        (3, "repeated_date"),
        (3, "unordered"),
        (4, "count_mismatch"),
    ]


def test_conflicting_values_are_reported_only_for_latest_run_date(ask):
    rows = [
        served(1, "02-01", {"01-01": 1, "01-02": 9, "01-03": 3}),
        served(2, "02-01", {"01-01": 2, "01-02": 4, "01-03": "3.0"}),
        served(3, "02-02", {"01-01": 5}),
    ]
    conflicts = ask(quality.contested_observations, snapshots=rows)
    assert conflicts == [("a", "2024-01-02", "2024-02-01", 4, 4, 9)]


def test_revision_summary_ignores_reverted_revisions(ask):
    rows = [
        served(1, "02-01", {"01-01": 1, "01-02": 5, "01-03": 2}),
        served(2, "02-02", {"01-01": 9, "01-02": 2, "01-03": 3}),
        served(3, "02-03", {"01-01": "1.0", "01-03": "NaN"}),
    ]
    assert ask(quality.revision_summary, snapshots=rows) == [("a", 3, 2, -1, 2, 3)]


def test_silver_as_of_excludes_snapshot_ingested_at_cutoff(ask):
    rows = [
        landed_at("2024-03-31 23:59:59", served(1, "03-20", {"03-01": 1})),
        landed_at("2024-04-01 00:00:00", served(2, "03-21", {"03-01": 2, "03-02": 7})),
    ]
    assert ask(quality.silver_as_of, snapshots=rows) == [
        ("a", "feed", "2024-03-01", 1, "2024-03-20", 2)
    ]


def test_gold_vintages_carry_forward_series_without_new_runs(ask):
    rows = [served(1, "01-31", {"01-01": 1}), served(2, "02-01", {}, "b")]
    assert ask(
        quality.gold_vintages,
        snapshots=[*rows, served(3, "04-01", {"01-01": 2, "01-02": 6})],
    ) == [
        ("2024-01", "a", "2024-01", 1, 1),
        ("2024-02", "a", "2024-01", 1, 1),
        ("2024-04", "a", "2024-01", 4, 2),
    ]


def test_observation_is_withdrawn_when_missing_on_three_run_dates(ask):
    boundary_points = {"01-02": 0, "01-05": 0}
    rows = [
        served(1, "02-01", {"01-01": 1, "01-03": 3, "01-04": 4}),
        served(2, "02-02", {**boundary_points, "01-04": 4}),
        *(
            served(n, run_date, boundary_points)
            for n, run_date in enumerate(["02-03", "02-03", "02-04"], 3)
        ),
    ]
    assert ask(quality.withdrawn_observations, snapshots=rows) == [
        ("a", "2024-01-03", 3, "2024-02-01", 3)
    ]


def test_publication_lag_uses_lower_median_for_even_counts(ask):
    rows = [
        served(1, "01-02", {}),
        served(
            2, "01-10", dict.fromkeys(["01-01", "01-02", "01-06", "01-09", "01-11"], 1)
        ),
    ]
    assert ask(quality.publication_lag, snapshots=rows) == [("a", 4, -1, 1, 8)]


def test_7_day_lookback_includes_age_7_and_excludes_age_8(ask):
    rows = [served(1, "01-01", {}), served(2, "01-09", {"01-01": 1, "01-02": "NaN"})]
    rows += [served(3, "01-31", {"01-01": 2, "01-02": "NaN"})]
    assert ask(quality.lookback_sizing, snapshots=rows)[:3] == [
        (7, 1, 1, 0, 1),
        (14, 2, 0, 0, 1),
        (30, 2, 0, 1, 0),
    ]


def test_release_calendar_steps_by_business_days_and_months_and_lists_all_series(ask):
    old_points = [(f"01/{month}/2022", "1") for month in (10, 11, 12)]
    rows = [
        served(1, "06-28", {"06-26": 1, "06-27": 1, "12-31": 1}, "working days"),
        served(2, "06-29", {"06-28": 1}, "working days"),
        served(3, "06-28", {"06-23": 1, "06-24": 1, "06-28": 1}, "every day"),
        make_snapshot(
            4, "quarterly", "2024-01-05", [("01/07/2023", "1"), ("01/10/2023", "1")]
        ),
        served(5, "04-10", {"01-01": 1}, "quarterly"),
        served(6, "06-30", {"02-29": 1, "03-31": 1, "04-30": 1}, "month ends"),
        make_snapshot(7, "ended", "2024-06-30", old_points),
        served(8, "06-30", {"06-01": 1}, "new"),
        served(9, "06-30", {"06-01": "n/d"}, "void"),
    ]
    assert ask(quality.release_calendar, snapshots=rows) == [
        ("ended", "2022-12-01", "2023-01-01", "2023-01-01", 546, "stopped"),
        ("every day", "2024-06-28", "2024-06-29", "2024-06-29", 1, "overdue"),
        ("month ends", "2024-04-30", "2024-05-31", "2024-05-31", 30, "overdue"),
        ("new", "2024-06-01", None, None, None, "unknown"),
        ("quarterly", "2024-01-01", "2024-04-01", "2024-07-10", 0, "on_time"),
        ("void", None, None, None, None, "no_data"),
        ("working days", "2024-06-28", "2024-07-01", "2024-07-02", 0, "on_time"),
    ]


def test_retention_keeps_first_and_earliest_ingested_snapshots_of_unchanged_value(ask):
    rows = [
        landed_at("2024-02-09", served(1, "02-01", {"01-01": 1})),
        served(2, "02-02", {"01-01": "1.0"}),
        served(3, "02-03", {"01-01": 1}),
        served(4, "02-03", {"01-01": "NaN"}),
        served(5, "02-04", {"01-01": "NaN"}),
        served(6, "02-04", {"01-01": 1}),
        served(7, "02-05", {"01-01": "n/d"}),
    ]
    assert ask(
        quality.bronze_retention, "snapshot_id", "reason", snapshots=rows + rows
    ) == [
        (3, "redundant"),
        (5, "redundant"),
        (7, "no_valid_points"),
    ]


def test_reading_is_stale_from_day_after_another_source_supersedes_its_value(ask):
    values = {
        "quick": [1, 2, 1, 2, 2, 2],
        "slow": [1, 1, 1, 1, 1, 1],
        None: [1, 3, 3, 3, 3, 3],
    }
    readings = [
        (source, run_day, value)
        for source in values
        for run_day, value in enumerate(values[source], 1)
    ]
    rows = [
        served(snapshot_id, f"02-0{run_day}", {"01-01": value}, source=source)
        for snapshot_id, (source, run_day, value) in enumerate(readings)
    ]
    assert ask(quality.source_staleness, mirror_snapshots=rows) == [
        ("quick", 6, 0, 0, None, None),
        ("slow", 6, 2, 1, 2, 2),
    ]


def test_series_profile_uses_lower_median_of_values_and_gaps(ask):
    rows = (
        make_observations("a", {0: 9, 4: 1, 8: inf, 13: 4, 18: 2})
        + make_observations("b", {0: 1, 5: 1})
        + make_observations("c", {0: nan})
    )
    assert ask(quality.series_profile, observations=rows) == [
        ("a", 5, "2023-01-01", "2023-01-19", 1, 1, 2, 9, 4, "daily"),
        ("b", 2, "2023-01-01", "2023-01-06", 0, 1, 1, 1, 5, "weekly"),
        ("c", 1, "2023-01-01", "2023-01-01", 1, None, None, None, None, "other"),
    ]


def test_gap_must_exceed_four_days_and_150_percent_of_typical_interval(ask):
    rows = make_observations("a", dict.fromkeys([0, 1, 2, 6, 11], 1))
    rows += make_observations("b", dict.fromkeys([0, 10, 20, 35, 95], 1))
    assert ask(quality.observation_gaps, observations=rows) == [
        ("a", "2023-01-07", "2023-01-12", 5, 1, 0),
        ("b", "2023-02-05", "2023-04-06", 60, 10, 1),
    ]


def test_month_is_complete_at_75_percent_of_typical_count(ask):
    counts = {0: 4, 31: 3, 59: 2, 90: 4, 151: 4}
    rows = make_observations(
        "a", {start + n: 1 for start, count in counts.items() for n in range(count)}
    )
    assert ask(quality.month_coverage, observations=rows) == [
        ("a", "2023-01", 4, 4, True, False),
        ("a", "2023-02", 3, 4, True, True),
        ("a", "2023-03", 2, 4, False, False),
        ("a", "2023-04", 4, 4, True, False),
        ("a", "2023-06", 4, 4, True, False),
    ]


def test_spike_deviation_must_exceed_ten_times_the_spread(ask):
    rows = [
        row
        for peak in (20, 21)
        for row in monthly(str(peak), [9, 9, 9, 9, 10, peak, 10, 11, 11, 11, 11])
    ]
    rows += monthly("flat", [1] * 5 + [99] + [1] * 5)
    assert ask(quality.value_spikes, observations=rows) == [
        ("21", "2015-06-01", 21, 10, 1)
    ]


def test_spike_repair_fixes_only_decimal_shifts_and_recomputes_next_month(ask):
    rows = monthly("a", [10, 10, 1050, 10, 10, 10]) + monthly(
        "too short", [10, 10, 100, 10, 10]
    )
    rows += monthly("no power", [10, 10, 1200, -100, 10, 10]) + monthly(
        "edge", [1, 10, 10, 10, 10, 10]
    )
    assert ask(quality.spike_repair, observations=rows) == [
        ("a", "2015-03-01", 1050, 10, 2, 10.5, "2015-03", 1050, 10.5, 10400, 5),
        ("edge", "2015-01-01", 1, 10, -1, 10, "2015-01", 1, 10, None, None),
    ]
    columns = "series_code", "year_month", "proposals", "old_mom_pct", "new_mom_pct"
    assert ask(quality.spike_repair_months, *columns, observations=rows) == [
        ("a", "2015-03", 1, 10400, 5),
        ("a", "2015-04", 0, -99.05, -4.76),
        ("edge", "2015-01", 1, None, None),
        ("edge", "2015-02", 0, 900, 0),
    ]


def test_duplicate_series_require_twelve_matching_dates_and_values(ask):
    shared_values = [nan, *range(10)]
    rows = (
        monthly("7", [0.0, *shared_values])
        + monthly("007", [-0.0, *shared_values])
        + monthly("late", [None, 0, *shared_values])
    )
    rows += monthly("short", shared_values) + monthly("short too", shared_values)
    assert ask(quality.duplicate_series, observations=rows) == [
        ("007", "007", 2, 12),
        ("7", "007", 2, 12),
    ]
