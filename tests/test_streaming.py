"""Test that streams match batch results regardless of batching, order, duplicates and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from serieslake.plans import ingest
from serieslake.queries import shared_sql, streams, streams_sql
from serieslake.sources.inputs import RESPONSES, RUNS, SNAPSHOTS
from serieslake.streaming import fetch_watch, layers, series_watch
from tests import example
from tests.comparison import assert_matches_sql
from tests.faults import stop_while_swapping
from tests.rows import (
    make_response,
    make_arrow_table,
    make_df,
    make_snapshot,
    collect_sorted_tuples,
)

# Query name -> (streaming inputs, table whose write is interrupted on the second run).
JOBS = {
    "incremental_refresh": (["snapshots"], "silver"),
    "stream_bronze_landing": (["api_responses"], "bronze"),
    "stream_files_to_silver": (["bronze_files"], "silver"),
    "stream_latest_value": (["snapshots"], "latest_values"),
    "stream_revision_alerts": (["snapshots"], "revision_alerts"),
    "stream_silent_series": (["snapshots"], "active_spans"),
    "stream_fetch_health": (["api_responses"], "fetch_health"),
    "stream_run_completion": (["ingest_runs", "api_responses"], "run_states"),
}


def write_input_file(input_dir: Path, table_name: str, rows) -> Path:
    """Add a file to an input table atomically, so a running query never reads a partial file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / "_writing")
    return (table_dir / "_writing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_out_of_order_input_restarts_and_failure(
    spark, lake, tmp_path, odd_dir, name
):
    query = getattr(streams, name)
    input_dir = tmp_path / "inbox"
    streamed_tables, interrupted_table = JOBS[name]
    if "ingest_runs" not in streamed_tables:
        write_input_file(
            input_dir, "ingest_runs", pq.read_table(f"{odd_dir}/ingest_runs.parquet")
        )

    def process_chunk(chunk_index: int):
        for table in streamed_tables:
            rows = pq.read_table(f"{odd_dir}/{table}.parquet")
            write_input_file(
                input_dir, table, rows.take(list(range(chunk_index, len(rows), 3)))
            )
        return query(spark, str(input_dir), lake.root)

    process_chunk(0)
    with stop_while_swapping(interrupted_table):
        process_chunk(1)
    assert_matches_sql(process_chunk(2), getattr(streams_sql, name.upper()), odd_dir)


def test_restart_processes_only_new_files(spark, lake, tmp_path):
    def ingest_and_get_batch_ids(*snapshots) -> list[int]:
        for row in snapshots:
            write_input_file(
                tmp_path, "snapshots", make_arrow_table("snapshots", [row])
            )
        stream = SNAPSHOTS.stream(spark, str(tmp_path), files_per_batch=1)
        progress = series_watch.track_latest_values(stream, lake).recentProgress
        return [batch.batchId for batch in progress if batch.numInputRows]

    assert ingest_and_get_batch_ids(*example.SNAPSHOTS[:2]) == [0, 1]
    assert ingest_and_get_batch_ids() == []
    assert ingest_and_get_batch_ids(example.SNAPSHOTS[2]) == [2]


def test_new_file_with_old_modification_time_is_processed(spark, lake, tmp_path):
    write_input_file(
        tmp_path, "snapshots", make_arrow_table("snapshots", example.SNAPSHOTS[:1])
    )
    streams.stream_latest_value(spark, str(tmp_path), lake.root)
    old_file = write_input_file(
        tmp_path, "snapshots", make_arrow_table("snapshots", example.SNAPSHOTS[2:3])
    )
    os.utime(old_file, (1e9, 1e9))
    latest = streams.stream_latest_value(spark, str(tmp_path), lake.root)
    assert collect_sorted_tuples(latest, "series_code") == [("11",), ("433",)]


def test_streamed_bronze_revision_also_recomputes_next_month(spark, lake):
    ingest.land_snapshots(make_df(spark, "snapshots", example.SNAPSHOTS), lake.bronze)
    layers.follow_bronze(lake)
    assert collect_sorted_tuples(lake.gold.read()) == example.GOLD
    rerun = make_snapshot(
        8, "433", "2024-06-01", [("01/02/2024", "1"), ("01/05/2024", "0.25")]
    )
    ingest.land_snapshots(make_df(spark, "snapshots", [rerun]), lake.bronze)
    layers.follow_bronze(lake)
    changes = collect_sorted_tuples(lake.gold.lookup("433"), "year_month", "mom_pct")
    assert changes == [
        ("2024-01", None),
        ("2024-02", 100),
        ("2024-03", -125),
        ("2024-05", -200),
    ]


def test_late_rows_shorten_then_remove_activity_gap_in_running_query(
    spark, lake, tmp_path
):
    def write_snapshots(*days: int) -> None:
        rows = [make_snapshot(day, "11", f"2024-03-{day:02}", None) for day in days]
        write_input_file(tmp_path, "snapshots", make_arrow_table("snapshots", rows))

    def collect_gap_hours() -> list[tuple]:
        query.processAllAvailable()
        return collect_sorted_tuples(
            lake.table(series_watch.ACTIVITY_GAPS).read(), "silent_hours"
        )

    write_snapshots(1, 9)
    stream = SNAPSHOTS.stream(spark, str(tmp_path))
    query = series_watch.track_activity_gaps(stream, lake, every="100 milliseconds")
    try:
        assert collect_gap_hours() == [(192,)]
        write_snapshots(3)
        assert collect_gap_hours() == [(144,)]
        write_snapshots(6)
        assert collect_gap_hours() == []
    finally:
        query.stop()


def test_fetch_health_counts_late_responses_and_ignores_duplicates(
    spark, lake, tmp_path
):
    def ingest_and_get_hourly_counts(*seconds: int) -> list[int]:
        rows = [make_response(second, 1, "11", "[]") for second in seconds]
        write_input_file(
            tmp_path, "api_responses", make_arrow_table("api_responses", rows)
        )
        fetch_watch.track_fetch_health(RESPONSES.stream(spark, str(tmp_path)), lake)
        counts = collect_sorted_tuples(
            lake.table(fetch_watch.FETCH_HEALTH).read(), "hour_start", "answers"
        )
        return [count for _, count in counts]

    years_later = 10**8
    assert ingest_and_get_hourly_counts(0, 3600, years_later) == [1, 1, 1]
    assert ingest_and_get_hourly_counts(0, 3599, 7200, years_later) == [2, 1, 1, 1]


def test_failed_and_unknown_run_responses_are_quarantined(spark, lake, odd_dir):
    layers.land_answers(
        RESPONSES.stream(spark, odd_dir), RUNS.read(spark, odd_dir), lake
    )
    expected_sql = f"""
        SELECT response_id, replace(outcome, 'ok', 'unknown_run') AS outcome, body
        FROM {shared_sql.ANSWERS} AS answers
        WHERE answers.outcome <> 'ok' OR run_id NOT IN (SELECT run_id FROM ingest_runs)
    """
    rejected = lake.table(ingest.REJECTED_ANSWERS).read()
    assert_matches_sql(
        rejected.select("response_id", "outcome", "body"), expected_sql, odd_dir
    )
