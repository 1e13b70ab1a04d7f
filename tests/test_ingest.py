"""Tests for fetching and bronze ingestion, using a fake provider and no network access."""

import io
import json
import urllib.error
import urllib.request
from datetime import date
from pathlib import Path
from random import Random

import pytest

from serieslake.operators import answers, fetch_health, requests
from serieslake.plans import ingest
from serieslake.queries import ingestion, ingestion_sql, shared_sql
from serieslake.sources import provider
from serieslake.sources.inputs import RESPONSES, RUNS, SNAPSHOTS
from tests.comparison import assert_matches_sql, run_sql
from tests.faults import stop_while_swapping
from tests.rows import (
    make_response,
    body,
    day,
    make_df,
    run,
    make_snapshot,
    collect_sorted_tuples,
    write_tables,
)

ONE = body(("01/02/2024", "1.5"))
TWO = body(("01/02/2024", "1.5"), ("02/02/2024", "x"))


@pytest.fixture
def runs(spark):
    return make_df(spark, "ingest_runs", [run(1, "2024-03-01 12:00", "11, 1, 433", 30)])


@pytest.fixture
def responses(spark):
    """Return responses for three series, with an HTTP 503 for the second."""
    rows = [
        make_response(1, 1, "11", TWO),
        make_response(2, 1, "1", "{}", 503),
        make_response(3, 1, "433", ONE),
    ]
    return make_df(spark, "api_responses", rows)


def test_run_stops_at_first_failure_and_keeps_ingested_snapshots(
    lake, runs, responses, caplog
):
    result = ingest.ingest(runs, provider.replay_source(responses), lake)
    path = "bronze/serie=11/data_execucao=2024-03-01/dados.json"
    assert collect_sorted_tuples(result.manifest) == [
        (1, "11", day("2024-03-01"), "feed", path, 2)
    ]
    assert collect_sorted_tuples(lake.bronze.read(), "series_code", "points.value") == [
        ("11", ["1.5", "x"])
    ]
    stopped_runs = lake.table(ingest.STOPPED_RUNS).read()
    assert collect_sorted_tuples(stopped_runs) == [
        (1, day("2024-03-01"), "1", 2, "http_error", 503)
    ]
    assert "at series 1 (http_error)" in caplog.text


def test_all_or_nothing_reports_failed_series_and_writes_nothing(lake, runs, responses):
    with pytest.raises(ingest.FetchError, match="series 1 "):
        ingest.ingest(
            runs, provider.replay_source(responses), lake, all_or_nothing=True
        )
    assert not Path(lake.root).exists()


def test_same_day_rerun_replaces_only_matching_snapshot(spark, lake, runs, responses):
    existing_snapshots = [
        make_snapshot(900, "11", "2024-03-01", []),
        make_snapshot(901, "11", "2024-02-29", []),
        make_snapshot(902, "011", "2024-03-01", []),
    ]
    ingest.land_snapshots(make_df(spark, "snapshots", existing_snapshots), lake.bronze)
    rerun = make_df(spark, "ingest_runs", [run(2, "2024-03-01 18:00", None)])
    rerun_responses = make_df(spark, "api_responses", [make_response(9, 2, "11", ONE)])
    ingest.ingest(rerun, provider.replay_source(rerun_responses), lake)
    ingest.ingest(runs, provider.replay_source(responses), lake)
    assert collect_sorted_tuples(lake.bronze.read(), "snapshot_id", "point_count") == [
        (9, 1),
        (901, 0),
        (902, 0),
    ]
    assert collect_sorted_tuples(
        lake.bronze.lookup("11", day("2024-03-01")), "snapshot_id"
    ) == [(9,)]


def test_pending_runs_fetch_only_missing_series(lake, runs, responses):
    ingest.ingest(runs, provider.replay_source(responses), lake)
    pending_requests = ingest.plan_resume(runs, responses, lake)
    assert collect_sorted_tuples(pending_requests, "series_code", "reason") == [
        ("1", "failed"),
        ("433", "not_reached"),
    ]

    def echo_transport(url, timeout):
        return 200, json.dumps([{"data": url}])

    pending_runs = lake.table(ingest.PENDING_RUNS).read()
    ingest.ingest(
        pending_runs,
        provider.http_source(echo_transport, connections=2),
        lake,
        "{code} {start} {end}",
    )
    assert collect_sorted_tuples(
        lake.bronze.read(), "series_code", "source", "points.date"
    ) == [
        ("1", "feed", ["1 31/01/2024 01/03/2024"]),
        ("11", "feed", ["01/02/2024", "02/02/2024"]),
        ("433", "feed", ["433 31/01/2024 01/03/2024"]),
    ]


def test_run_log_marks_replaced_snapshots_and_preserves_stored_status(
    spark, lake, runs, responses
):
    ingest.ingest(runs, provider.replay_source(responses), lake)
    rerun = make_df(spark, "ingest_runs", [run(2, "2024-03-01 18:00", "11")])
    rerun_responses = make_df(spark, "api_responses", [make_response(9, 2, "11", ONE)])
    for source in (rerun_responses, rerun_responses.limit(0)):
        ingest.ingest(rerun, provider.replay_source(source), lake)
    columns = ["series_code", "status", "point_count", "replaced_by"]
    assert ingest.read_run_log(lake, 1).select(columns).collect() == [
        ("11", "replaced", 2, 2),
        ("1", "failed", None, None),
        ("433", "not_reached", None, None),
    ]
    assert ingest.read_run_log(lake, 2).select(columns).collect() == [
        ("11", "stored", 1, None)
    ]


def test_run_log_is_independent_of_batching(spark, lake, odd_dir):
    runs = RUNS.read(spark, odd_dir)
    source = ingestion.recorded_responses(spark, odd_dir)
    ingest.ingest(runs.filter("run_id % 2 = 0"), source, lake)
    with stop_while_swapping("run_manifests"):
        ingest.ingest(runs.filter("run_id % 2 != 0"), source, lake)
    ingest.ingest(runs.filter("run_id % 2 != 0"), source, lake)
    assert_matches_sql(
        ingest.read_run_log(lake), ingestion_sql.RUN_MANIFEST_LOG, odd_dir
    )


@pytest.mark.parametrize("seed", range(2))
def test_every_request_is_ingested_or_pending(spark, lake, seed):
    elements = [
        "7",
        "null",
        '"{}"',
        "[]",
        '{"x":1,"x":2}',
        '{"valor":1e400}',
        ONE[1:-1],
        "{",
        "01",
    ]
    rng = Random(seed)
    codes = [str(code) for code in range(200)]
    bodies = [f"[{','.join(rng.choices(elements, k=rng.randrange(4)))}]" for _ in codes]
    runs = make_df(
        spark, "ingest_runs", [run(int(code), "2024-03-01", code) for code in codes]
    )
    response_rows = [
        make_response(n, n, code, bodies[n]) for n, code in enumerate(codes)
    ]
    responses = make_df(spark, "api_responses", response_rows)
    ingest.ingest(runs, provider.replay_source(responses), lake)
    pending = collect_sorted_tuples(
        ingest.plan_resume(runs, responses, lake), "series_code"
    )
    assert sorted(
        collect_sorted_tuples(lake.bronze.read(), "series_code") + pending
    ) == sorted(zip(codes))
    for (code,) in pending:
        with pytest.raises(json.JSONDecodeError):
            json.loads(bodies[int(code)])


def test_builds_one_run_per_series(spark):
    series = make_df(spark, "series_catalog", [("7", "", ""), ("007", "", "")])
    planned_requests = requests.plan_requests(
        requests.build_single_series_runs(series, date(2024, 3, 31), "feed")
    )
    assert collect_sorted_tuples(
        planned_requests, "series_code", "position", "start_date", "run_date"
    ) == [(code, 1, date(2024, 1, 1), date(2024, 3, 31)) for code in ("007", "7")]


def test_bronze_preserves_raw_text_regardless_of_batching(spark, lake, odd_dir):
    snapshots = SNAPSHOTS.read(spark, odd_dir)
    for batch_filter in ("snapshot_id < 50", "snapshot_id >= 50", "snapshot_id < 0"):
        ingest.land_snapshots(snapshots.filter(batch_filter), lake.bronze)
    stored = lake.bronze.read().drop("response_id").toArrow().sort_by("snapshot_id")
    expected = run_sql(
        f"FROM {shared_sql.LATEST_SNAPSHOTS} ORDER BY snapshot_id", odd_dir
    )
    assert stored.to_pylist() == expected.to_pylist()
    files = Path(lake.bronze.path).rglob("part-*.json")
    assert any("Órvia" in file.read_text("utf-8") for file in files)


def test_rejected_responses_are_stored_once_with_series_code(lake, responses):
    for _ in range(2):
        decoded = ingest.decode_responses(responses.union(responses), lake)
    assert collect_sorted_tuples(decoded, "response_id") == [(1,), (3,)]
    rejected = lake.table(ingest.REJECTED_ANSWERS).read()
    assert collect_sorted_tuples(rejected, "series_code", "outcome", "body") == [
        ("1", "http_error", "{}")
    ]


def test_live_source_calls_each_url_once_and_classifies_failures(spark, tmp_path):
    call_log = tmp_path / "calls.txt"
    responses_by_code = {
        "11": (200, ONE),
        "1": (None, None),
        "433": (406, None),
        "7": (200, "<html>"),
    }

    def transport(url, timeout):
        with open(call_log, "a") as log_file:
            log_file.write(f"{url} {timeout}\n")
        return responses_by_code[url.split("?")[0]]

    runs = [
        run(run_id, "2024-03-31 23:59", ",".join(responses_by_code))
        for run_id in (1, 1, 2**62 + 1)
    ]
    data_dir = write_tables(tmp_path / "data", {"ingest_runs": runs})
    fetched = ingestion.live_series_fetch(
        spark, data_dir, "{code}?{start}-{end}", transport
    )
    assert collect_sorted_tuples(
        fetched.select("series_code", "http_status", "outcome", "body").distinct()
    ) == [
        ("1", None, "timeout", None),
        ("11", 200, "ok", ONE),
        ("433", 406, "http_error", None),
        ("7", 200, "bad_body", None),
    ]
    assert collect_sorted_tuples(fetched.groupBy("run_id").count()) == [
        (1, 4),
        (2**62 + 1, 4),
    ]
    calls = sorted(call_log.read_text().splitlines())
    assert calls == sorted(
        f"{code}?01/01/2024-31/03/2024 15.0" for code in responses_by_code
    )


def test_live_response_ids_are_unique(spark):
    run_rows = [run(1, "2024-03-01 00:00", ",".join(map(str, range(600))))]
    planned_requests = requests.plan_requests(make_df(spark, "ingest_runs", run_rows))
    fetched = answers.fetch_series(
        planned_requests, provider.http_source(lambda *_: (200, "[]"), connections=2)
    )
    assert fetched.select("response_id").distinct().count() == 600


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    "reply, expected",
    [
        ('["é"]'.encode(), (200, '["é"]')),
        (b"\xff\xfe", (200, None)),
        (urllib.error.HTTPError("", 406, "Not Acceptable", None, None), (406, None)),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_transport(monkeypatch, reply, expected):
    def fake_urlopen(request, timeout):
        assert request.full_url == "https://series.example/a%20b?from=01/02/2024"
        assert (request.get_header("Accept"), timeout) == ("application/json", 15)
        if isinstance(reply, Exception):
            raise reply
        return FakeResponse(reply)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        provider.http_get("https://series.example/a b?from=01/02/2024", 15) == expected
    )


@pytest.mark.parametrize("slices", [1, 20, 300])
def test_failure_streaks_are_independent_of_slice_boundaries(spark, odd_dir, slices):
    streaks = fetch_health.failure_streaks(
        RESPONSES.read(spark, odd_dir), slices=slices
    )
    assert_matches_sql(streaks, ingestion_sql.FETCH_FAILURE_STREAKS, odd_dir)
