"""End-to-end CLI tests, from ingesting a mock file-based provider to querying gold with SQL."""

import csv
import uuid

import pytest

from serieslake.cli import main
from serieslake.plans.ingest import PENDING_RUNS, land_snapshots
from serieslake.sources.table import IncompleteTableError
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


def read_stdout_csv(capsys) -> list[dict]:
    return list(csv.DictReader(capsys.readouterr().out.splitlines()))


def test_ingest_refresh_and_query_with_sql(spark, lake, tmp_path, capsys):
    (tmp_path / "007.json").write_text(body(("31/01/2024", "4"), ("01/02/2024", "5")))
    url = f"file://{tmp_path}/{{code}}.json"
    fetch_args = [
        "--url",
        url,
        "--series",
        "007,gone",
        "--run-date",
        "2024-03-01",
        "--connections",
        "1",
    ]
    with pytest.raises(SystemExit, match="Not all series landed"):
        main(["ingest", lake.root, *fetch_args], spark)
    assert (
        "bronze/serie=007/data_execucao=2024-03-01/dados.json"
        in capsys.readouterr().out
    )

    main(["refresh", lake.root], spark)
    statement = (
        "SELECT codigo_serie, max(variacao_percentual_mom) AS top FROM gold GROUP BY 1"
    )
    main(
        ["sql", lake.root, statement, "--portuguese", "--output", f"{tmp_path}/out"],
        spark,
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [
        ("007", 25.0)
    ]


def test_full_manifest_is_printed_and_persisted(spark, lake, tmp_path, capsys):
    codes = [str(code) for code in range(30, 0, -1)]
    tables = {
        "ingest_runs": [run(5, "2024-03-01", ",".join(codes))],
        "api_responses": [make_response(int(code), 5, code, "[]") for code in codes],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    replay_args = [
        "--runs",
        f"{data_dir}/ingest_runs.parquet",
        "--replay",
        f"{data_dir}/api_responses.parquet",
    ]
    main(["ingest", lake.root, *replay_args], spark)
    assert sorted(row["series_code"] for row in read_stdout_csv(capsys)) == sorted(
        codes
    )
    main(["manifest", lake.root, "5"], spark)
    assert [row["series_code"] for row in read_stdout_csv(capsys)] == codes


def test_serve_publish_and_rollback(spark, lake, tmp_path, capsys):
    snapshots = [
        make_snapshot(
            1, "11", "2024-03-01", [("31/01/2024", "4"), ("01/02/2024", "5")]
        ),
        make_snapshot(2, "011", "2024-03-01", [("01/02/2024", "1")]),
        make_snapshot(3, "11", "2024-03-02", [("01/02/2024", "50")], source="faulty"),
    ]
    land_snapshots(make_df(spark, "snapshots", snapshots), lake.bronze)
    data_dir = write_tables(
        tmp_path / "data", {"series_catalog": [("11", "Rate", "%")]}
    )
    serve_args = ["serve", lake.root, f"{data_dir}/series_catalog.parquet"]
    with pytest.raises(IncompleteTableError, match="no silver"):
        main(serve_args, spark)
    main(["rebuild", lake.root], spark)
    main(["rollback", lake.root, "faulty", "2024-03-02", "2024-03-02"], spark)
    assert [(row["action"], row["value"]) for row in read_stdout_csv(capsys)] == [
        ("restored", "5.0")
    ]

    def get_panel_column(panel: str, column: str, *options: str) -> list[str]:
        main([*serve_args, "--panel", panel, *options], spark)
        return [row[column] for row in read_stdout_csv(capsys)]

    assert get_panel_column("cards", "move_text") == [
        "Maior variação: +25.00% em 2024-02"
    ]
    assert get_panel_column("history", "avg_value") == ["1.0", "4.0", "5.0"]
    assert get_panel_column("trend", "label") == ["Média mensal — Rate"] * 2
    assert get_panel_column("detail", "mom_pct") == ["", "25.0"]
    assert get_panel_column("detail", "mom_pct", "--series", "011") == []

    database = f"test_{uuid.uuid4().hex}"
    main(["publish", lake.root, "--database", database, "--portuguese"], spark)
    assert spark.table(f"{database}.silver").filter(
        "codigo_serie = '011'"
    ).first().asDict() == {
        "codigo_serie": "011",
        "fonte": "feed",
        "data_referencia": day("2024-02-01"),
        "valor": 1.0,
        "data_execucao": "2024-03-01",
    }


def test_logged_run_is_resumed_until_no_runs_are_pending(spark, lake, tmp_path):
    log_path = f"{tmp_path}/log"
    pending_runs_path = f"{lake.root}/owed_runs"
    fetch_args = [
        "--url",
        f"file://{tmp_path}/{{code}}.json",
        "--log",
        log_path,
        "--connections",
        "1",
    ]
    (tmp_path / "1.json").write_text("[]")
    with pytest.raises(SystemExit):
        main(["ingest", lake.root, *fetch_args, "--series", "1,2"], spark)
    main(["resume", lake.root, log_path], spark)
    assert collect_sorted_tuples(lake.table(PENDING_RUNS).read(), "series_codes") == [
        ("2",)
    ]

    (tmp_path / "2.json").write_text("[]")
    main(["ingest", lake.root, *fetch_args, "--runs", pending_runs_path], spark)
    main(["resume", lake.root, log_path], spark)
    assert collect_sorted_tuples(lake.bronze.read(), "series_code") == [("1",), ("2",)]
    assert not lake.table(PENDING_RUNS).has_data()


def test_cycle_replays_recorded_responses(spark, lake, odd_dir):
    database = f"test_{uuid.uuid4().hex}"
    replay_args = ["--runs", f"{odd_dir}/ingest_runs.parquet"]
    replay_args += ["--replay", f"{odd_dir}/api_responses.parquet"]
    with pytest.raises(SystemExit, match="stopped_runs"):
        main(["cycle", lake.root, *replay_args, "--database", database], spark)
    assert spark.table(f"{database}.gold").count() == lake.gold.read().count() > 0


@pytest.mark.parametrize("command", ["rebuild", "refresh"])
def test_nonexistent_lake_path_exits_with_error(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="no bronze"):
        main([command, f"{tmp_path}/typo"], spark)
    assert not any(tmp_path.iterdir())


def test_predefined_queries_run_by_name(spark, sample_dir, capsys):
    main(["query", "series_detail", sample_dir], spark)
    assert "mom_pct" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", sample_dir], spark)


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "Each series' deepest fall from a peak." in capsys.readouterr().out
