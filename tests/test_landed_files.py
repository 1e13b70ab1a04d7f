"""Tests for reading an on-disk landing directory of synthetic valid and corrupt files."""

import json
from pathlib import Path

import pytest

from serieslake.plans import ingest
from serieslake.sources import landed_files
from serieslake.streaming import layers
from tests.rows import day, make_df, instant, collect_sorted_tuples


def land(
    landing_dir: Path, code: str, run_date: str, content: str, name: str = "dados.json"
) -> None:
    partition_dir = landing_dir / f"bronze/serie={code}/data_execucao={run_date}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_text(content, "utf-8")


def make_envelope(value: str) -> str:
    points = [{"data": "30/01/2024", "valor": value}]
    fields = {
        "codigo_serie": 7,
        "fonte": "Órvia",
        "quantidade_pontos": 5,
        "dados": points,
    }
    return json.dumps(fields, ensure_ascii=False, indent=1)


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing zone"
    land(landing_dir, "007", "2024-03-01", make_envelope("10.0"))
    land(landing_dir, "007", "2024-03-02", make_envelope("99.0"), name="dados.json.tmp")
    land(landing_dir, "preço 5%", "2024-03-01", '{"dados": []}')
    land(landing_dir, "7", "2024-03-01", make_envelope("10.0")[:-4])
    return landing_dir


def test_reads_landing_directory_as_file_table(spark, landing):
    land(landing, "8 %41", "2024-03-01", "")
    scanned = landed_files.scan_files(landed_files.read_folder(spark, str(landing)))
    assert collect_sorted_tuples(
        scanned, "series_code", "status", "source", "point_count", "points"
    ) == [
        ("007", "ok", "Órvia", 5, [("30/01/2024", "10.0")]),
        ("7", "corrupt", None, None, None),
        ("8 %41", "corrupt", None, None, None),
        ("preço 5%", "ok", None, None, []),
    ]


def test_new_files_are_incrementally_merged_into_silver(spark, landing, lake):
    file_stream = landed_files.stream_folder(spark, str(landing))
    layers.files_to_silver(file_stream, lake)
    assert collect_sorted_tuples(lake.observations(), "series_code", "value") == [
        ("007", 10.0)
    ]
    land(landing, "007", "2024-03-03", make_envelope("11.0"))
    land(landing, "007", "2024-02-01", make_envelope("9.0"))
    layers.files_to_silver(file_stream, lake)
    assert collect_sorted_tuples(lake.observations(), "value", "run_date") == [
        (11.0, day("2024-03-03"))
    ]
    corrupt_files = lake.table(ingest.CORRUPT_FILES).read()
    assert collect_sorted_tuples(corrupt_files, "path") == [
        ("bronze/serie=7/data_execucao=2024-03-01/dados.json",)
    ]


def test_scan_supports_custom_field_names(spark):
    field_names = landed_files.FieldNames("from", "n", "the points", "on", "is")
    content = (
        '{"from": "feed", "n": 1, "the points": [{"on": "30/01/2024", "is": "2"}]}'
    )
    row = (
        "bronze/serie=1/data_execucao=2024-03-01/dados.json",
        instant("2024-03-01"),
        content,
    )
    scanned = landed_files.scan_files(
        make_df(spark, "bronze_files", [row]), field_names
    )
    assert collect_sorted_tuples(scanned, "source", "point_count", "points.value") == [
        ("feed", 1, ["2"])
    ]


def test_scan_tolerates_duplicate_keys_with_non_object_element(spark):
    points = '[7, {"data": "01/02/2024", "valor": 0.0001, "x": 1, "x": 2}]'
    content = f'{{"fonte": "feed", "quantidade_pontos": 2, "dados": {points}}}'
    row = (
        "bronze/serie=1/data_execucao=2024-03-01/dados.json",
        instant("2024-03-01"),
        content,
    )
    scanned = landed_files.scan_files(make_df(spark, "bronze_files", [row]))
    assert collect_sorted_tuples(
        scanned, "status", "source", "point_count", "points"
    ) == [("ok", "feed", 2, [None, ("01/02/2024", "0.0001")])]
