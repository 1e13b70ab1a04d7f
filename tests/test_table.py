"""Tests for table partition layout, overwrites, upserts and crash recovery."""

from pathlib import Path

import pytest

from serieslake.sources.lake import SILVER
from serieslake.sources.table import IncompleteTableError, Table
from tests.faults import stop_before_writing, stop_while_replacing, stop_while_swapping
from tests.rows import make_df, monthly, collect_sorted_tuples

CODES = ["7", "007", "A", "a", "ação", "x=1/%", "", "3of8"]


@pytest.fixture
def rows(spark):
    return make_df(
        spark, "observations", [r for c in CODES for r in monthly(c, [1, 2], "2022-12")]
    )


@pytest.fixture
def revised(spark):
    return make_df(spark, "observations", monthly("007", [20, 30], "2023-01"))


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("part-*"))


def lookup_values(table: Table, code: str) -> list[float]:
    return [
        value
        for _, value in collect_sorted_tuples(table.lookup(code), "obs_date", "value")
    ]


@pytest.mark.parametrize("buckets", [None, 1, 7])
def test_replace_upsert_and_lookup_treat_series_codes_as_strings(
    spark, tmp_path, rows, revised, buckets
):
    table = Table(spark, tmp_path, SILVER, buckets)
    table.replace(rows)
    assert collect_sorted_tuples(
        table.read().drop("snapshot_id")
    ) == collect_sorted_tuples(rows)
    table.upsert(rows)
    table.upsert(revised)
    assert table.read().count() == rows.count() + 1
    assert lookup_values(table, "007") == [1, 20, 30]
    assert lookup_values(table, "x=1/%") == lookup_values(table, "7") == [1, 2]
    assert lookup_values(table, "unknown") == []


def test_lookup_reads_one_bucket(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SILVER, buckets=4)
    table.replace(rows)
    assert (
        len({Path(file).parent.parent for file in table.lookup("7").inputFiles()}) == 1
    )


def test_missing_and_truncated_tables_read_as_empty_with_schema(lake, rows):
    dtypes = lake.silver.read().dtypes
    assert lake.silver.read().isEmpty() and lake.silver.lookup("7").isEmpty()
    lake.silver.replace(rows)
    assert lake.silver.read().dtypes == dtypes
    lake.silver.replace(rows.limit(0))
    assert lake.silver.read().isEmpty() and lake.silver.read().dtypes == dtypes


def test_replace_leaves_no_stale_rows_under_dynamic_partition_overwrite(
    set_conf, lake, rows, revised
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    lake.silver.replace(rows)
    lake.silver.replace(revised)
    assert collect_sorted_tuples(lake.observations()) == collect_sorted_tuples(revised)


def test_upsert_rewrites_only_affected_partitions_and_keeps_bucket_count(
    spark, tmp_path, rows, revised
):
    Table(spark, tmp_path, SILVER, buckets=4).replace(rows)
    table = Table(spark, tmp_path, SILVER, buckets=7)
    files_before = list_data_files(table)
    table.upsert(revised.filter("value = 20"))
    (old_file,), (new_file,) = (
        files_before - list_data_files(table),
        list_data_files(table) - files_before,
    )
    assert (
        old_file.parent == new_file.parent
        and new_file.parent.name == "obs_month=2023-01-01"
    )


@pytest.mark.parametrize("stop", [stop_before_writing, stop_while_swapping])
def test_interrupted_upsert_completes_on_retry_without_data_loss(
    lake, rows, revised, stop
):
    lake.silver.replace(rows)
    with stop("silver"):
        lake.silver.upsert(revised)
    lake.silver.upsert(revised)
    assert lake.silver.read().count() == rows.count() + 1
    assert lookup_values(lake.silver, "007") == [1, 20, 30]


def test_all_readers_reject_partially_swapped_table(lake, rows, revised):
    table = lake.silver
    table.replace(rows)
    with stop_while_swapping("silver"):
        table.upsert(revised)
    readers = [table.read, table.read_prunable, table.stream, lambda: table.lookup("7")]
    for read in [
        *readers,
        lambda: table.read_near(rows),
        lambda: table.read_series(rows),
    ]:
        with pytest.raises(IncompleteTableError, match="silver .* is half written"):
            read()
    table.recover()
    assert lookup_values(table, "007") == [1, 20, 30]


def test_partially_replaced_table_rejects_reads_and_upserts(lake, rows, revised):
    with stop_while_replacing("silver"):
        lake.silver.replace(rows)
    for operation in (lake.silver.read, lambda: lake.silver.upsert(revised)):
        with pytest.raises(IncompleteTableError, match="half written"):
            operation()
    lake.silver.replace(rows)
    assert collect_sorted_tuples(lake.observations()) == collect_sorted_tuples(rows)


def test_interrupted_replace_series_clears_emptied_partition_on_recovery(
    spark, tmp_path, rows, revised
):
    table = Table(spark, tmp_path, SILVER, buckets=1)
    table.replace(rows)
    table.upsert(revised)
    unaffected_files = {
        file for file in list_data_files(table) if "2022-12" in str(file)
    }
    with stop_while_swapping("silver"):
        table.replace_series(revised, rows.filter("series_code = '007'"))
    table.recover()
    assert collect_sorted_tuples(
        table.read().drop("snapshot_id")
    ) == collect_sorted_tuples(rows)
    assert unaffected_files < list_data_files(table)


def test_bucket_layout_is_independent_of_default_parallelism(
    spark, tmp_path, rows, monkeypatch
):
    for cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        table = Table(spark, tmp_path / str(cores), SILVER)
        table.replace(rows)
        assert {file.parts[-3] for file in list_data_files(table)} == {
            "bucket=0of2",
            "bucket=1of2",
        }


def test_recovered_upsert_is_not_replayed_over_later_upserts(lake, rows, revised):
    lake.silver.replace(rows)
    with stop_while_swapping("silver"):
        lake.silver.upsert(revised)
    lake.silver.upsert(rows)
    lake.silver.recover()
    assert lookup_values(lake.silver, "007") == [1, 2, 30]


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_write_rejects_directory_with_unrelated_files(spark, tmp_path, rows, write):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(Table(spark, tmp_path, SILVER), rows)
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]
