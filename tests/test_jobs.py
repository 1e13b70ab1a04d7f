"""Tests for the tables written by batch jobs, including failure recovery and idempotency."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from serieslake.operators import audit, cleaning, indicators
from serieslake.plans import ingest, rebuild, upkeep, upsert
from serieslake.queries import quality_sql, shared_sql, storage_sql
from serieslake.sources import provider
from serieslake.sources.catalog import PublishError, register_layers
from serieslake.sources.inputs import CATALOG, FILES, OBSERVATIONS, SNAPSHOTS
from serieslake.sources.lake import Lake
from serieslake.sources.table import IncompleteTableError
from tests import example
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import stop_before_writing, stop_while_swapping
from tests.rows import (
    make_response,
    body,
    make_df,
    monthly,
    run,
    make_snapshot,
    collect_sorted_tuples,
)

MERGED_SILVER = f"(SELECT * EXCLUDE (action) FROM ({storage_sql.SILVER_UPSERT}))"


@pytest.fixture
def bronze(spark):
    return make_df(spark, "snapshots", example.SNAPSHOTS)


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.mark.parametrize(
    "stop, table",
    [
        (stop_while_swapping, "gold"),
        (stop_before_writing, "silver"),
        (stop_while_swapping, "silver"),
    ],
)
def test_upsert_retried_after_failure_matches_full_rebuild(
    spark, lake, odd_dir, stop, table
):
    lake.silver.replace(OBSERVATIONS.read(spark, odd_dir))
    rebuild.rebuild_gold(lake.observations(), lake.gold)
    batch = SNAPSHOTS.read(spark, odd_dir)
    with stop(table):
        upsert.upsert_layers(batch, lake.silver, lake.gold)
    upsert.upsert_layers(batch, lake.silver, lake.gold)
    assert_matches_sql(lake.observations(), MERGED_SILVER, odd_dir)
    assert_matches_sql(lake.gold.read(), shared_sql.gold(MERGED_SILVER), odd_dir)


def test_upsert_is_idempotent(lake, bronze):
    assert (
        collect_sorted_tuples(
            upsert.upsert_layers(bronze, lake.silver, lake.gold), "reason"
        )
        == [("new",)] * 9
    )
    assert upsert.upsert_layers(bronze, lake.silver, lake.gold).isEmpty()
    assert (
        collect_sorted_tuples(upsert.upsert_silver(bronze, lake.silver), "action")
        == [("confirmed",)] * 11
    )
    assert_same_rows(lake.observations(), cleaning.to_silver(bronze))
    assert collect_sorted_tuples(lake.gold.read()) == example.GOLD


def test_rebuild_with_missing_bronze_does_not_truncate_silver(lake, bronze):
    rebuild.rebuild_silver(bronze, lake.silver)
    with pytest.raises(FileNotFoundError):
        rebuild.rebuild(lake)
    assert lake.silver.has_data()


def test_files_to_dashboard_recovers_from_failure_between_stages(spark, lake, odd_dir):
    files = FILES.read(spark, odd_dir)
    catalog = CATALOG.read(spark, odd_dir)
    with stop_before_writing("gold"):
        rebuild.files_to_dashboard(files, catalog, lake)
    metrics = rebuild.files_to_dashboard(files, catalog, lake)
    assert_matches_sql(metrics, storage_sql.FILES_TO_DASHBOARD, odd_dir)
    corrupt_files = lake.table(ingest.CORRUPT_FILES).read().select("path")
    assert_matches_sql(
        corrupt_files,
        f"SELECT path FROM {shared_sql.LANDED_FILES} WHERE NOT ok",
        odd_dir,
    )


def test_daily_cycle_recovers_from_failure_and_is_idempotent(
    spark, lake, bronze, database
):
    ingest.land_snapshots(bronze, lake.bronze)
    runs = make_df(spark, "ingest_runs", [run(1, "2024-03-02 20:00", "999,unanswered")])
    response = make_response(1, 1, "999", body(("02/02/2024", "5")))
    source = provider.replay_source(make_df(spark, "api_responses", [response]))
    with stop_while_swapping("bronze"):
        rebuild.daily_cycle(runs, source, lake, database)
    updated_row = ("999", "2024-02", 5.0, 5.0, 5.0, 1, None, None)
    for _ in range(2):
        result = rebuild.daily_cycle(runs, source, lake, database)
        published = spark.table(f"{database}.gold")
        assert collect_sorted_tuples(published) == [*example.GOLD[:-1], updated_row]
    assert collect_sorted_tuples(result.stopped, "series_code") == [("unanswered",)]
    assert spark.table(f"{database}.bronze").count() == len(example.SNAPSHOTS)


def test_republish_reflects_added_and_removed_data(spark, lake, database):
    register_layers(lake, database)
    assert spark.table(f"{database}.gold").dtypes == lake.gold.read().dtypes
    assert spark.table(f"{database}.silver").isEmpty()
    for rows in (
        monthly("007", [1] * 30) + monthly("7", [2]),
        monthly("7", [3], "2020-01"),
        [],
    ):
        lake.silver.replace(make_df(spark, "observations", rows))
        register_layers(lake, database)
        assert (
            collect_sorted_tuples(
                spark.table(f"{database}.silver"), *lake.observations().columns
            )
            == rows
        )


def test_publish_fails_if_populated_layer_returns_no_rows(spark, lake, database):
    lake.silver.replace(make_df(spark, "observations", monthly("7", [1])))
    (bucket_dir,) = Path(lake.silver.path).glob("bucket=*")
    bucket_dir.rename(bucket_dir.with_name("bucket=9of2"))
    with pytest.raises(PublishError, match="silver shows no rows"):
        register_layers(lake, database)


def test_publish_rejects_partially_written_layer(lake, database):
    Path(lake.gold.path, "bucket=0of2").mkdir(parents=True)
    with pytest.raises(IncompleteTableError, match="gold"):
        register_layers(lake, database)


def test_single_day_upsert_rewrites_only_affected_partitions(spark, lake):
    history = [
        row
        for code in ("11", "1", "433")
        for row in monthly(code, range(1, 15), "2022-12")
    ]
    lake.silver.replace(make_df(spark, "observations", history))
    rebuild.rebuild_gold(lake.observations(), lake.gold)
    batch = make_df(
        spark,
        "snapshots",
        [make_snapshot(1, "11", "2024-01-03", [("02/01/2024", "16")])],
    )

    def upsert_and_list_written_partitions() -> list[str]:
        existing_files = set(Path(lake.root).rglob("part-*"))
        upsert.upsert_layers(batch, lake.silver, lake.gold)
        return sorted(
            file.parent.name
            for file in set(Path(lake.root).rglob("part-*")) - existing_files
        )

    assert upsert_and_list_written_partitions() == [
        "obs_month=2024-01-01",
        "obs_year=2024",
    ]
    assert upsert_and_list_written_partitions() == []
    assert collect_sorted_tuples(
        lake.gold.lookup("11", "2024-01"), "avg_value", "mom_pct"
    ) == [(15, 15.38)]


def test_publish_rejects_table_names_registered_to_another_lake(
    spark, lake, tmp_path, database
):
    register_layers(lake, database)
    with pytest.raises(PublishError, match="already names"):
        register_layers(Lake(spark, str(tmp_path / "it's another")), database)


def test_compaction_preserves_retained_snapshots_and_silver_output(
    spark, lake, odd_dir
):
    snapshots = SNAPSHOTS.read(spark, odd_dir)
    retained = upkeep.compact_bronze(snapshots, lake.bronze)
    compacted = lake.bronze.read().drop("response_id")
    assert compacted.count() == retained.count() < snapshots.distinct().count()
    assert compacted.exceptAll(snapshots).isEmpty()
    assert_matches_sql(
        cleaning.to_silver(compacted), storage_sql.BRONZE_TO_SILVER, odd_dir
    )


def test_write_to_compacted_bronze_preserves_other_series(spark, tmp_path):
    same_day_snapshots = [
        make_snapshot(n, "11", "2024-03-01", [(f"0{n}/02/2024", str(n))])
        for n in (1, 2)
    ]
    bronze = Lake(spark, str(tmp_path), buckets=1).bronze
    upkeep.compact_bronze(make_df(spark, "snapshots", same_day_snapshots), bronze)
    ingest.land_snapshots(
        make_df(spark, "snapshots", [make_snapshot(3, "433", "2024-03-01", [])]), bronze
    )
    assert collect_sorted_tuples(cleaning.to_silver(bronze.read()), "value") == [
        (1,),
        (2,),
    ]
    ingest.land_snapshots(
        make_df(spark, "snapshots", [make_snapshot(4, "11", "2024-03-01", [])]), bronze
    )
    assert collect_sorted_tuples(bronze.read(), "snapshot_id") == [(3,), (4,)]


def test_compaction_rejects_non_empty_target(lake, bronze):
    ingest.land_snapshots(bronze, lake.bronze)
    with pytest.raises(ValueError, match="already holds"):
        upkeep.compact_bronze(lake.bronze.read(), lake.bronze)


def test_rerun_does_not_duplicate_quarantined_points(spark, lake, odd_dir):
    snapshots = SNAPSHOTS.read(spark, odd_dir)
    quarantine = lake.table(upkeep.QUARANTINE)
    upkeep.quarantine_points(snapshots.filter("snapshot_id > 0"), quarantine)
    stored = upkeep.quarantine_points(snapshots, quarantine)
    assert_matches_sql(stored, quality_sql.POINT_QUARANTINE, odd_dir)


def test_current_versions_match_silver(spark, lake, odd_dir):
    snapshots = SNAPSHOTS.read(spark, odd_dir)
    versions = upkeep.rebuild_versions(snapshots, lake.table(upkeep.VERSIONS))
    current = versions.filter("valid_to IS NULL")
    columns = ["series_code", "obs_date", "value"]
    assert_same_rows(
        current.select(columns), cleaning.to_silver(snapshots).select(columns)
    )


@pytest.mark.parametrize("faulty", ["silver", "gold"])
def test_reconciliation_fails_when_layer_is_missing_rows(bronze, faulty):
    silver = cleaning.to_silver(bronze)
    incomplete_silver = silver.filter(col("value") != 16.5)
    reconciliation = audit.reconcile_layers(
        bronze,
        incomplete_silver if faulty == "silver" else silver,
        indicators.to_gold(incomplete_silver),
    )
    with pytest.raises(PySparkException, match='do not reconcile.*"series_code":"11"'):
        reconciliation.count()
