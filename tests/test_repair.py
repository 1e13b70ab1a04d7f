"""Test that stored layers match a full rebuild after snapshots are replaced or rolled back."""

from pathlib import Path

import pytest

from serieslake.operators import cleaning, indicators
from serieslake.plans import ingest, rebuild, repair
from serieslake.plans.serve import Dashboard
from serieslake.sources.table import IncompleteTableError
from serieslake.streaming import layers
from tests.comparison import assert_same_rows
from tests.faults import stop_while_replacing, stop_while_swapping
from tests.rows import day, make_df, make_snapshot, collect_sorted_tuples

BAD_LOAD = "bad", day("2024-04-02"), day("2024-04-03")
SNAPSHOTS = [
    make_snapshot(
        1,
        "11",
        "2024-04-01",
        [("01/01/2024", "2"), ("01/03/2024", "3"), ("02/03/2024", "5")],
    ),
    make_snapshot(
        2, "11", "2024-04-02", [("01/02/2024", "9"), ("01/03/2024", "30")], "bad"
    ),
    make_snapshot(3, "11", "2024-04-03", [("02/03/2024", "5.0")], "bad"),
    make_snapshot(4, "gone", "2024-04-02", [("01/01/2020", "1")], "bad"),
    make_snapshot(5, "other", "2024-04-04", [("01/01/2019", "1")], "bad"),
    make_snapshot(6, "other", "2024-04-02", [("02/01/2019", "1")], "BAD"),
    make_snapshot(7, "other", "2024-04-03", [("03/01/2019", "1")], None),
]


def assert_matches_full_rebuild(lake) -> None:
    silver = cleaning.winning_points(lake.bronze.read())
    assert_same_rows(lake.silver.read(), silver)
    assert_same_rows(lake.gold.read(), indicators.to_gold(silver))


@pytest.fixture
def full_lake(spark, lake):
    ingest.land_snapshots(make_df(spark, "snapshots", SNAPSHOTS), lake.bronze)
    rebuild.rebuild(lake)
    return lake


@pytest.mark.parametrize("rerun_id", [9, 900, 901])
def test_refresh_matches_rebuild_after_rerun_drops_points(spark, lake, rerun_id):
    points = [
        ("01/01/2024", "7"),
        ("01/02/2024", "1"),
        ("02/02/2024", "100"),
        ("03/02/2024", "8"),
    ]
    first_run = [
        make_snapshot(900, "11", "2024-03-01", points),
        make_snapshot(2, "1", "2024-03-01", points),
    ]
    older_snapshot = make_snapshot(1, "11", "2024-02-20", [("03/02/2024", "3")])
    ingest.land_snapshots(
        make_df(spark, "snapshots", [older_snapshot, *first_run]), lake.bronze
    )
    layers.follow_bronze(lake)
    rerun = make_df(
        spark,
        "snapshots",
        [make_snapshot(rerun_id, "11", "2024-03-01", [("01/02/2024", "5")])],
    )
    ingest.land_snapshots(
        rerun.selectExpr("*", "snapshot_id AS response_id"), lake.bronze
    )
    layers.follow_bronze(lake)
    assert collect_sorted_tuples(
        lake.gold.lookup("11"), "year_month", "avg_value", "mom_pct"
    ) == [("2024-02", 4, None)]
    assert_matches_full_rebuild(lake)


def test_rollback_restores_confirms_and_deletes_without_rewriting_other_series(
    full_lake,
):
    unaffected_files = {
        file for file in Path(full_lake.root).rglob("part-*") if "=2019" in str(file)
    }
    assert collect_sorted_tuples(repair.roll_back(full_lake, *BAD_LOAD)) == [
        ("11", day("2024-02-01"), 9, None, None, "deleted", None, None, None),
        ("11", day("2024-03-01"), 30, 3, day("2024-04-01"), "restored", 4, 2, 100),
        ("11", day("2024-03-02"), 5, 5, day("2024-04-01"), "confirmed", 4, 2, 100),
        ("gone", day("2020-01-01"), 1, None, None, "deleted", None, None, None),
    ]
    assert len(unaffected_files) == 2 and all(
        file.exists() for file in unaffected_files
    )
    assert repair.roll_back(full_lake, *BAD_LOAD).isEmpty()
    assert_matches_full_rebuild(full_lake)


@pytest.mark.parametrize("table", ["bronze", "gold", "silver"])
def test_interrupted_rollback_completes_on_retry(spark, full_lake, table):
    with stop_while_swapping(table):
        repair.roll_back(full_lake, *BAD_LOAD)
    repair.roll_back(full_lake, *BAD_LOAD)
    rolled_back = (
        full_lake.table(repair.ROLLED_BACK_SNAPSHOTS).read().drop("response_id")
    )
    assert collect_sorted_tuples(rolled_back) == collect_sorted_tuples(
        make_df(spark, "snapshots", SNAPSHOTS[1:4])
    )
    assert collect_sorted_tuples(full_lake.bronze.read(), "snapshot_id") == [
        (1,),
        (5,),
        (6,),
        (7,),
    ]
    assert_matches_full_rebuild(full_lake)


def test_dashboard_reads_one_bucket_per_series_and_rejects_incomplete_layer(
    spark, full_lake
):
    catalog = make_df(spark, "series_catalog", [("11", "Rate", "%")])
    dashboard = Dashboard(full_lake, catalog)
    for panel in (dashboard.trend(), dashboard.detail()):
        assert len({Path(file).parts[-3] for file in panel.inputFiles()}) == 1
    with stop_while_replacing("gold"):
        rebuild.rebuild(full_lake)
    with pytest.raises(IncompleteTableError, match="gold"):
        Dashboard(full_lake, catalog)
