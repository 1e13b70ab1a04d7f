"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from serieslake.operators import cleaning, revisions
from serieslake.plans import ingest, rebuild
from serieslake.queries import (
    analysis,
    dashboard,
    ingestion,
    quality,
    refining,
    storage,
)
from serieslake.queries.index import all_queries
from serieslake.sources import catalog
from serieslake.sources.inputs import SNAPSHOTS
from serieslake.sources.lake import Lake
from tests.comparison import get_query_plan
from tests.rows import (
    day,
    make_df,
    monthly,
    make_snapshot,
    collect_sorted_tuples,
    write_tables,
)

LAZY_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ in (analysis.__name__, dashboard.__name__, refining.__name__)
}

# These queries broadcast a lookup of at most three series, so the date range bounds its size.
BOUNDED_BROADCASTS = {
    "currency_conversion",
    "headline_correlation",
    "inflation_adjusted",
    "real_interest_rates",
}


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hash|range)partitioning", plan))


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_cross_join_global_window_or_unbounded_broadcast(cluster, sample_dir, name):
    plan = get_query_plan(LAZY_QUERIES[name](cluster, sample_dir))
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert ("BroadcastExchange" in plan) == (name in BOUNDED_BROADCASTS)


def test_cleaning_deduplicates_with_map_side_hash_aggregate(cluster, sample_dir):
    plan = get_query_plan(cleaning.to_silver(SNAPSHOTS.read(cluster, sample_dir)))
    map_side = plan.rpartition("Exchange")[2]
    assert "HashAggregate" in map_side and "Sort" not in map_side
    assert "Window" not in plan and "landed_at" not in plan


def get_plan_after_flattening(plan: str) -> str:
    """Return the plan fragment between posexplode and the next shuffle."""
    return plan.partition("Generate posexplode")[0].rpartition("Exchange")[2]


def test_retention_collapses_each_week_into_intervals_before_shuffling_points(
    cluster, sample_dir
):
    plan = get_query_plan(
        revisions.expirable_snapshots(SNAPSHOTS.read(cluster, sample_dir))
    )
    assert (
        "Window" in get_plan_after_flattening(plan)
        and get_plan_after_flattening(plan).count("Sort ") == 1
    )


def test_revision_history_drops_unchanged_values_per_week_before_shuffling_points(
    cluster, sample_dir
):
    plan = get_query_plan(
        revisions.revision_history(SNAPSHOTS.read(cluster, sample_dir))
    )
    assert (
        "Window [lag(value" in get_plan_after_flattening(plan)
        and count_shuffles(plan) == 2
    )


def test_lookback_sizing_shuffles_only_changed_values_per_week(cluster, sample_dir):
    plan = get_query_plan(quality.lookback_sizing(cluster, sample_dir))
    assert "Window [lag(value" in get_plan_after_flattening(plan)


def test_lookback_sizing_sorts_packed_arrays_and_scales_partitions_with_point_count(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(revisions, "_POINTS_PER_TASK", 2, raising=False)
    for point_count in (1000, 2000):
        rows = [
            make_snapshot(1, "11", "2024-03-01", [("01/03/2024", "3")] * point_count)
        ]
        data_dir = write_tables(tmp_path / str(point_count), {"snapshots": rows})
        plan = get_query_plan(quality.lookback_sizing(cluster, data_dir))
        num_partitions, upstream_plan = re.search(
            r"(?s)week#\d+, (\d+)\), REPARTITION_BY_NUM(.*)", plan
        ).groups()
        assert int(num_partitions) == point_count // 2 + 1
        assert re.search(r"Sort \[series_code.*\n.*Project .*dates", upstream_plan)


def test_series_filter_is_pushed_down_to_scan(cluster, sample_dir):
    plan = get_query_plan(dashboard.series_detail(cluster, sample_dir, "433"))
    assert "EqualTo(series_code,433)" in plan
    assert "ReadSchema: struct<series_code:string,obs_date:date,value:double>" in plan


def test_top_movers_applies_partial_group_limit_before_shuffle(cluster, sample_dir):
    plan = get_query_plan(dashboard.top_movers(cluster, sample_dir))
    assert re.search(
        r"hashpartitioning\(year_month.*\n.*WindowGroupLimit .* 10, Partial", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.latest_value,
        analysis.rolling_stats,
        analysis.level_spells,
        analysis.return_volatility,
        analysis.max_drawdown,
        analysis.exponential_smoothing,
        quality.series_profile,
        quality.observation_gaps,
        quality.value_spikes,
    ],
)
def test_per_series_metrics_use_one_shuffle(cluster, sample_dir, query):
    assert count_shuffles(get_query_plan(query(cluster, sample_dir))) == 1


def test_text_is_parsed_once_despite_downstream_filters(cluster, sample_dir):
    assert (
        get_query_plan(refining.valid_points(cluster, sample_dir)).count(
            "regexp_replace"
        )
        == 1
    )
    assert (
        get_query_plan(ingestion.ingest_manifest(cluster, sample_dir)).count(
            "StructField(misfit"
        )
        == 1
    )


def test_bronze_write_shuffles_and_sorts_points_once(
    cluster, sample_dir, tmp_path, monkeypatch
):
    bronze = Lake(cluster, str(tmp_path)).bronze
    snapshots = SNAPSHOTS.read(cluster, sample_dir).filter("run_date = '2024-03-01'")
    ingest.land_snapshots(snapshots, bronze)
    plans, original_save = [], DataFrameWriter.save

    def save_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    ingest.land_snapshots(snapshots, bronze)
    staging_plan, publish_plan = plans
    assert (
        count_shuffles(staging_plan),
        staging_plan.count("Sort "),
        count_shuffles(publish_plan),
    ) == (1, 1, 0)


def test_load_rollback_populates_bronze_with_one_shuffle(
    cluster, tmp_path, monkeypatch
):
    good_snapshot = make_snapshot(1, "11", "2024-03-31", [("01/03/2024", "3")])
    bad_snapshot = make_snapshot(2, "11", "2024-04-02", [("01/03/2024", "30")], "bad")
    data_dir = write_tables(
        tmp_path / "tables", {"snapshots": [good_snapshot, good_snapshot, bad_snapshot]}
    )
    writes, original_save = [], DataFrameWriter.save

    def save_spy(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        writes.append((get_query_plan(writer._df), path))
        original_save(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    bad_load = "bad", day("2024-04-02"), day("2024-04-02")
    result = storage.load_rollback(cluster, data_dir, bad_load)
    assert collect_sorted_tuples(result, "old_value", "value", "action") == [
        (30, 3, "restored")
    ]
    plan, bronze_path = writes[0]
    assert count_shuffles(plan) == 1
    files = Path(bronze_path.removeprefix("file:")).glob("bucket=*/*/part-*")
    assert (
        sum(len(gzip.decompress(file.read_bytes()).splitlines()) for file in files) == 1
    )


def test_bronze_compresses_new_partitions_and_reads_mixed_compression(
    cluster, tmp_path
):
    points = [(f"{number:02}/03/2024", "4.97") for number in range(1, 32)]
    rows = [
        make_snapshot(number, "11", f"2024-04-0{number}", points) for number in (1, 2)
    ]
    uncompressed_lake = Lake(cluster, str(tmp_path))
    compressed_lake = Lake.at(cluster, str(tmp_path))
    for row, lake in zip(rows, (uncompressed_lake, compressed_lake)):
        ingest.land_snapshots(make_df(cluster, "snapshots", [row]), lake.bronze)
    uncompressed_size, compressed_size = (
        file.stat().st_size for file in sorted(tmp_path.rglob("part-*"))
    )
    assert compressed_size < uncompressed_size / 3
    stored = compressed_lake.bronze.read().drop("response_id")
    assert collect_sorted_tuples(stored) == collect_sorted_tuples(
        make_df(cluster, "snapshots", rows)
    )


def test_sketches_are_aggregated_map_side_without_shuffling_dates(cluster, sample_dir):
    plan = get_query_plan(quality.approx_distinct_observations(cluster, sample_dir))
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", plan)
    assert all(
        re.search(r"HashAggregate\(keys=\[(run_)?month", node)
        for node in shuffle_inputs
    )
    assert not re.search(r"keys=\[[^]]*obs_date|lambdafunction", plan)


@pytest.mark.parametrize(
    "portuguese, column", [(False, "series_code"), (True, "codigo_serie")]
)
def test_sql_series_filter_prunes_to_one_bucket(cluster, tmp_path, portuguese, column):
    lake = Lake(cluster, str(tmp_path), buckets=8)
    database = f"pruned_{column}"
    rows = [row for code in range(30) for row in monthly(str(code), [code])]
    lake.silver.replace(make_df(cluster, "observations", rows))
    rebuild.rebuild_gold(lake.observations(), lake.gold)
    catalog.register_layers(lake, database, portuguese)
    catalog.register_lake_views(lake, portuguese)
    (bucket,) = re.findall(r"bucket=(\w+)", lake.silver.lookup("11").inputFiles()[0])
    for name in ("silver", "gold", f"{database}.silver", f"{database}.gold"):
        series_df = cluster.sql(f"SELECT * FROM {name} WHERE {column} = '11'")
        assert re.search(
            rf"PartitionFilters: \[[^]]*bucket#\d+ = {bucket}",
            get_query_plan(series_df),
        )
        assert series_df.count() == 1 and "bucket" not in series_df.columns
