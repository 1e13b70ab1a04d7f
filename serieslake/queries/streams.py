"""Streaming jobs that process all available input and return their output table.

Given the ``root`` of a previous call, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from serieslake.sources.inputs import FILES, RESPONSES, RUNS, SNAPSHOTS
from serieslake.sources.lake import Lake
from serieslake.streaming import fetch_watch, layers, series_watch


def incremental_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream snapshots into an initially empty lake and return the gold table.

    Each micro-batch recomputes only the affected months, but the result matches a full rebuild.
    """
    lake = Lake.at(spark, root)
    layers.refresh_layers(SNAPSHOTS.stream(spark, data_dir), lake)
    return lake.gold.read()


def stream_bronze_landing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream API responses into bronze and return the stored snapshots.

    Each response is written on arrival, without waiting for the rest of its run.
    """
    lake = Lake.at(spark, root)
    layers.land_answers(
        RESPONSES.stream(spark, data_dir), RUNS.read(spark, data_dir), lake
    )
    bronze_df = lake.bronze.read()
    return bronze_df.select(
        "series_code", "run_date", "response_id", "source", "point_count"
    )


def stream_files_to_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream landed files into silver and return the observations.

    New values become queryable within a micro-batch instead of after the next rebuild.
    """
    lake = Lake.at(spark, root)
    layers.files_to_silver(FILES.stream(spark, data_dir), lake)
    return lake.observations()


def stream_latest_value(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream snapshots and return the latest value for each series.

    Dashboard cards can read this small table to stay current between rebuilds.
    """
    lake = Lake.at(spark, root)
    series_watch.track_latest_values(SNAPSHOTS.stream(spark, data_dir), lake)
    return lake.table(series_watch.LATEST_VALUES).read().drop("snapshot_id", "position")


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return observations that were reported with more than one distinct value.

    Consumers of the original value may need to be notified of the revision.
    """
    lake = Lake.at(spark, root)
    series_watch.track_revisions(SNAPSHOTS.stream(spark, data_dir), lake)
    return lake.table(series_watch.REVISION_ALERTS).read()


def stream_silent_series(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each series' ingestion gaps that exceed a normal weekend gap.

    This detects stopped schedules, which produce no failures to alert on.
    """
    lake = Lake.at(spark, root)
    series_watch.track_activity_gaps(SNAPSHOTS.stream(spark, data_dir), lake)
    return lake.table(series_watch.ACTIVITY_GAPS).read()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return hourly fetch counts by outcome, along with latency metrics.

    The breakdown by failure type distinguishes an overloaded provider from a broken one.
    """
    lake = Lake.at(spark, root)
    fetch_watch.track_fetch_health(RESPONSES.stream(spark, data_dir), lake)
    return lake.table(fetch_watch.FETCH_HEALTH).read()


def stream_run_completion(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each run's completion status, based on how many requests succeeded on time.

    Includes runs with no responses, which cannot be detected from the responses alone.
    """
    lake = Lake.at(spark, root)
    runs = RUNS.stream(spark, data_dir)
    responses = RESPONSES.stream(spark, data_dir)
    fetch_watch.track_run_completion(runs, responses, lake)
    return lake.table(fetch_watch.RUN_STATES).read()
