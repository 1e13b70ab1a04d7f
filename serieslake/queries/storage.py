"""Jobs that build, upsert into and publish the bronze, silver and gold tables."""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, posexplode

from serieslake.functions.dates import utc_date
from serieslake.operators import cleaning, serving
from serieslake.operators.relational import scalar_aggregate
from serieslake.operators.series import POLICY_RATE
from serieslake.plans import ingest, rebuild, repair, upkeep, upsert
from serieslake.plans.serve import Dashboard
from serieslake.queries.ingestion import recorded_responses
from serieslake.sources.catalog import register_layers
from serieslake.sources.inputs import CATALOG, FILES, OBSERVATIONS, RUNS, SNAPSHOTS
from serieslake.sources.lake import Lake

# Default load to roll back: (source, first run date, last run date).
BAD_LOAD = "VELDA-OPEN", date(2024, 6, 17), date(2024, 6, 30)

# Join one series' observations to their monthly metrics, using the published Portuguese columns.
SERIES_WITH_MONTHS = """
    SELECT silver.*, gold.* EXCEPT (codigo_serie)
    FROM IDENTIFIER(:silver) AS silver
    JOIN IDENTIFIER(:gold) AS gold
        ON gold.codigo_serie = silver.codigo_serie AND ano_mes = left(string(data_referencia), 7)
    WHERE silver.codigo_serie = :code AND gold.codigo_serie = :code
"""


def _resolve_database_name(database: str | None) -> str:
    """Return the given database name or generate a unique one, which is logged on publish."""
    return database or f"lake_{uuid.uuid4().hex}"


def _build_lake_from_snapshots(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.at(spark)
    ingest.land_snapshots(SNAPSHOTS.read(spark, data_dir), lake.bronze)
    return lake


def _build_lake_from_files(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.at(spark)
    snapshots = ingest.extract_valid_snapshots(FILES.read(spark, data_dir), lake)
    ingest.land_snapshots(snapshots, lake.bronze)
    return lake


def _build_lake_from_observations(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.at(spark)
    lake.silver.replace(OBSERVATIONS.read(spark, data_dir))
    return lake


def _populate_silver_and_gold(lake: Lake, data_dir: str) -> Lake:
    observations = OBSERVATIONS.read(lake.spark, data_dir)
    lake.silver.replace(observations)
    rebuild.rebuild_gold(observations, lake.gold)
    return lake


def _read_stored_snapshots(lake: Lake) -> DataFrame:
    stored_points = array_size("points").cast("bigint").alias("stored_points")
    return lake.bronze.read().select(
        "series_code", "run_date", "snapshot_id", "source", "point_count", stored_points
    )


def bronze_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into a bronze table and list the stored snapshots."""
    return _read_stored_snapshots(_build_lake_from_files(spark, data_dir)).drop(
        "snapshot_id"
    )


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into bronze and read back every point with its raw text unchanged."""
    snapshots = _build_lake_from_files(spark, data_dir).bronze.read()
    points = snapshots.select("*", posexplode("points").alias("position", "point"))
    return points.select(
        "series_code", "run_date", "position", "point.date", "point.value"
    )


def bronze_rerun_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze, load the last landing day incrementally and list the stored snapshots.

    Late-arriving runs and reruns replace the stored snapshot for the same series and run date.
    """
    lake = Lake.at(spark)
    snapshots = SNAPSHOTS.read(spark, data_dir)
    landing_date = utc_date("landed_at")
    is_last_day = landing_date == scalar_aggregate(snapshots, F.max(landing_date))
    for load in (snapshots.filter(~is_last_day), snapshots.filter(is_last_day)):
        ingest.land_snapshots(load, lake.bronze)
    return _read_stored_snapshots(lake)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the snapshots silver depends on to a new bronze table and report why each was retained.

    Overlapping windows make most snapshots redundant, so later rebuilds can read far less data.
    """
    return upkeep.compact_bronze(SNAPSHOTS.read(spark, data_dir), Lake.at(spark).bronze)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job: rebuild silver from all snapshots and return the stored table.

    Downstream jobs can rely on one typed value per series and date.
    """
    return rebuild.rebuild_silver(
        SNAPSHOTS.read(spark, data_dir), Lake.at(spark).silver
    )


def silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the landed files and return the stored table."""
    lake = Lake.at(spark)
    snapshots = ingest.extract_valid_snapshots(FILES.read(spark, data_dir), lake)
    return rebuild.rebuild_silver(snapshots, lake.silver)


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations to a silver table and read them back."""
    return _build_lake_from_observations(spark, data_dir).observations()


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indicator job: rebuild gold from the observations and return the stored table.

    Dashboards read these precomputed monthly rows instead of aggregating on every page load.
    """
    return rebuild.rebuild_gold(OBSERVATIONS.read(spark, data_dir), Lake.at(spark).gold)


def gold_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from all snapshots and return the stored gold table."""
    lake = Lake.at(spark)
    rebuild.rebuild(lake, SNAPSHOTS.read(spark, data_dir))
    return lake.gold.read()


def gold_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted monthly history from a stored gold table, without observation counts."""
    return serving.monthly_history(silver_to_gold(spark, data_dir), with_count=False)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into silver and return each stored observation with its merge action.

    Only the months and buckets with changed rows are rewritten, and bronze is not read.
    """
    lake = _build_lake_from_observations(spark, data_dir)
    return upsert.upsert_silver(SNAPSHOTS.read(spark, data_dir), lake.silver)


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into silver and gold and return the restated months.

    The result also serves as a change log of published metrics for downstream consumers.
    """
    lake = _populate_silver_and_gold(Lake.at(spark), data_dir)
    return upsert.upsert_layers(SNAPSHOTS.read(spark, data_dir), lake.silver, lake.gold)


def load_rollback(
    spark: SparkSession, data_dir: str, load: tuple[str, date, date] = BAD_LOAD
) -> DataFrame:
    """Roll back a bad load from a populated lake and return the replacement for each of its values.

    Only the series affected by the load are rebuilt.
    """
    lake = Lake.at(spark)
    snapshots = SNAPSHOTS.read(spark, data_dir)
    # A single shuffle both co-locates duplicates and distributes rows for the partitioned write.
    repartitioned = snapshots.repartitionByRange(
        "run_date", "series_code", "snapshot_id"
    )
    lake.bronze.replace(cleaning.deduplicate_snapshots(repartitioned), arranged=True)
    rebuild.rebuild(lake, snapshots)
    return repair.roll_back(lake, *load)


def catalog_register(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write and register all three layers, then query each for per-series counts and period ranges.

    A registered table can still return no rows; the counts verify that the data is queryable.
    """
    lake = _populate_silver_and_gold(
        _build_lake_from_snapshots(spark, data_dir), data_dir
    )
    database = _resolve_database_name(database)
    register_layers(lake, database)
    period_columns = {"bronze": "run_date", "silver": "obs_date", "gold": "year_month"}
    layer_summaries = (spark.sql(f"""
            SELECT '{layer}' AS layer, series_code, count(*) AS row_count,
                   string(min({period})) AS first_period, string(max({period})) AS last_period
            FROM {database}.{layer}
            GROUP BY series_code
            """) for layer, period in period_columns.items())
    return reduce(DataFrame.union, layer_summaries)


def published_series_sql(
    spark: SparkSession,
    data_dir: str,
    code: str = POLICY_RATE,
    database: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Publish silver and gold with Portuguese column names and query one series with plain SQL.

    Existing SQL that uses those names runs unchanged and scans only one bucket per layer.
    """
    lake, database = _populate_silver_and_gold(
        Lake.at(spark, root), data_dir
    ), _resolve_database_name(database)
    table_names = {layer: f"`{database}`.{layer}" for layer in ("silver", "gold")}
    register_layers(lake, database, portuguese=True, layers=list(table_names))
    return spark.sql(SERIES_WITH_MONTHS, {"code": code, **table_names})


def dashboard_from_lake(
    spark: SparkSession, data_dir: str, code: str = POLICY_RATE
) -> DataFrame:
    """Build the full dashboard page from the stored silver and gold tables.

    A page load needs only a few small reads and no monthly aggregation of observations.
    """
    lake = _populate_silver_and_gold(Lake.at(spark), data_dir)
    return Dashboard(lake, CATALOG.read(spark, data_dir), code).page()


def files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the landed files and return metrics for each catalog series."""
    files = FILES.read(spark, data_dir)
    catalog = CATALOG.read(spark, data_dir)
    return rebuild.files_to_dashboard(files, catalog, Lake.at(spark))


def bronze_to_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the snapshots and return the dashboard cards."""
    lake = Lake.at(spark)
    rebuild.rebuild(lake, SNAPSHOTS.read(spark, data_dir))
    return Dashboard(lake, CATALOG.read(spark, data_dir)).cards()


def daily_cycle(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Seed bronze with the snapshots, ingest the runs, rebuild the lake and return gold.

    Runs the daily pipeline end to end, finishing by publishing all three layers.
    """
    lake = _build_lake_from_snapshots(spark, data_dir)
    runs = RUNS.read(spark, data_dir)
    rebuild.daily_cycle(
        runs,
        recorded_responses(spark, data_dir),
        lake,
        _resolve_database_name(database),
    )
    return lake.gold.read()
