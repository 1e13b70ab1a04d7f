"""Full rebuilds of silver and gold, run standalone or as part of the daily cycle."""

from pyspark.sql import DataFrame

from serieslake.operators import cleaning, indicators, requests
from serieslake.operators.answers import ResponseSource
from serieslake.operators.packing import pack_points, unpack_points_once
from serieslake.plans.ingest import IngestResult, extract_valid_snapshots, ingest
from serieslake.plans.serve import Dashboard
from serieslake.schemas import SILVER_COLUMNS
from serieslake.sources.catalog import register_layers
from serieslake.sources.lake import Lake
from serieslake.sources.table import Table


def rebuild_silver(bronze: DataFrame, silver: Table) -> DataFrame:
    """Overwrite the silver table with the cleaned snapshots and return the stored rows."""
    silver.replace(cleaning.winning_points(bronze))
    return silver.read().select(*SILVER_COLUMNS)


def rebuild_gold(silver: DataFrame, gold: Table) -> DataFrame:
    """Overwrite the gold table with monthly metrics from ``silver`` and return the stored rows."""
    gold.replace(indicators.to_gold(silver))
    return gold.read()


def rebuild(lake: Lake, bronze: DataFrame | None = None) -> None:
    """Rebuild silver from ``bronze`` (by default the lake's own), then gold from stored silver."""
    bronze = _read_bronze_by_series(lake) if bronze is None else bronze
    rebuild_gold(rebuild_silver(bronze, lake.silver), lake.gold)


def _read_bronze_by_series(lake: Lake) -> DataFrame:
    """Read the non-empty bronze snapshots, repartitioned by series.

    Bronze is stored by day, so a scan task never sees duplicates of a point. Shuffling the packed
    arrays first costs half as much as shuffling exploded points. Skew is not a concern: bronze
    keeps one snapshot per series and day, however often the series is fetched.
    """
    lake.bronze.recover()
    if lake.silver.has_data() and not lake.bronze.has_data():
        raise FileNotFoundError(
            f"No snapshots in {lake.bronze.path} to rebuild silver from"
        )
    non_empty = lake.bronze.read().filter("array_size(points) > 0")
    return unpack_points_once(pack_points(non_empty).repartition("series_code"))


def files_to_dashboard(files: DataFrame, catalog: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild silver and gold from landed JSON files and return the dashboard metrics."""
    rebuild(lake, extract_valid_snapshots(files, lake))
    return Dashboard(lake, catalog).figures()


def daily_cycle(
    runs: DataFrame,
    source: ResponseSource,
    lake: Lake,
    database: str,
    url_template: str = requests.URL_TEMPLATE,
    portuguese: bool = False,
) -> IngestResult:
    """Ingest new responses into bronze, rebuild silver and gold, and register all three layers.

    Stopped runs are reported, and the cycle continues with the data that landed.
    """
    result = ingest(runs, source, lake, url_template)
    rebuild(lake)
    register_layers(lake, database, portuguese)
    return result
