"""Bronze maintenance jobs: quarantine, versioning, compaction, expiry and reconciliation."""

from pyspark.sql import DataFrame

from serieslake.operators import audit, cleaning, indicators, revisions
from serieslake.schemas import SNAPSHOT_KEY
from serieslake.session import checkpoint
from serieslake.sources.lake import BY_RUN_MONTH
from serieslake.sources.table import TableSpec, Table

QUARANTINE = TableSpec(
    "quarantine",
    """snapshot_id bigint, position int, series_code string, run_date date, date_text string,
    value_text string, reason string""",
    key=[*SNAPSHOT_KEY, "position"],
    periods=BY_RUN_MONTH,
)

VERSIONS = TableSpec(
    "versions",
    "series_code string, obs_date date, version int, value double, valid_from date, valid_to date",
    key=["series_code", "obs_date", "version"],
)

EXPIRY = TableSpec(
    "expiry",
    "snapshot_id bigint, series_code string, run_date date, reason string",
    key=["series_code", "run_date", "snapshot_id"],
    periods=BY_RUN_MONTH,
)


def quarantine_points(bronze: DataFrame, quarantine: Table) -> DataFrame:
    """Upsert the points rejected by cleaning into the quarantine table and return its contents."""
    quarantine.upsert(audit.rejected_points(bronze))
    return quarantine.read()


def rebuild_versions(bronze: DataFrame, versions: Table) -> DataFrame:
    """Overwrite the versions table with the full revision history and return its contents."""
    versions.replace(revisions.revision_history(bronze))
    return versions.read()


def compact_bronze(bronze: DataFrame, target: Table) -> DataFrame:
    """Copy the snapshots current silver depends on to ``target`` and return the retention reasons.

    ``target`` must be a new location; ``bronze`` is not modified.
    """
    if target.has_data():
        raise ValueError(f"{target.path} already holds snapshots")
    retained = checkpoint(audit.snapshots_to_keep(bronze))
    target.replace(
        cleaning.deduplicate_snapshots(bronze.join(retained, SNAPSHOT_KEY, "left_semi"))
    )
    return retained


def plan_expiry(bronze: DataFrame, expiry: Table) -> DataFrame:
    """Overwrite ``expiry`` with the snapshots not needed for point-in-time silver and return it."""
    expiry.replace(revisions.expirable_snapshots(bronze))
    return expiry.read()


def reconcile_jobs(bronze: DataFrame) -> DataFrame:
    """Run cleaning and aggregation on ``bronze`` and reconcile every point against the output."""
    silver = checkpoint(cleaning.to_silver(bronze))
    return checkpoint(
        audit.reconcile_layers(bronze, silver, indicators.to_gold(silver))
    )
