"""Data quality and revision history queries for raw snapshots and stored series."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from serieslake.operators import audit, calendar, profiling, revisions, spikes
from serieslake.plans import upkeep
from serieslake.session import checkpoint
from serieslake.sources.inputs import MIRRORS, OBSERVATIONS, SNAPSHOTS
from serieslake.sources.lake import Lake

AUDIT_CUTOFF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def point_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rejected points to the quarantine table and return its contents.

    Cleaning drops these points silently. Quarantine lets them be counted and raised with the
    provider.
    """
    quarantine = Lake.at(spark).table(upkeep.QUARANTINE)
    return upkeep.quarantine_points(SNAPSHOTS.read(spark, data_dir), quarantine)


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation rule violations for each snapshot.

    Catches errors that point-level checks miss, such as a truncated or reversed list.
    """
    return audit.find_rule_violations(SNAPSHOTS.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-series row counts across layers, failing if a raw point is unaccounted for.

    Run this check before publishing to verify that no job lost rows or added spurious ones.
    """
    return upkeep.reconcile_jobs(SNAPSHOTS.read(spark, data_dir))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between runs for each run month.

    The ratio of points to distinct observations shows what compaction or a shorter lookback
    window could save.
    """
    return audit.overlap_by_run_month(SNAPSHOTS.read(spark, data_dir))


def contested_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rows with conflicting values across snapshots of the latest run date.

    The stored value depends on ingestion order, so these rows should be reviewed.
    """
    return audit.find_conflicting_observations(SNAPSHOTS.read(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the history table of all published versions of each observation.

    Silver keeps only the latest value; this table supports point-in-time lookups by run date.
    """
    versions = Lake.at(spark).table(upkeep.VERSIONS)
    return upkeep.rebuild_versions(SNAPSHOTS.read(spark, data_dir), versions)


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of revisions to each series' initial values.

    Shows how reliable newly released values are and whether they are biased.
    """
    return revisions.revision_summary(SNAPSHOTS.read(spark, data_dir))


def silver_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = AUDIT_CUTOFF
) -> DataFrame:
    """Return silver as of ``cutoff``, alongside the current values.

    Audits and backtests must not use values that arrived or were revised later.
    """
    return revisions.silver_as_of(SNAPSHOTS.read(spark, data_dir), cutoff)


def gold_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly mean as of the end of every run month.

    Explains why a value in an old report differs from its current value.
    """
    return revisions.gold_vintages(SNAPSHOTS.read(spark, data_dir))


def withdrawn_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that the provider no longer returns.

    Upserts never delete rows, so these stay in silver until explicitly removed.
    """
    return revisions.withdrawn_observations(SNAPSHOTS.read(spark, data_dir))


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the expiry table of snapshots not needed to reproduce past silver dates and values.

    Unlike compaction, expiring these keeps every audit and backtest reproducible.
    """
    return upkeep.plan_expiry(
        SNAPSHOTS.read(spark, data_dir), Lake.at(spark).table(upkeep.EXPIRY)
    )


def source_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each source keeps serving values that another source has revised.

    Silver keeps the value from the latest run, so a lagging source can restore a stale value.
    """
    return revisions.source_staleness(MIRRORS.read(spark, data_dir))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication lag in days for each series.

    A missing value is not considered late until this lag has elapsed.
    """
    return revisions.publication_lag(SNAPSHOTS.read(spark, data_dir))


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' next release date and flag overdue or discontinued series.

    Fetches of a discontinued series still succeed, so no other check detects it.
    """
    return calendar.release_calendar(SNAPSHOTS.read(spark, data_dir))


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the releases and revisions that other lookback windows would have caught or missed.

    A shorter window shrinks bronze proportionally; this shows how many values would be lost.
    """
    return revisions.lookback_sizing(SNAPSHOTS.read(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, value range and inferred frequency of each series.

    Daily and quarterly series share one table, and their frequency is not recorded elsewhere.
    """
    return profiling.series_profile(OBSERVATIONS.read(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series relative to its typical observation interval.

    Gold compares each month with the previous observed month, so a change can silently span a gap.
    """
    return profiling.observation_gaps(OBSERVATIONS.read(spark, data_dir))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which months are complete and which month-over-month changes are comparable.

    Gold treats a month with two days of data like any other; consumers can grey such rows out.
    """
    return profiling.month_coverage(OBSERVATIONS.read(spark, data_dir))


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations that are outliers relative to their neighbours.

    A single misplaced decimal point can produce a series' largest monthly change.
    """
    return profiling.value_spikes(OBSERVATIONS.read(spark, data_dir))


def spike_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for values off by a power of ten, with their effect on monthly metrics.

    Corrections are not applied; a reviewer can accept them or raise them with the provider.
    """
    silver = OBSERVATIONS.read(spark, data_dir)
    proposals = checkpoint(spikes.propose_repairs(silver))
    return spikes.with_effects(proposals, spikes.effect_on_gold(silver, proposals))


def spike_repair_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for each gold row that the proposed spike repairs would change.

    Repairing a month also affects the next month's month-over-month change.
    """
    silver = OBSERVATIONS.read(spark, data_dir)
    return spikes.effect_on_gold(silver, checkpoint(spikes.propose_repairs(silver)))


def duplicate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate series published under multiple codes.

    Keeping only each ``canonical_code`` saves fetches and avoids double counting.
    """
    return profiling.duplicate_series(OBSERVATIONS.read(spark, data_dir))
