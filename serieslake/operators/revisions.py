"""Track observation changes across runs: versions, vintages, publication lag and withdrawals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exists,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from serieslake.functions.dates import format_year_month, month_number, week_number
from serieslake.functions.numbers import is_finite, lower_median
from serieslake.functions.precedence import PRECEDENCE_COLUMNS
from serieslake.operators.cleaning import (
    deduplicate_points,
    get_daily_candidates,
    dedup_observations,
    flatten_points,
    is_valid_point,
    type_points,
    extract_valid_dates,
    valid_points,
)
from serieslake.operators.packing import pack_points, unpack_points_once
from serieslake.operators.relational import (
    merge_spans,
    scalar_aggregate,
    with_columns_evaluated_once,
)
from serieslake.schemas import OBSERVATION_KEY, SILVER_COLUMNS, SNAPSHOT_KEY

CANDIDATE_LOOKBACKS = (7, 14, 30, 60, 90, 180)

# Bin size, in days, for the range join between date spans and observation dates.
_BLOCK_DAYS = 32
# Approximate number of points a task can aggregate and sort without spilling.
_POINTS_PER_TASK = 1_000_000


def first_run_dates(bronze: DataFrame) -> DataFrame:
    """Return the ``first_run`` date of each series, including snapshots with no points."""
    return bronze.groupBy("series_code").agg(F.min("run_date").alias("first_run"))


def filter_since_first_run(points: DataFrame, bronze: DataFrame) -> DataFrame:
    """Keep points dated on or after their series' first run; older ones predate ingestion."""
    joined = points.join(first_run_dates(bronze), "series_code")
    return joined.filter(col("obs_date") >= col("first_run")).drop("first_run")


def _repartition_by_series_week(bronze: DataFrame) -> DataFrame:
    """Add the run ``week`` and repartition non-empty snapshots by series and week.

    Arrays are much cheaper to shuffle than exploded points, which can then be aggregated locally.
    Including the week avoids skew from frequently fetched series. Arrays are packed and snapshots
    sorted before the shuffle, so each compresses to roughly its delta from the previous one. That
    makes shuffle size a poor measure of the work, so the partition count is based on point count.
    """
    (point_count,) = bronze.agg(F.sum(array_size("points"))).first()
    parallelism = bronze.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, 1 + (point_count or 0) // _POINTS_PER_TASK)
    packed = pack_points(bronze.filter(array_size("points") > 0))
    ordered = packed.sortWithinPartitions("series_code", "run_date")
    weekly = ordered.withColumn("week", week_number("run_date"))
    return unpack_points_once(weekly.repartition(num_partitions, "series_code", "week"))


def revision_history(bronze: DataFrame) -> DataFrame:
    """Return every version of each observation, with ``valid_from`` and ``valid_to`` run dates.

    Each run date uses its highest-precedence point. A new version starts whenever the numeric
    value differs from the previous run date's, even if it reverts to an earlier value.
    """
    obs_window = Window.partitionBy(*OBSERVATION_KEY).orderBy(*PRECEDENCE_COLUMNS)
    week_window = Window.partitionBy(*OBSERVATION_KEY, "week").orderBy(
        *PRECEDENCE_COLUMNS
    )
    value = col("value")
    # Drop unchanged values within each week first to reduce the shuffle.
    return (
        get_daily_candidates(_repartition_by_series_week(bronze), per=["week"])
        .withColumn(
            "wins_the_day",
            ~lead("run_date").over(week_window).eqNullSafe(col("run_date")),
        )
        .filter("wins_the_day")
        .withColumn("differs", ~lag(value).over(week_window).eqNullSafe(value))
        .filter("differs")
        .withColumn("differs", ~lag(value).over(obs_window).eqNullSafe(value))
        .filter("differs")
        .select(
            *OBSERVATION_KEY,
            row_number().over(obs_window).alias("version"),
            "value",
            col("run_date").alias("valid_from"),
            lead("run_date").over(obs_window).alias("valid_to"),
        )
    )


def revision_summary(bronze: DataFrame) -> DataFrame:
    """Summarize revisions per series, comparing each observation's first and last finite value."""
    precedence = struct(*PRECEDENCE_COLUMNS)
    difference = max_by("value", precedence) - min_by("value", precedence)
    return (
        deduplicate_points(bronze, with_first=True)
        .filter(is_finite())
        .groupBy(*OBSERVATION_KEY)
        .agg(nullif(difference, lit(0.0)).alias("revision"))
        .groupBy("series_code")
        .agg(
            count("*").alias("obs_count"),
            count("revision").alias("revised_count"),
            avg("revision").alias("mean_revision"),
            avg(F.abs("revision")).alias("mean_abs_revision"),
            F.max(F.abs("revision")).alias("max_abs_revision"),
        )
    )


def served_values(bronze: DataFrame) -> DataFrame:
    """Return each observation's distinct finite values with their first and last occurrence.

    ``first`` and ``last`` are structs of ``PRECEDENCE_COLUMNS``.
    """
    precedence = struct(*PRECEDENCE_COLUMNS)
    return (
        deduplicate_points(bronze, with_first=True)
        .filter(is_finite())
        .groupBy(*OBSERVATION_KEY, "value")
        .agg(F.min(precedence).alias("first"), F.max(precedence).alias("last"))
    )


def silver_as_of(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Reconstruct silver from snapshots landed before ``cutoff``, adding ``current_value``."""
    if cutoff.tzinfo is None:
        raise ValueError("cutoff needs a time zone")
    flagged = bronze.withColumn("known", col("landed_at") < lit(cutoff))
    precedence = struct(*PRECEDENCE_COLUMNS)
    as_of_record = max_by(
        struct("source", "value", "run_date"), when(col("known"), precedence)
    )
    return (
        deduplicate_points(flagged, per=["source", "known"])
        .groupBy(*OBSERVATION_KEY)
        .agg(
            as_of_record.alias("past"),
            max_by("value", precedence).alias("current_value"),
        )
        .filter(col("past").isNotNull())
        .select(*OBSERVATION_KEY, "past.*", "current_value")
        .select(*SILVER_COLUMNS, "current_value")
    )


def gold_vintages(bronze: DataFrame) -> DataFrame:
    """Compute each monthly mean as of the end of every month with at least one run.

    A run month's latest value is valid until the next month that includes the observation. Values
    with the same validity interval are pre-aggregated before being exploded per vintage.
    """
    snapshots = bronze.withColumn("since", month_number("run_date"))
    candidates = deduplicate_points(snapshots, per=["since"])
    latest_points = dedup_observations(candidates, [*OBSERVATION_KEY, "since"])
    valid_until = lead("since").over(
        Window.partitionBy(*OBSERVATION_KEY).orderBy("since")
    )
    valid_vintages = F.filter(
        "vintages",
        lambda month: (month >= col("since"))
        & coalesce(month < col("until"), lit(True)),
    )
    return (
        latest_points.withColumn("until", valid_until)
        .groupBy(
            "series_code", month_number("obs_date").alias("month"), "since", "until"
        )
        .agg(F.sum("value").alias("total"), count("*").alias("obs_count"))
        .withColumn("vintages", scalar_aggregate(snapshots, collect_set("since")))
        .withColumn("vintage", explode(valid_vintages))
        .groupBy("vintage", "series_code", "month")
        .agg(F.sum("total").alias("total"), F.sum("obs_count").alias("obs_count"))
        .select(
            format_year_month("vintage").alias("vintage"),
            "series_code",
            format_year_month(),
            (col("total") / col("obs_count")).alias("avg_value"),
            "obs_count",
        )
    )


def withdrawn_observations(bronze: DataFrame, min_skipping_days: int = 3) -> DataFrame:
    """Find observations missing from later snapshots that contain both earlier and later dates.

    Snapshots are reduced to disjoint date spans per series and run date. A binned range join
    matches spans to observations, so no observation is compared with its series' full history.
    """
    interior_spans = with_columns_evaluated_once(
        bronze, days=extract_valid_dates()
    ).select(
        "series_code",
        "run_date",
        (unix_date(array_min("days")) + 1).alias("span_start"),
        (unix_date(array_max("days")) - 1).alias("span_end"),
    )
    start = col("span_start")
    end = col("span_end")
    day = unix_date("obs_date")
    spans = merge_spans(
        interior_spans.filter(start <= end), ["series_code", "run_date"]
    ).withColumn(
        "block", explode(sequence(floor(start / _BLOCK_DAYS), floor(end / _BLOCK_DAYS)))
    )
    return (
        dedup_observations(deduplicate_points(bronze))
        .withColumnRenamed("run_date", "last_seen")
        .withColumn("block", floor(day / _BLOCK_DAYS))
        .join(spans, ["series_code", "block"])
        .filter(day.between(start, end) & (col("run_date") > col("last_seen")))
        .groupBy(*OBSERVATION_KEY, "value", "last_seen")
        .agg(count("*").alias("skipping_days"))
        .filter(col("skipping_days") >= min_skipping_days)
    )


def _release_lags(bronze: DataFrame) -> DataFrame:
    """Compute ``lag_days`` to first appearance for observations since their series' first run."""
    lags = (
        deduplicate_points(bronze, with_first=True)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.min(datediff("run_date", "obs_date")).alias("lag_days"))
    )
    return filter_since_first_run(lags, bronze)


def publication_lag(bronze: DataFrame) -> DataFrame:
    """Compute min, median and max days from observation date to first appearance, per series."""
    return (
        _release_lags(bronze)
        .groupBy("series_code")
        .agg(
            count("*").alias("obs_count"),
            F.min("lag_days").alias("min_lag_days"),
            lower_median("lag_days").cast("int").alias("median_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def lookback_sizing(
    bronze: DataFrame, candidates: Sequence[int] = CANDIDATE_LOOKBACKS
) -> DataFrame:
    """Count the releases and revisions each candidate lookback window would capture or miss."""
    age_days = datediff("valid_from", "obs_date")
    is_release = col("version") == 1
    lookback_counts = [
        struct(
            lit(days).alias("lookback_days"),
            count_if(is_release & (age_days <= days)).alias("releases_caught"),
            count_if(is_release & (age_days > days)).alias("releases_missed"),
            count_if(~is_release & (age_days <= days)).alias("revisions_caught"),
            count_if(~is_release & (age_days > days)).alias("revisions_missed"),
        )
        for days in candidates
    ]
    versions = filter_since_first_run(revision_history(bronze), bronze)
    return versions.agg(array(*lookback_counts).alias("tallies")).select(
        inline("tallies")
    )


def expirable_snapshots(bronze: DataFrame) -> DataFrame:
    """Find snapshots that can expire without changing silver's dates or values as of any time.

    In precedence order, an observation's snapshots form streaks of the same value. Each streak
    requires its first snapshot and its earliest-landed one. All other snapshots are returned with
    a ``reason`` of ``redundant`` or ``no_valid_points``.
    """
    obs_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("first")
    streaks = (
        _weekly_value_streaks(bronze)
        .withColumn("begins", ~lag("value").over(obs_window).eqNullSafe(col("value")))
        .withColumn("stretch", count_if("begins").over(obs_window))
        .groupBy(*OBSERVATION_KEY, "stretch")
        .agg(F.min("first").alias("first"), F.min("earliest").alias("earliest"))
    )
    required_ids = explode(array("first.snapshot_id", "earliest.snapshot_id")).alias(
        "snapshot_id"
    )
    reason = when(exists("points", is_valid_point), "redundant").otherwise(
        "no_valid_points"
    )
    snapshots = bronze.select(*SNAPSHOT_KEY, reason.alias("reason")).distinct()
    return snapshots.join(
        streaks.select(required_ids).distinct(), "snapshot_id", "left_anti"
    )


def _weekly_value_streaks(bronze: DataFrame) -> DataFrame:
    """Return same-``value`` streaks per run week, with their ``first`` and ``earliest`` snapshot.

    All windows share one sort, and the exploded points are never shuffled.
    """
    week_window = Window.partitionBy(*OBSERVATION_KEY, "week").orderBy(
        *PRECEDENCE_COLUMNS
    )
    running_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    snapshot = struct("run_date", "snapshot_id")
    value = col("value")
    # Number streaks in descending order so the running minimum resets at each new streak.
    landing_order = struct(
        "countdown", struct("landed_at", "snapshot_id").alias("earliest")
    )
    return (
        valid_points(type_points(flatten_points(_repartition_by_series_week(bronze))))
        .withColumn("wins", ~lead(snapshot).over(week_window).eqNullSafe(snapshot))
        .filter("wins")
        .withColumn("begins", ~lag(value).over(week_window).eqNullSafe(value))
        .withColumn("ends", ~lead(value).over(week_window).eqNullSafe(value))
        .withColumn("countdown", -count_if("begins").over(running_window))
        .select(
            *OBSERVATION_KEY,
            "value",
            "ends",
            F.max(when(col("begins"), snapshot)).over(running_window).alias("first"),
            F.min(landing_order).over(running_window)["earliest"].alias("earliest"),
        )
        .filter("ends")
        .drop("ends")
    )


def source_staleness(bronze: DataFrame) -> DataFrame:
    """Measure how often and how long each source served values superseded by another source.

    A reading is a source's highest-precedence finite point per observation and run date. A source
    supersedes a value at the reading after its last one with that value; later readings of the
    value from other sources are stale. A case groups the stale readings of one source, observation
    and value, and lasts from when the value was first superseded to the last stale reading.
    """
    source_key = ["source", *OBSERVATION_KEY]
    candidates = get_daily_candidates(
        bronze.dropna(subset="source"), per=["source"], finite=True
    )
    next_run_date = lead("run_date").over(
        Window.partitionBy(*source_key).orderBy("run_date")
    )
    is_last = col("run_date") == F.max("run_date").over(
        Window.partitionBy(*source_key, "value")
    )
    # A source supersedes a value only after its last reading of it, so it never marks itself stale.
    superseded_date = F.min(when(col("is_last"), col("following")))
    is_stale = col("retired") < col("run_date")
    stale_days = col("days")
    return (
        dedup_observations(candidates, [*source_key, "run_date"])
        .repartition(*OBSERVATION_KEY)
        .withColumns({"following": next_run_date, "is_last": is_last})
        .withColumn(
            "retired",
            superseded_date.over(Window.partitionBy(*OBSERVATION_KEY, "value")),
        )
        .groupBy(*source_key, "value")
        .agg(
            count("*").alias("readings"),
            count_if(is_stale).alias("stale_readings"),
            F.max(when(is_stale, datediff("run_date", "retired"))).alias("days"),
        )
        .groupBy("source")
        .agg(
            *(F.sum(name).alias(name) for name in ("readings", "stale_readings")),
            count(stale_days).alias("stale_cases"),
            avg(stale_days).alias("mean_days"),
            F.max(stale_days).alias("max_days"),
        )
    )
