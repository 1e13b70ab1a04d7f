"""Data quality checks on raw snapshots: rejected points, rule violations and reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from serieslake.functions.dates import format_year_month, month_number, parse_day
from serieslake.functions.precedence import PRECEDENCE_COLUMNS
from serieslake.functions.text import is_blank
from serieslake.operators import cleaning
from serieslake.operators.relational import (
    keep_max_per_key,
    with_columns_evaluated_once,
)
from serieslake.schemas import OBSERVATION_KEY, SNAPSHOT_KEY

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def rejected_points(bronze: DataFrame) -> DataFrame:
    """Return every invalid point with its raw text and the first matching rejection ``reason``."""
    reason = (
        when(col("is_null_point"), "null_point")
        .when(is_blank(col("date_text")), "missing_date")
        .when(col("obs_date").isNull(), "bad_date")
        .when(is_blank(col("value_text")), "missing_value")
        .otherwise("bad_value")
    )
    return (
        cleaning.type_points(cleaning.flatten_points(bronze))
        .filter(col("obs_date").isNull() | col("value").isNull())
        .select(
            *SNAPSHOT_KEY, "position", "date_text", "value_text", reason.alias("reason")
        )
        .distinct()
    )


def find_rule_violations(bronze: DataFrame) -> DataFrame:
    """Return one row per snapshot and violated ``rule``, without shuffling the point arrays."""
    days = col("days")
    raw_dates = col("points.date")
    rules = {
        "no_source": is_blank(col("source")),
        "no_points": raw_dates.isNull(),
        "count_mismatch": raw_dates.isNotNull()
        & ~array_size(raw_dates).eqNullSafe(col("point_count")),
        "repeated_date": array_size(array_distinct(days)) < array_size(days),
        "unordered": days != sort_array(days),
        "future_date": array_max(days) > col("run_date"),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    parsed_dates = array_compact(transform(raw_dates, lambda text: parse_day(text)))
    return (
        with_columns_evaluated_once(bronze, days=parsed_dates)
        .select(
            "snapshot_id", explode(violations).alias("rule"), "series_code", "run_date"
        )
        .filter(col("rule").isNotNull())
        .distinct()
    )


def summarize_snapshots(bronze: DataFrame) -> DataFrame:
    """Return one row per snapshot with its ``raw_points`` count and its valid points' ``days``.

    Duplicate deliveries must be removed before counting. Deduplicating the summaries instead of
    the full snapshots shuffles only four bytes per point.
    """
    summaries = bronze.select(
        *SNAPSHOT_KEY,
        coalesce(array_size("points"), lit(0)).alias("raw_points"),
        coalesce(cleaning.extract_valid_dates(), array()).alias("days"),
    )
    return cleaning.deduplicate_snapshots(summaries)


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Reconcile counts per series across layers. Evaluating the result raises on a mismatch.

    Each raw point must be rejected, superseded or a row of ``silver``, and ``gold`` must count each
    silver row once. Bronze is counted independently here, so a bug in either job is detected.
    """
    is_first_row = coalesce("position", lit(0)) == 0
    snapshot_counts = {
        "snapshot_count": lit(1),
        "raw_points": col("raw_points"),
        "rejected_points": col("rejected_points"),
    }
    bronze_counts = (
        summarize_snapshots(bronze)
        .withColumn("rejected_points", col("raw_points") - array_size("days"))
        .select("*", posexplode_outer("days").alias("position", "obs_date"))
        .groupBy("series_code", "obs_date")
        .agg(
            *(
                F.sum(when(is_first_row, n)).alias(name)
                for name, n in snapshot_counts.items()
            ),
            greatest(count("obs_date") - 1, lit(0)).alias("superseded_points"),
        )
        .drop("obs_date")
    )
    silver_counts = silver.select("series_code", lit(1).alias("silver_rows"))
    gold_counts = gold.select(
        "series_code",
        lit(1).alias("gold_rows"),
        col("obs_count").alias("gold_observations"),
    )
    counts = bronze_counts.unionByName(silver_counts, True).unionByName(
        gold_counts, True
    )
    totals = counts.groupBy("series_code").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns[1:])
    )
    accounted_points = (
        col("rejected_points") + col("superseded_points") + col("silver_rows")
    )
    is_reconciled = (col("raw_points") == accounted_points) & (
        col("gold_observations") == col("silver_rows")
    )
    error_msg = concat(
        lit("Layers do not reconcile: "), to_json(struct(*totals.columns))
    )
    return totals.filter(when(is_reconciled, True).otherwise(raise_error(error_msg)))


def overlap_by_run_month(bronze: DataFrame) -> DataFrame:
    """Count valid points and estimate distinct observations and series, per run month and overall.

    HyperLogLog sketches ignore duplicates, so points are added to them map-side. Duplicate
    deliveries only affect the point count, which shuffles one number per snapshot. The ``all`` row
    merges the monthly sketches.
    """
    deliveries = bronze.withColumns(
        {"month": month_number("run_date"), "delivery": monotonically_increasing_id()}
    )
    points = cleaning.valid_points(
        cleaning.type_points(cleaning.flatten_points(deliveries))
    )
    snapshot_counts = (
        points.groupBy("month", "snapshot_id", "delivery").count().drop("delivery")
    )
    counts = (
        snapshot_counts.distinct()
        .groupBy("month")
        .agg(F.sum("count").alias("valid_points"))
    )
    sketches = (
        points.groupBy("month")
        .agg(
            hll_sketch_agg(xxhash64(*OBSERVATION_KEY), _SKETCH_BITS).alias(
                "observations"
            ),
            hll_sketch_agg(xxhash64("series_code"), _SKETCH_BITS).alias("series"),
        )
        .join(counts, "month")
    )
    return (
        sketches.withColumn(
            "run_month", explode(array(format_year_month(), lit("all")))
        )
        .groupBy("run_month")
        .agg(
            F.sum("valid_points").alias("valid_points"),
            hll_sketch_estimate(hll_union_agg("observations")).alias(
                "distinct_observations"
            ),
            hll_sketch_estimate(hll_union_agg("series")).alias("distinct_series"),
        )
    )


def snapshots_to_keep(bronze: DataFrame) -> DataFrame:
    """Return the snapshots that supply a silver row or are the latest of their series.

    These snapshots are sufficient to rebuild silver.
    """
    deduped = cleaning.dedup_observations(cleaning.deduplicate_points(bronze))
    snapshot_keys = bronze.select(*SNAPSHOT_KEY)
    latest_snapshots = keep_max_per_key(
        snapshot_keys, ["series_code"], ["run_date", "snapshot_id"]
    )
    retained = deduped.select(*SNAPSHOT_KEY, lit(False).alias("is_newest")).unionByName(
        latest_snapshots.withColumn("is_newest", lit(True))
    )
    return retained.groupBy(*SNAPSHOT_KEY).agg(
        count_if(~col("is_newest")).alias("winning_points"),
        bool_or("is_newest").alias("is_newest"),
    )


def find_conflicting_observations(bronze: DataFrame) -> DataFrame:
    """Return silver rows whose latest run date had conflicting values, resolved by the tie-break.

    Each row has silver's ``value`` and the ``min_value`` and ``max_value`` for that run date.
    """
    run_date_stats = (
        cleaning.deduplicate_points(bronze)
        .groupBy(*OBSERVATION_KEY, "run_date")
        .agg(
            max_by("value", struct(*PRECEDENCE_COLUMNS)).alias("value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    latest_stats = keep_max_per_key(run_date_stats, OBSERVATION_KEY, ["run_date"])
    return latest_stats.filter(col("min_value") != col("max_value"))
