"""Streaming jobs that monitor series: latest values, revisions and activity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from serieslake.operators import cleaning, revisions
from serieslake.operators.relational import (
    keep_max_per_key,
    merge_spans,
    scalar_aggregate,
)
from serieslake.schemas import OBSERVATION_KEY
from serieslake.session import checkpoint
from serieslake.sources.lake import BY_OBS_YEAR, Lake
from serieslake.sources.table import TableSpec
from serieslake.streaming.batches import run_foreach_batch

_MICROS_PER_HOUR = 3_600_000_000
_OCCURRENCE_TYPE = "struct<run_date: date, snapshot_id: bigint, position: int>"

LATEST_VALUES = TableSpec(
    "latest_values",
    """series_code string, obs_date date, value double, run_date date, snapshot_id bigint,
    position int""",
    key=["series_code"],
)

SERVED_VALUES = TableSpec(
    "served_values",
    f"series_code string, obs_date date, value double, first {_OCCURRENCE_TYPE}, last {_OCCURRENCE_TYPE}",
    key=[*OBSERVATION_KEY, "value"],
    periods=BY_OBS_YEAR,
)

REVISION_ALERTS = TableSpec(
    "revision_alerts",
    """series_code string, obs_date date, first_value double, latest_value double,
    distinct_values bigint""",
    key=OBSERVATION_KEY,
    periods=BY_OBS_YEAR,
)

ACTIVE_SPANS = TableSpec(
    "active_spans",
    "series_code string, span_start bigint, span_end bigint",
    key=["series_code", "span_start"],
)

ACTIVITY_GAPS = TableSpec(
    "silences",
    "series_code string, silent_from timestamp, resumed_at timestamp, silent_hours double",
    key=["series_code", "silent_from"],
)


def track_latest_values(
    snapshots_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_values``: the highest-precedence point on each series' latest date."""
    order_cols = ["obs_date", *cleaning.PRECEDENCE_COLUMNS]

    def process_batch(batch_df: DataFrame) -> None:
        latest_df = keep_max_per_key(
            cleaning.deduplicate_points(batch_df), ["series_code"], order_cols
        )
        lake.table(LATEST_VALUES).upsert(latest_df, order_cols)

    return run_foreach_batch(
        snapshots_df, lake.progress_path("latest_values"), process_batch, every
    )


def track_revisions(
    snapshots_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain ``revision_alerts``: observations with more than one distinct finite value.

    ``served_values`` stores the first and last occurrence of each value. Alerts are recomputed
    from the partitions of that table affected by each batch.
    """

    def merge_occurrences(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        by_value = existing_df.unionByName(updates_df).groupBy(*SERVED_VALUES.key)
        return by_value.agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def process_batch(batch_df: DataFrame) -> None:
        values_table = lake.table(SERVED_VALUES)
        updates_df = checkpoint(revisions.served_values(batch_df))
        values_table.merge(updates_df, merge_occurrences)
        by_observation = values_table.read_near(updates_df).groupBy(*OBSERVATION_KEY)
        summary_df = by_observation.agg(
            min_by("value", "first").alias("first_value"),
            max_by("value", "last").alias("latest_value"),
            count("*").alias("distinct_values"),
        )
        lake.table(REVISION_ALERTS).upsert(
            summary_df.filter(col("distinct_values") > 1)
        )

    return run_foreach_batch(
        snapshots_df, lake.progress_path("revision_alerts"), process_batch, every
    )


def track_activity_gaps(
    snapshots_df: DataFrame,
    lake: Lake,
    max_gap_hours: int = 84,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``silences``: ingestion gaps longer than ``max_gap_hours`` for each series.

    Only contiguous activity spans are stored, not individual arrivals. A late row can extend a
    span or merge two, which shortens or removes the gap between them.
    """
    max_gap_micros = max_gap_hours * _MICROS_PER_HOUR

    def merge_active_spans(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return merge_spans(
            existing_df.unionByName(updates_df), ["series_code"], reach=max_gap_micros
        )

    def process_batch(batch_df: DataFrame) -> None:
        # A threshold-sized window cannot contain a gap, so only its first and last arrival matter.
        batch_spans_df = (
            batch_df.withColumn("landed", unix_micros("landed_at"))
            .groupBy("series_code", col("landed") - pmod("landed", lit(max_gap_micros)))
            .agg(F.min("landed").alias("span_start"), F.max("landed").alias("span_end"))
        )
        spans_table = lake.table(ACTIVE_SPANS)
        spans_table.merge(batch_spans_df, merge_active_spans)
        lake.table(ACTIVITY_GAPS).replace(
            _find_activity_gaps(spans_table.read(), max_gap_micros)
        )

    arrivals_df = snapshots_df.select("series_code", "landed_at")
    return run_foreach_batch(
        arrivals_df, lake.progress_path("silences"), process_batch, every
    )


def _find_activity_gaps(spans_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return gaps longer than ``max_gap_micros`` between consecutive spans of a series.

    The gap after a series' last span is measured up to the latest arrival across all series.
    """
    series_window = Window.partitionBy("series_code").orderBy("span_start")
    gap_micros = coalesce(
        "resumed", scalar_aggregate(spans_df, F.max("span_end"))
    ) - col("span_end")
    return (
        spans_df.withColumn("resumed", lead("span_start").over(series_window))
        .withColumn("length", gap_micros)
        .filter(col("length") > max_gap_micros)
        .select(
            "series_code",
            timestamp_micros("span_end").alias("silent_from"),
            timestamp_micros("resumed").alias("resumed_at"),
            (col("length") / _MICROS_PER_HOUR).alias("silent_hours"),
        )
    )
