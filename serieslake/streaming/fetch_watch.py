"""Streaming jobs that monitor hourly fetch health and run completion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from serieslake.functions.dates import utc_date
from serieslake.operators.answers import outcome
from serieslake.operators.requests import requested_codes
from serieslake.session import checkpoint
from serieslake.sources.lake import BY_RUN_DATE, Lake
from serieslake.sources.table import TableSpec
from serieslake.streaming.batches import run_foreach_batch

FETCH_OUTCOMES = TableSpec(
    "fetch_outcomes",
    "response_id bigint, fetched_at timestamp, elapsed_ms int, outcome string",
    key=["response_id"],
    periods={"fetch_day": "floor(unix_seconds(fetched_at) / 86400)"},
)

FETCH_HEALTH = TableSpec(
    "fetch_health",
    """hour_start timestamp, answers bigint, good_answers bigint, timeouts bigint,
    http_errors bigint, bad_bodies bigint, avg_elapsed_ms double, max_elapsed_ms int""",
    key=["hour_start"],
)

# Requests (timestamped at the run start) and successful responses. A run with no requested series
# has a single request row with a null series code.
RUN_EVENTS = TableSpec(
    "run_events",
    "run_id bigint, run_date date, series_code string, is_request boolean, happened_at timestamp",
    key=["run_id", "run_date", "series_code", "is_request", "happened_at"],
    periods=BY_RUN_DATE,
)

RUN_STATES = TableSpec(
    "run_states",
    "run_id bigint, run_date date, requested bigint, served bigint, status string",
    key=["run_id"],
    periods=BY_RUN_DATE,
)


def aggregate_hourly_health(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate ``FETCH_OUTCOMES`` rows into outcome counts and latency metrics per UTC hour."""
    outcome_by_metric = {
        "good_answers": "ok",
        "timeouts": "timeout",
        "http_errors": "http_error",
        "bad_bodies": "bad_body",
    }
    return (
        outcomes_df.groupBy(window("fetched_at", "1 hour"))
        .agg(
            count("*").alias("answers"),
            *(
                count_if(col("outcome") == value).alias(metric)
                for metric, value in outcome_by_metric.items()
            ),
            avg("elapsed_ms").alias("avg_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )


def track_fetch_health(
    responses_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain ``fetch_health``, handling duplicate and arbitrarily late responses.

    Outcomes are deduplicated by response in ``fetch_outcomes``. Each batch reads and re-aggregates
    only the days for which it has responses.
    """

    def process_batch(batch_df: DataFrame) -> None:
        outcomes_table = lake.table(FETCH_OUTCOMES)
        updates_df = checkpoint(batch_df)
        outcomes_table.upsert(updates_df)
        lake.table(FETCH_HEALTH).upsert(
            aggregate_hourly_health(outcomes_table.read_near(updates_df))
        )

    outcomes_df = responses_df.select(
        "response_id", "fetched_at", "elapsed_ms", outcome().alias("outcome")
    )
    return run_foreach_batch(
        outcomes_df, lake.progress_path("fetch_health"), process_batch, every
    )


def run_events(
    runs_df: DataFrame, responses_df: DataFrame, deadline_minutes: int
) -> DataFrame:
    """Convert batch or streaming runs and responses to the ``RUN_EVENTS`` schema.

    A successful response is emitted for every run date on which it could have met the deadline.
    This puts it in the same partition as its run, even if the run has not arrived yet.
    """
    request_events_df = runs_df.select(
        "run_id",
        utc_date("started_at").alias("run_date"),
        explode_outer(requested_codes()).alias("series_code"),
        lit(True).alias("is_request"),
        col("started_at").alias("happened_at"),
    )
    earliest_start = timestamp_seconds(
        unix_seconds("fetched_at") - deadline_minutes * 60
    )
    run_date = explode(sequence(utc_date(earliest_start), utc_date("fetched_at")))
    successful_df = responses_df.filter(outcome() == "ok")
    response_events_df = successful_df.select(
        "run_id", run_date, "series_code", lit(False), "fetched_at"
    )
    return request_events_df.union(response_events_df)


def run_states(events_df: DataFrame, deadline_minutes: int) -> DataFrame:
    """Derive each run's status from the series fetched successfully between start and deadline."""
    requests_df = events_df.filter("is_request").withColumnRenamed(
        "happened_at", "started_at"
    )
    responses_df = events_df.filter("NOT is_request").drop("is_request")
    elapsed_micros = unix_micros("happened_at") - unix_micros("started_at")
    is_on_time = elapsed_micros.between(0, deadline_minutes * 60_000_000)
    status = (
        when(col("served") == col("requested"), "complete")
        .when(col("served") == 0, "failed")
        .otherwise("partial")
    )
    return (
        requests_df.join(responses_df, ["run_id", "run_date", "series_code"], "left")
        .groupBy("run_id", "run_date", "series_code")
        .agg(bool_or(is_on_time).alias("served"))
        .groupBy("run_id", "run_date")
        .agg(
            count("series_code").alias("requested"), count_if("served").alias("served")
        )
        .withColumn("status", status)
    )


def track_run_completion(
    runs_df: DataFrame,
    responses_df: DataFrame,
    lake: Lake,
    deadline_minutes: int = 15,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``run_states`` from the run and response streams.

    Either stream can lag the other indefinitely, so both are persisted in ``run_events``. Each
    batch reads and rewrites only the run dates for which it has rows.
    """

    def process_batch(batch_df: DataFrame) -> None:
        events_table = lake.table(RUN_EVENTS)
        updates_df = checkpoint(batch_df)
        events_table.merge(
            updates_df,
            lambda existing_df, new_df: existing_df.unionByName(new_df).distinct(),
        )
        lake.table(RUN_STATES).upsert(
            run_states(events_table.read_near(updates_df), deadline_minutes)
        )

    events_df = run_events(runs_df, responses_df, deadline_minutes)
    return run_foreach_batch(
        events_df, lake.progress_path("run_states"), process_batch, every
    )
