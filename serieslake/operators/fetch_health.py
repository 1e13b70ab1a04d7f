"""Fetch health metrics: failure streaks, latency, schema drift and the most fetched series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    map_keys,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from serieslake.functions.dates import utc_date
from serieslake.functions.strict_json import parse_array
from serieslake.operators.answers import outcome
from serieslake.operators.relational import scalar_aggregate
from serieslake.schemas import FieldNames


def failure_streaks(
    responses: DataFrame, min_failures: int = 3, slices: int | None = None
) -> DataFrame:
    """Find each series' streaks of at least ``min_failures`` failed responses, with recovery times.

    A heavily fetched series has too many responses to sort in one task, and they arrive in bursts.
    To avoid skew, responses are range-partitioned into evenly sized ``slices`` (by default, one per
    shuffle partition). Each slice is aggregated into segments: consecutive failures and the success
    that ends them. Only a series' first and last segment in each slice need merging afterwards.
    """
    sort_keys = ["series_code", "fetched_at", "response_id"]
    outcomes = responses.select(
        *sort_keys, (outcome() == "ok").alias("good")
    ).distinct()
    partitioned = outcomes.repartitionByRange(*([slices] if slices else []), *sort_keys)

    slice_window = Window.partitionBy("series_code", "slice").orderBy(
        "fetched_at", "response_id"
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    is_success = col("good")
    response_key = struct("fetched_at", "response_id")
    segments = (
        partitioned.withColumn("slice", spark_partition_id())
        .withColumn("piece", count_if(is_success).over(preceding_window))
        .withColumn("after_good", lag(is_success, default=False).over(slice_window))
        .filter(~(is_success & col("after_good")))
        .groupBy("series_code", "slice", "piece")
        .agg(
            count_if(~is_success).alias("failures"),
            F.min(when(~is_success, response_key)).alias("first"),
            F.max(when(~is_success, response_key)).alias("last"),
            F.min(when(is_success, response_key)).alias("recovery"),
        )
    )

    # A segment between two successes in its slice is complete and stays in its own group.
    # The remaining boundary segments are grouped by the next recovery at or after them.
    recovery_window = Window.partitionBy("series_code", "apart").orderBy(
        desc("slice"), desc("piece")
    )
    return (
        segments.withColumn(
            "apart", when(col("piece") > 0, col("recovery.response_id"))
        )
        .filter(col("apart").isNull() | (col("failures") >= min_failures))
        .withColumn("recovery", F.min("recovery").over(recovery_window))
        .groupBy("series_code", "apart", "recovery")
        .agg(
            F.sum("failures").alias("failures"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(col("failures") >= min_failures)
        .select(
            "series_code",
            col("first.response_id").alias("first_response_id"),
            col("first.fetched_at").alias("first_failed_at"),
            col("last.fetched_at").alias("last_failed_at"),
            "failures",
            col("recovery.fetched_at").alias("recovered_at"),
        )
    )


def daily_latency(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return the count, timeout count and latency percentiles of timed responses per UTC day.

    The percentiles come from mergeable sketches, with a rank error of at most ``1/accuracy``.
    """
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    latencies = percentile_approx("elapsed_ms", list(percentiles.values()), accuracy)
    return (
        responses.filter(col("elapsed_ms").isNotNull())
        .select("response_id", "fetched_at", "http_status", "elapsed_ms")
        .distinct()
        .groupBy(utc_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("answers"),
            count_if(col("http_status").isNull()).alias("timeouts"),
            *(latencies[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def most_fetched_series(bronze: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the series with at least ``min_percent`` of all deliveries, using exact counts."""
    counts = bronze.groupBy("series_code").agg(count("*").alias("deliveries"))
    total_deliveries = scalar_aggregate(bronze, count("*"))
    return counts.filter(col("deliveries") * 100 >= total_deliveries * min_percent)


def detect_schema_drift(
    responses: DataFrame, names: FieldNames = FieldNames()
) -> DataFrame:
    """Count the responses containing each distinct set of point ``fields``, per UTC day.

    Decoding ignores unknown fields and sets missing ones to null, so schema drift raises no error.
    It appears here as a field set with ``expected`` set to false.
    """
    points = parse_array(col("body"), "array<map<string, string>>")
    field_sets = transform(
        points, lambda point: array_join(sort_array(map_keys(point)), ",")
    )
    return (
        responses.filter(col("http_status") == 200)
        .select(
            "response_id",
            utc_date("fetched_at").alias("fetch_date"),
            explode(array_distinct(field_sets)).alias("fields"),
        )
        .filter(col("fields").isNotNull())
        .groupBy("fetch_date", "fields")
        .agg(count_distinct("response_id").alias("answers"))
        .withColumn(
            "expected", col("fields") == ",".join(sorted([names.date, names.value]))
        )
    )
