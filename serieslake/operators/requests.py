"""Request planning for scheduled runs, retries of failed runs, and backfills."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_format,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from serieslake.functions.dates import DATE_FORMAT, utc_date, utc_midnight
from serieslake.functions.text import fill_template, split_codes
from serieslake.operators.relational import scalar_aggregate

# Defaults for omitted run settings, and the provider's endpoint.
DEFAULT_SERIES = "11"
DEFAULT_LOOKBACK_DAYS = 90
URL_TEMPLATE = "https://series.example/{code}/dados?formato=json&dataInicial={start}&dataFinal={end}"


def requested_codes() -> Column:
    """Return the series codes requested by a row of run settings, in fetch order."""
    return split_codes(coalesce("series_codes", lit(DEFAULT_SERIES)))


def plan_requests(runs: DataFrame, url_template: str = URL_TEMPLATE) -> DataFrame:
    """Build one request per run and series, with its 1-based ``position`` in the run.

    Both date bounds are always sent, because the provider rejects open-ended requests for long
    series. They derive from the run's start time, never from the current time.
    """
    return (
        runs.distinct()
        .select(
            "run_id",
            "source",
            utc_date("started_at").alias("run_date"),
            coalesce("lookback_days", lit(DEFAULT_LOOKBACK_DAYS)).alias(
                "lookback_days"
            ),
            posexplode(requested_codes()).alias("position", "series_code"),
        )
        .withColumn("position", col("position") + 1)
        .withColumn("start_date", date_sub("run_date", "lookback_days"))
        .withColumn("url", _build_url(url_template))
    )


def consolidate_requests(
    planned: DataFrame, url_template: str = URL_TEMPLATE
) -> DataFrame:
    """Merge ``planned`` requests by source, series and run date, using the widest date range."""
    return (
        planned.groupBy("source", "series_code", "run_date")
        .agg(
            F.min("start_date").alias("start_date"),
            (count("*") - 1).alias("requests_saved"),
        )
        .withColumn("url", _build_url(url_template))
    )


def _build_url(template: str) -> Column:
    return fill_template(
        template,
        code=col("series_code"),
        start=date_format("start_date", DATE_FORMAT),
        end=date_format("run_date", DATE_FORMAT),
    )


def build_single_series_runs(
    series: DataFrame,
    run_date: date | Column,
    source: str | Column,
    lookback_days: int | Column = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Build run settings that fetch each row's series in a separate run to isolate failures.

    Run IDs are negative hashes, so they are deterministic and never collide with scheduled runs.
    """
    run_date = lit(run_date)
    lookback_days = lit(lookback_days).cast("int")
    run_id = xxhash64("series_code", run_date, lookback_days).bitwiseOR(lit(-(1 << 63)))
    return series.select(
        run_id.alias("run_id"),
        utc_midnight(run_date).alias("started_at"),
        lit(source).alias("source"),
        col("series_code").alias("series_codes"),
        lookback_days.alias("lookback_days"),
    )


def stopped_runs(fetched: DataFrame) -> DataFrame:
    """Return each run's first failed request, if any. The run stops at that request."""
    failure = struct("position", "run_date", "series_code", "outcome", "http_status")
    failures = fetched.filter(col("outcome") != "ok")
    return (
        failures.groupBy("run_id")
        .agg(F.min(failure).alias("stop"))
        .select("run_id", "stop.*")
    )


def with_progress(fetched: DataFrame, first_failures: DataFrame) -> DataFrame:
    """Add ``progress``: ``landed`` until a run's first ``failed`` request, then ``not_reached``."""
    stops = first_failures.select("run_id", col("position").alias("stop"))
    progress = (
        when(col("position") == col("stop"), "failed")
        .when(col("position") > col("stop"), "not_reached")
        .otherwise("landed")
    )
    return (
        fetched.join(stops, "run_id", "left")
        .withColumn("progress", progress)
        .drop("stop")
    )


def get_pending_requests(request_progress: DataFrame) -> DataFrame:
    """Return requested series and run dates that no run landed, with the longest lookback."""
    progress = col("progress")
    reason = when(bool_or(progress == "failed"), "failed").otherwise("not_reached")
    return (
        request_progress.groupBy("series_code", "run_date")
        .agg(
            F.max("lookback_days").alias("lookback_days"),
            count("*").alias("run_count"),
            reason.alias("reason"),
            max_by("source", "run_id").alias("source"),
            bool_or(progress == "landed").alias("landed"),
        )
        .filter(~col("landed"))
        .drop("landed")
    )


def plan_backfill(
    bronze: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Plan requests, each at most one fetch window long, for gaps in a series' snapshot coverage.

    A snapshot with a ``points`` array, even an empty one, covers its run date and the preceding
    ``lookback_days``. Each series is checked from its first such run to the table's last run date.
    """
    window = Window.partitionBy("series_code").orderBy("run_date")
    gap_end = date_sub(lead("run_date").over(window), lookback_days + 1)
    gaps = (
        bronze.filter(col("points.date").isNotNull())
        .select("series_code", "run_date")
        .distinct()
        .withColumn("last_day", gap_end)
        .withColumn(
            "last_day",
            coalesce("last_day", scalar_aggregate(bronze, F.max("run_date"))),
        )
        .filter(col("last_day") > col("run_date"))
    )
    offsets = sequence(lit(1), datediff("last_day", "run_date"), lit(lookback_days + 1))
    start = date_add("run_date", "offset")
    end = least(date_add(start, lookback_days), "last_day")
    return gaps.withColumn("offset", explode(offsets)).select(
        "series_code",
        start.alias("start_date"),
        end.alias("end_date"),
        (datediff(end, start) + 1).alias("day_count"),
    )
