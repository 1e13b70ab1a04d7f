"""Ingestion queries, from run configurations and provider responses to the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, to_json

from serieslake.operators import answers, cleaning, fetch_health, requests
from serieslake.plans import ingest
from serieslake.sources import landed_files, provider
from serieslake.sources.inputs import FILES, RESPONSES, RUNS, SNAPSHOTS
from serieslake.sources.lake import Lake


def recorded_responses(spark: SparkSession, data_dir: str) -> provider.ResponseSource:
    """Return a source that replays the responses recorded in ``data_dir``."""
    return provider.replay_source(RESPONSES.read(spark, data_dir))


def request_plan(
    spark: SparkSession, data_dir: str, url_template: str = requests.URL_TEMPLATE
) -> DataFrame:
    """Plan one date-bounded request per run and series.

    Separating planning from fetching makes a run reproducible and allows validation before any
    request is sent.
    """
    planned = requests.plan_requests(RUNS.read(spark, data_dir), url_template)
    return planned.select(
        "run_id", "series_code", "position", "start_date", "run_date", "url"
    )


def shared_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate planned requests into one per source, series and run date.

    ``requests_saved`` shows how much load on the provider comes from overlapping schedules.
    """
    return requests.consolidate_requests(
        requests.plan_requests(RUNS.read(spark, data_dir))
    )


def series_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned request with its latest recorded response and outcome.

    Failures are included, so the result accounts for every planned request.
    """
    planned = requests.plan_requests(RUNS.read(spark, data_dir))
    fetched = answers.fetch_series(planned, recorded_responses(spark, data_dir))
    return fetched.select(
        "run_id", "series_code", "run_date", "response_id", "outcome", "body"
    )


def live_series_fetch(
    spark: SparkSession,
    data_dir: str,
    url_template: str,
    transport: provider.Transport = provider.http_get,
) -> DataFrame:
    """Send each planned request to ``url_template`` and return the results, including failures."""
    planned = requests.plan_requests(RUNS.read(spark, data_dir), url_template)
    fetched = answers.fetch_series(planned, provider.http_source(transport))
    return fetched.select(
        "run_id",
        "series_code",
        "start_date",
        "run_date",
        "http_status",
        "outcome",
        "body",
    )


def response_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid responses into raw points, and store rejected responses with their series.

    Values are not yet cast or trimmed, so the result shows exactly what the provider returned.
    """
    decoded = ingest.decode_responses(RESPONSES.read(spark, data_dir), Lake.at(spark))
    return cleaning.flatten_points(decoded).select(
        "response_id", "position", "series_code", "date_text", "value_text"
    )


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each request's valid response as a snapshot, with its points serialized as JSON."""
    planned = requests.plan_requests(RUNS.read(spark, data_dir))
    decoded = answers.decode_points(RESPONSES.read(spark, data_dir)).drop("body")
    valid_responses = answers.match_responses(planned, decoded).filter(
        col("outcome") == "ok"
    )
    points_json = to_json("points", {"ignoreNullFields": "false"}).alias("points_json")
    return answers.to_envelopes(valid_responses).select(
        "snapshot_id", "series_code", "run_date", "source", "point_count", points_json
    )


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the recorded responses and return its manifest.

    Snapshots are written to bronze, and aborted runs to the ``stopped_runs`` table.
    """
    runs = RUNS.read(spark, data_dir)
    return ingest.ingest(
        runs, recorded_responses(spark, data_dir), Lake.at(spark)
    ).manifest


def run_manifest_log(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the ingest job and return the log of stored, replaced, failed and skipped fetches.

    Pass the ``root`` of an earlier call to add the runs to that lake and its log.
    """
    lake = Lake.at(spark, root)
    ingest.ingest(RUNS.read(spark, data_dir), recorded_responses(spark, data_dir), lake)
    return ingest.read_run_log(lake)


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of the snapshot files in the landing directory."""
    scanned = landed_files.scan_files(FILES.read(spark, data_dir))
    return answers.build_ingest_manifest(landed_files.files_to_snapshots(scanned))


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending fetches of aborted runs and store them as run configurations.

    Running those configurations catches up after an outage without duplicate fetches.
    """
    runs = RUNS.read(spark, data_dir)
    responses = RESPONSES.read(spark, data_dir)
    return ingest.plan_resume(runs, responses, Lake.at(spark))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan backfill requests for dates not covered by any of a series' fetch windows.

    A pause longer than the lookback window leaves a gap that regular runs never fill.
    """
    return requests.plan_backfill(SNAPSHOTS.read(spark, data_dir))


def bronze_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's status, with its declared and actual point counts.

    Use this to audit a landing directory before downstream processing.
    """
    points_read = array_size("points").cast("bigint").alias("points_read")
    return landed_files.scan_files(FILES.read(spark, data_dir)).select(
        "series_code", "run_date", "status", "source", "point_count", points_read
    )


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive fetch failures per series, and when each ended.

    Isolated failures are routine. A streak suggests an outage or a discontinued series.
    """
    return fetch_health.failure_streaks(RESPONSES.read(spark, data_dir))


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of fetch latency.

    A p99 close to the timeout means that slow but otherwise valid responses are timing out.
    """
    return fetch_health.daily_latency(RESPONSES.read(spark, data_dir))


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the field sets seen in the provider's points each day.

    A renamed field would otherwise show up only as an increase in rejected points.
    """
    return fetch_health.detect_schema_drift(RESPONSES.read(spark, data_dir))


def most_fetched_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that each account for at least 1% of all snapshots.

    These series would benefit most from request consolidation.
    """
    return fetch_health.most_fetched_series(SNAPSHOTS.read(spark, data_dir))
