"""Bronze ingestion from run settings, API responses and landed files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from serieslake import schemas
from serieslake.operators import answers, requests
from serieslake.operators.packing import pack_points, unpack_points
from serieslake.session import checkpoint
from serieslake.sources import landed_files
from serieslake.sources.lake import BY_RUN_MONTH, Lake
from serieslake.sources.table import TableSpec, Table

log = logging.getLogger(__name__)

STOPPED_RUNS = TableSpec(
    "stopped_runs",
    """run_id bigint, run_date date, series_code string, position int, outcome string,
    http_status int""",
    key=["run_id"],
    periods=BY_RUN_MONTH,
)

# ``response_id`` is set on landed requests and determines which one bronze retains.
RUN_MANIFESTS = TableSpec(
    "run_manifests",
    """run_id bigint, series_code string, position int, run_date date, status string, path string,
    point_count bigint, replaced_by bigint, response_id bigint""",
    key=["series_code", "run_date", "run_id"],
    periods={"run_week": "trunc(run_date, 'week')"},
    optional=["replaced_by"],
)

REJECTED_ANSWERS = TableSpec(
    "rejected_answers",
    """response_id bigint, run_id bigint, series_code string, fetched_at timestamp,
    http_status int, outcome string, body string""",
    key=["response_id"],
    periods={"fetch_week": "floor(unix_seconds(fetched_at) / 604800)"},
)

CORRUPT_FILES = TableSpec(
    "corrupt_files",
    "path string, series_code string, run_date date, modified_at timestamp",
    key=["path"],
    periods=BY_RUN_MONTH,
)

PENDING_RUNS = TableSpec("owed_runs", schemas.RUNS, key=["run_id"])


class FetchError(RuntimeError):
    """Raised when a request gets no valid response during an all-or-nothing ingest."""


@dataclass(frozen=True)
class IngestResult:
    """One ``manifest`` row per landed request, and one row per run that ``stopped`` early."""

    manifest: DataFrame
    stopped: DataFrame


def land_snapshots(snapshots: DataFrame, bronze: Table) -> None:
    """Upsert snapshots into bronze, keyed by series and run date.

    Conflicts resolve to the highest response id, then snapshot id; fetched snapshots always take
    precedence over imported ones. Loads are therefore idempotent and can be split or reordered.
    """
    bronze.upsert(snapshots, order=["response_id", "snapshot_id"])


def ingest(
    runs: DataFrame,
    source: answers.ResponseSource,
    lake: Lake,
    url_template: str = requests.URL_TEMPLATE,
    all_or_nothing: bool = False,
) -> IngestResult:
    """Fetch the series requested by ``runs`` from ``source`` and write them to bronze.

    A run stops at its first request without a valid response. Its earlier series are still written,
    and the failure is recorded in ``stopped_runs``. With ``all_or_nothing``, any failure raises
    ``FetchError`` before anything is written. Every request is logged; see ``read_run_log``.
    """
    planned = requests.plan_requests(runs, url_template)
    decoded = answers.decode_points(source(planned)).drop("body")
    fetched = unpack_points(
        checkpoint(answers.match_responses(planned, pack_points(decoded)))
    )
    stopped = checkpoint(requests.stopped_runs(fetched))
    if summary := _describe_stopped_runs(stopped):
        if all_or_nothing:
            raise FetchError(summary)
        log.warning(summary)
        lake.table(STOPPED_RUNS).upsert(stopped)
    request_progress = requests.with_progress(fetched, stopped)
    landed = request_progress.filter(col("progress") == "landed")
    land_snapshots(answers.to_envelopes(landed), lake.bronze)
    lake.table(RUN_MANIFESTS).merge(
        answers.to_log_entries(request_progress), answers.merge_logs
    )
    return IngestResult(answers.build_ingest_manifest(landed), stopped)


def read_run_log(lake: Lake, run_id: int | None = None) -> DataFrame:
    """Read the full ``ingest`` request log, or one run's entries in request order.

    ``status`` is ``stored``, ``replaced`` (by the response for run ``replaced_by``), ``failed``
    (the request that stopped the run) or ``not_reached``.
    """
    entries = lake.table(RUN_MANIFESTS).read().drop("response_id")
    return (
        entries
        if run_id is None
        else entries.filter(col("run_id") == run_id).orderBy("position")
    )


def _describe_stopped_runs(stopped: DataFrame) -> str | None:
    count, example = stopped.agg(F.count("*"), F.min(struct(*stopped.columns))).first()
    if not count:
        return None
    return (
        f"Runs stopped early: {count}. The first is run {example.run_id}, "
        f"at series {example.series_code} ({example.outcome})."
    )


def decode_responses(responses: DataFrame, lake: Lake) -> DataFrame:
    """Deduplicate and decode valid responses, writing invalid ones to ``rejected_answers``."""
    is_ok = col("outcome") == "ok"
    lake.table(REJECTED_ANSWERS).upsert(answers.with_outcome(responses).filter(~is_ok))
    return answers.decode_points(responses.dropDuplicates(["response_id"])).filter(
        is_ok
    )


def extract_valid_snapshots(files: DataFrame, lake: Lake) -> DataFrame:
    """Parse snapshot ``files``, logging corrupt ones in ``corrupt_files``. Skip unrelated files."""
    scanned = checkpoint(landed_files.scan_files(files))
    lake.table(CORRUPT_FILES).upsert(
        landed_files.corrupt_files(scanned), order=["modified_at"]
    )
    return landed_files.files_to_snapshots(scanned)


def plan_resume(runs: DataFrame, responses: DataFrame, lake: Lake) -> DataFrame:
    """Return the pending requests of stopped runs and store them as runs in ``owed_runs``.

    Pass that table to ``ingest`` to resume without refetching data that already landed.
    """
    classified = answers.with_outcome(responses).drop("body")
    fetched = checkpoint(
        answers.match_responses(requests.plan_requests(runs), classified)
    )
    request_progress = requests.with_progress(
        fetched, checkpoint(requests.stopped_runs(fetched))
    )
    pending = checkpoint(requests.get_pending_requests(request_progress))
    settings = (col(name) for name in ("run_date", "source", "lookback_days"))
    lake.table(PENDING_RUNS).replace(
        requests.build_single_series_runs(pending, *settings)
    )
    return pending.drop("source")
