"""Match provider responses to requests, classify their outcomes and parse their data points."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, struct, when

from serieslake.functions.addresses import build_snapshot_path
from serieslake.functions.strict_json import is_json_array, parse_array
from serieslake.operators.relational import (
    keep_max_per_key,
    with_columns_evaluated_once,
    with_group_aggregates,
)
from serieslake.schemas import POINTS, FieldNames

# Maps planned requests to ``schemas.RESPONSES`` rows, which may include unrelated responses.
ResponseSource = Callable[[DataFrame], DataFrame]

_REQUEST_KEY = ["run_id", "series_code"]


def outcome(has_array: Column | None = None) -> Column:
    """Classify a response as ``ok`` (HTTP 200 with a JSON array) or by its first failed check.

    Pass ``has_array`` if the body has been decoded already; otherwise it is only scanned.
    """
    has_array = is_json_array(col("body")) if has_array is None else has_array
    return (
        when(col("http_status").isNull(), "timeout")
        .when(col("http_status") != 200, "http_error")
        .when(has_array, "ok")
        .otherwise("bad_body")
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome``."""
    return with_columns_evaluated_once(responses, outcome=outcome())


def decode_points(
    responses: DataFrame, field_names: FieldNames = FieldNames()
) -> DataFrame:
    """Add each response's ``outcome`` and, if successful, its ``points`` with raw string fields."""
    points = parse_array(col("body"), field_names.points_type).cast(POINTS)
    decoded = with_columns_evaluated_once(
        responses, points=when(col("http_status") == 200, points)
    )
    return decoded.withColumn("outcome", outcome(has_array=col("points").isNotNull()))


def match_responses(requests: DataFrame, classified_responses: DataFrame) -> DataFrame:
    """Join each request to its latest response; unmatched requests get outcome ``no_answer``."""
    latest_responses = keep_max_per_key(
        classified_responses, _REQUEST_KEY, ["response_id"]
    )
    # Use a sort-merge join: responses compress so well that they look small enough to broadcast.
    return requests.join(latest_responses.hint("merge"), _REQUEST_KEY, "left").fillna(
        {"outcome": "no_answer"}
    )


def fetch_series(requests: DataFrame, source: ResponseSource) -> DataFrame:
    """Fetch responses from ``source``, adding each request's ``outcome`` and, if ok, ``body``."""
    valid_body = when(col("outcome") == "ok", col("body"))
    return match_responses(
        requests, with_outcome(source(requests)).withColumn("body", valid_body)
    )


def to_envelopes(decoded: DataFrame) -> DataFrame:
    """Convert decoded responses with their ``run_date`` and ``source`` into bronze snapshots."""
    return decoded.select(
        col("response_id").alias("snapshot_id"),
        "series_code",
        "run_date",
        "source",
        array_size("points").cast("bigint").alias("point_count"),
        "points",
        col("fetched_at").alias("landed_at"),
        "response_id",
    )


def build_ingest_manifest(snapshots: DataFrame) -> DataFrame:
    """List each snapshot's run ID (if present), series, run date, source, path and point count."""
    return snapshots.select(
        *(name for name in snapshots.columns if name == "run_id"),
        "series_code",
        "run_date",
        "source",
        build_snapshot_path(col("series_code"), col("run_date")).alias("path"),
        array_size("points").cast("bigint").alias("point_count"),
    )


def to_log_entries(requests: DataFrame) -> DataFrame:
    """Build log entries with ``progress`` as ``status`` and snapshot fields for landed requests."""
    snapshot_columns = {
        "path": build_snapshot_path(col("series_code"), col("run_date")),
        "point_count": array_size("points"),
        "response_id": col("response_id"),
    }
    return requests.select(
        *_REQUEST_KEY,
        "position",
        "run_date",
        col("progress").alias("status"),
        *(
            when(col("progress") == "landed", column).alias(name)
            for name, column in snapshot_columns.items()
        ),
    )


def merge_logs(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two logs into one entry per request, marking landed ones ``stored`` or ``replaced``.

    A rerun request keeps its ``later`` entry, unless the ``earlier`` one landed a newer response.
    """
    combined = earlier.selectExpr("*", "0 AS load").union(later.selectExpr("*", "1"))
    entries = keep_max_per_key(combined, _REQUEST_KEY, ["response_id", "load"])
    sort_key = struct("response_id", "run_id")
    entries = with_group_aggregates(
        entries, ["series_code", "run_date"], "run_id", kept=(F.max, sort_key)
    )
    has_landed = col("response_id").isNotNull()
    stored_run_id = col("kept.run_id")
    is_replaced = has_landed & (col("run_id") != stored_run_id)
    status = (
        when(is_replaced, "replaced")
        .when(has_landed, "stored")
        .otherwise(col("status"))
    )
    return entries.withColumns(
        {"status": status, "replaced_by": when(is_replaced, stored_run_id)}
    )
