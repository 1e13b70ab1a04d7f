"""Helpers for building test rows. All series, values and API responses are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TEXT = pa.string()
_DAY = pa.date32()
_INSTANT = pa.timestamp("us", "UTC")

TABLE_SCHEMAS = {
    "series_catalog": {"series_code": _TEXT, "name": _TEXT, "unit": _TEXT},
    "ingest_runs": {
        "run_id": pa.int64(),
        "started_at": _INSTANT,
        "source": _TEXT,
        "series_codes": _TEXT,
        "lookback_days": pa.int32(),
    },
    "api_responses": {
        "response_id": pa.int64(),
        "run_id": pa.int64(),
        "series_code": _TEXT,
        "fetched_at": _INSTANT,
        "http_status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": _TEXT,
    },
    "bronze_files": {"path": _TEXT, "modified_at": _INSTANT, "content": _TEXT},
    "snapshots": {
        "snapshot_id": pa.int64(),
        "series_code": _TEXT,
        "run_date": _DAY,
        "source": _TEXT,
        "point_count": pa.int64(),
        "points": pa.list_(pa.struct({"date": _TEXT, "value": _TEXT})),
        "landed_at": _INSTANT,
    },
    "observations": {
        "series_code": _TEXT,
        "source": _TEXT,
        "obs_date": _DAY,
        "value": pa.float64(),
        "run_date": _DAY,
    },
}
TABLE_SCHEMAS["mirror_snapshots"] = TABLE_SCHEMAS["snapshots"]


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = TABLE_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def day(text: str) -> date:
    return date.fromisoformat(text)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_snapshot(
    snapshot_id: int, code: str, run_date: str, points, source="feed"
) -> tuple:
    """Build a snapshot row. ``points`` is a list of (date, value) string pairs, or None."""
    point_count = None if points is None else len(points)
    return (
        snapshot_id,
        code,
        day(run_date),
        source,
        point_count,
        points,
        instant(f"{run_date} 12:00"),
    )


def run(
    run_id: int, started_at: str, codes: str | None, lookback_days: int | None = None
) -> tuple:
    return run_id, instant(started_at), "feed", codes, lookback_days


def body(*points: tuple[str, str]) -> str:
    return json.dumps(
        [{"data": date_str, "valor": value} for date_str, value in points]
    )


def make_response(
    response_id: int, run_id: int, code: str, text: str | None, status=200
) -> tuple:
    fetched_at = instant("2024-03-01 12:00") + timedelta(seconds=response_id)
    return response_id, run_id, code, fetched_at, status, 100, text


def monthly(
    code: str, values: Iterable[float | None], start_month: str = "2015-01"
) -> list[tuple]:
    """Build observations for the first day of consecutive months. A None value skips its month."""
    start_index = int(start_month[:4]) * 12 + int(start_month[5:]) - 1
    return [
        (
            code,
            "feed",
            date(month // 12, month % 12 + 1, 1),
            float(value),
            day("2023-12-21"),
        )
        for month, value in enumerate(values, start_index)
        if value is not None
    ]


def make_observations(
    code: str, values: Mapping[int, float], start_date: str = "2023-01-01"
) -> list[tuple]:
    """Build observations from ``values``, keyed by day offset from ``start_date``."""
    return [
        (
            code,
            "feed",
            day(start_date) + timedelta(offset),
            float(value),
            day("2023-12-21"),
        )
        for offset, value in values.items()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if given."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]
