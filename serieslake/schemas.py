"""Explicit schema definitions.

Schema inference is never used: it would conflate the codes ``7`` and ``007``, drop the point fields
when every array is empty, and fail on an empty table.
"""

from dataclasses import dataclass

POINTS = "array<struct<date: string, value: string>>"

CATALOG = "series_code string, name string, unit string"

RUNS = "run_id bigint, started_at timestamp, source string, series_codes string, lookback_days int"

RESPONSES = """
    response_id bigint, run_id bigint, series_code string, fetched_at timestamp,
    http_status int, elapsed_ms int, body string
"""

FILES = "path string, modified_at timestamp, content string"

SNAPSHOTS = f"""
    snapshot_id bigint, series_code string, run_date date, source string,
    point_count bigint, points {POINTS}, landed_at timestamp
"""

SILVER = "series_code string, source string, obs_date date, value double, run_date date"

GOLD = """
    series_code string, year_month string, avg_value double, min_value double, max_value double,
    obs_count bigint, prev_avg_value double, mom_pct double
"""

RESPONSE_COLUMNS = [field.split()[0] for field in RESPONSES.split(",")]
SILVER_COLUMNS = [field.split()[0] for field in SILVER.split(",")]
GOLD_COLUMNS = [field.split()[0] for field in GOLD.split(",")]

SNAPSHOT_KEY = ["snapshot_id", "series_code", "run_date"]
OBSERVATION_KEY = ["series_code", "obs_date"]
MONTH_KEY = ["series_code", "year_month"]


@dataclass(frozen=True)
class FieldNames:
    """JSON field names used in landed files and provider responses."""

    source: str = "fonte"
    point_count: str = "quantidade_pontos"
    points: str = "dados"
    date: str = "data"
    value: str = "valor"

    @property
    def points_type(self) -> str:
        return f"array<struct<`{self.date}`: string, `{self.value}`: string>>"

    @property
    def file_type(self) -> str:
        return (
            f"struct<`{self.source}`: string, `{self.point_count}`: bigint, "
            f"`{self.points}`: {self.points_type}>"
        )
