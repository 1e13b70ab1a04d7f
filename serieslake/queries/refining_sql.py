"""DuckDB SQL equivalents of the ``refining`` queries."""

from serieslake.queries import shared_sql as shared

_POINT = "snapshot_id, position, series_code, source, run_date"

FLATTEN_POINTS = f"SELECT {_POINT}, date_text, value_text FROM {shared.POINTS}"

TYPE_POINTS = (
    f"SELECT {_POINT}, obs_date, value FROM {shared.cast_points(shared.POINTS)}"
)

VALID_POINTS = f"SELECT {_POINT}, obs_date, value FROM {shared.VALID_POINTS}"

DEDUP_OBSERVATIONS = (
    f"SELECT {shared.SILVER_COLUMNS}, snapshot_id, position FROM {shared.LATEST_POINTS}"
)

MONTH_KEY = "SELECT *, strftime(obs_date, '%Y-%m') AS year_month FROM observations"

MONTHLY_STATS = f"SELECT * EXCLUDE (prev_avg_value, mom_pct) FROM {shared.GOLD}"

PREVIOUS_MONTH = f"SELECT * EXCLUDE (mom_pct) FROM {shared.GOLD}"

MOM_CHANGE = f"SELECT * FROM {shared.GOLD}"
