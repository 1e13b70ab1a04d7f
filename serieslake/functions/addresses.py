"""Build and parse logical snapshot paths, which encode the series code and run date."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from serieslake.functions.dates import parse_day
from serieslake.functions.text import fill_template

# Snapshot path relative to the landing folder, and the regex that parses it.
_PATH_TEMPLATE = "bronze/serie={code}/data_execucao={run_date}/dados.json"
_PATH_PATTERN = r"\Abronze/serie=([^/]+)/data_execucao=([^/]+)/dados\.json\z"


def build_snapshot_path(series_code: Column, run_date: Column) -> Column:
    """Build the snapshot path for a series and run date."""
    return fill_template(_PATH_TEMPLATE, code=series_code, run_date=run_date)


def extract_series_code(path: Column) -> Column:
    """Extract the series code from a snapshot path."""
    return regexp_extract(path, _PATH_PATTERN, 1)


def extract_run_date(path: Column) -> Column:
    """Extract the run date from ``path``, or return null if it is not a valid snapshot path."""
    return parse_day(regexp_extract(path, _PATH_PATTERN, 2), "yyyy-MM-dd")
