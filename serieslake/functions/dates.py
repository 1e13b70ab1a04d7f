"""Date parsing and calendar helpers.

Months are represented as consecutive integers (*month numbers*), which are cheap to group, sort
and subtract, and are formatted as ``yyyy-MM`` only after aggregation.
"""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    regexp_replace,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

# Date format used in the provider's requests and responses.
DATE_FORMAT = "dd/MM/yyyy"

_SECONDS_PER_DAY = 86_400
_DATE_PART_PATTERNS = {
    "dd": r"(?<day>\d\d)",
    "MM": r"(?<month>\d\d)",
    "yyyy": r"(?!0000)(?<year>\d{4})",
}


def parse_day(text: Column, pattern: str = DATE_FORMAT) -> Column:
    """Strictly parse a date using a pattern of dd, MM and yyyy, returning null if it is invalid.

    ``try_to_date`` would be lenient or fail, depending on the session's ``timeParserPolicy``.
    """
    date_regex = re.sub(
        "dd|MM|yyyy", lambda match: _DATE_PART_PATTERNS[match[0]], re.escape(pattern)
    )
    # Text in any other format matches the second alternative and becomes "--", which casts to null.
    iso_text = regexp_replace(
        text, rf"(?s)\A(?:{date_regex}\z|.*)", "${year}-${month}-${day}"
    )
    return iso_text.try_cast("date")


def week_number(day: Column | str) -> Column:
    """Return the index of the seven-day period containing ``day``, counted from the Unix epoch."""
    return floor(unix_date(day) / 7).cast("int")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(instant) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * _SECONDS_PER_DAY)


def month_number(day: Column | str) -> Column:
    """Return the month number of the calendar month containing ``day``."""
    return F.year(day) * 12 + F.month(day) - 1


def year_of_month(month: Column) -> Column:
    """Return the calendar year of a month number."""
    return floor(month / 12).cast("int")


def format_year_month(month: Column | str = "month") -> Column:
    """Format a month number as ``yyyy-MM``, aliased to ``year_month``."""
    month = col(month) if isinstance(month, str) else month
    year_text = lpad(year_of_month(month).cast("string"), 4, "0")
    month_text = lpad((month % 12 + 1).cast("string"), 2, "0")
    return concat(year_text, lit("-"), month_text).alias("year_month")


def parse_year_month(year_month: str) -> int:
    """Parse a ``yyyy-MM`` string into a month number."""
    year, month = (int(part) for part in year_month.split("-"))
    if not 1 <= month <= 12:
        raise ValueError(f"Not a month: {year_month!r}")
    return year * 12 + month - 1


def month_start_date(month: int) -> date:
    """Return the first day of the month for a month number."""
    return date(month // 12, month % 12 + 1, 1)
