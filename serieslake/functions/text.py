"""String helpers for splitting code lists, filling templates and detecting blanks."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    format_string,
    lit,
    regexp_extract_all,
    trim,
    when,
)

# Matches one entry of a comma-separated list, excluding surrounding whitespace.
_LIST_ENTRY_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def split_codes(codes: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty entries in first-seen order."""
    return array_distinct(regexp_extract_all(codes, lit(_LIST_ENTRY_PATTERN), 0))


def fill_template(template: str, **fields: Column) -> Column:
    """Fill ``{name}`` and ``{name:+.2f}`` placeholders from columns; return null if any is null.

    The text after the colon is a printf format specifier. Substituted values are never re-parsed,
    so braces and percent signs in the data are safe.
    """
    parts = []
    for literal, name, format_spec, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(
                f"{{{name}}} in {template!r} is not one of {', '.join(fields)}"
            )
        field = fields[name]
        formatted = (
            format_string(f"%{format_spec}", field)
            if format_spec
            else field.cast("string")
        )
        parts.append(when(field.isNotNull(), formatted))
    return concat(*parts)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")
