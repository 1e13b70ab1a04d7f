"""Encode the precedence of data points so they can be deduplicated with hash aggregation.

Taking the max of a struct forces a sort aggregate, while the max of an integer can use a hash
aggregate. The low bits of the three ordering columns are therefore packed into one ``rank``. The
high bits, which rarely differ, go into the grouping key. This is exact for all dates, ids and
positions; outliers only add a few groups.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    shiftleft,
    shiftright,
    unix_date,
)

# Among points with a value for the same series and day, the last in this sort order is kept.
PRECEDENCE_COLUMNS = ("run_date", "snapshot_id", "position")

# Width and offset of each column's low bits in the rank.
_RANK_BIT_FIELDS = {"run_date": (7, 56), "snapshot_id": (48, 8), "position": (8, 0)}

HIGH_BITS_COLUMNS = tuple(f"{name}_high" for name in PRECEDENCE_COLUMNS)


def pack_precedence() -> dict[str, Column]:
    """Pack ``PRECEDENCE_COLUMNS`` into ``rank`` and ``HIGH_BITS_COLUMNS``."""
    columns = {"rank": lit(0)}
    for name, (width, offset) in _RANK_BIT_FIELDS.items():
        value = (unix_date(name) if name == "run_date" else col(name)).cast("long")
        columns["rank"] += shiftleft(value.bitwiseAND(2**width - 1), offset)
        columns[f"{name}_high"] = shiftright(value, width)
    return columns


def unpack_precedence() -> dict[str, Column]:
    """Restore ``PRECEDENCE_COLUMNS`` from ``rank`` and ``HIGH_BITS_COLUMNS``."""
    epoch_days, snapshot_id, position = (
        shiftleft(f"{name}_high", width)
        + shiftright("rank", offset).bitwiseAND(2**width - 1)
        for name, (width, offset) in _RANK_BIT_FIELDS.items()
    )
    return {
        "run_date": date_from_unix_date(epoch_days.cast("int")),
        "snapshot_id": snapshot_id,
        "position": position.cast("int"),
    }
