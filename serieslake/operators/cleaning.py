"""Parse and deduplicate overlapping raw snapshots into one typed observation per series and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    max_by,
    posexplode,
    transform,
    when,
)

from serieslake.functions.dates import DATE_FORMAT, parse_day
from serieslake.functions.numbers import is_finite, parse_number
from serieslake.functions.precedence import (
    HIGH_BITS_COLUMNS,
    PRECEDENCE_COLUMNS,
    pack_precedence,
    unpack_precedence,
)
from serieslake.operators.relational import (
    keep_max_per_key,
    with_columns_evaluated_once,
)
from serieslake.schemas import OBSERVATION_KEY, SILVER_COLUMNS, SNAPSHOT_KEY

_POINT_COLUMNS = [*OBSERVATION_KEY, "value", *PRECEDENCE_COLUMNS]


def deduplicate_snapshots(bronze: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per snapshot."""
    return bronze.dropDuplicates(SNAPSHOT_KEY)


def flatten_points(bronze: DataFrame) -> DataFrame:
    """Explode ``points`` into rows with a 0-based ``position``, ``date_text`` and ``value_text``.

    Null and empty arrays produce no rows; a null element produces a row flagged ``is_null_point``.
    """
    metadata_columns = [
        name for name in bronze.columns if name not in ("points", "point_count")
    ]
    point = col("point")
    return bronze.select(
        *metadata_columns, posexplode("points").alias("position", "point")
    ).select(
        *metadata_columns,
        "position",
        point["date"].alias("date_text"),
        point["value"].alias("value_text"),
        point.isNull().alias("is_null_point"),
    )


def type_points(flat: DataFrame, date_pattern: str = DATE_FORMAT) -> DataFrame:
    """Add ``obs_date`` and ``value``, parsed independently. Unparseable text becomes null."""
    return with_columns_evaluated_once(
        flat,
        obs_date=parse_day(col("date_text"), date_pattern),
        value=parse_number(col("value_text")),
    )


def valid_points(typed: DataFrame) -> DataFrame:
    """Keep the points with a non-null date and value. NaN and infinities count as valid."""
    return typed.filter(col("obs_date").isNotNull() & col("value").isNotNull())


def extract_valid_dates(points: Column | str = "points") -> Column:
    """Return the dates of the valid points in array order, or null for a null array."""
    return array_compact(transform(points, _date_if_valid))


def is_valid_point(point: Column) -> Column:
    """Return whether an array element has both a parseable date and a parseable value."""
    return _date_if_valid(point).isNotNull()


def _date_if_valid(point: Column) -> Column:
    return when(parse_number(point["value"]).isNotNull(), parse_day(point["date"]))


def dedup_observations(
    valid: DataFrame,
    keys: Sequence[str] = OBSERVATION_KEY,
    order_by: Sequence[str] = PRECEDENCE_COLUMNS,
) -> DataFrame:
    """Keep the highest-precedence point per key.

    Invalid points must be filtered out first, or they could supersede a valid one.
    """
    return keep_max_per_key(valid, keys, order_by)


def deduplicate_points(
    bronze: DataFrame, per: Sequence[str] = (), with_first: bool = False
) -> DataFrame:
    """Deduplicate valid points, keeping the last occurrence per series, date text and value text.

    Fetch windows overlap, so nearly all points are duplicates. They are aggregated map-side,
    before the shuffle and before any text is parsed. ``per`` adds snapshot columns to the
    deduplication key, and ``with_first`` also keeps the first occurrence.
    """
    dedup_keys = ["series_code", "date_text", "value_text", *per, *HIGH_BITS_COLUMNS]
    rank_aggregations = (
        [F.min("rank"), F.max("rank")] if with_first else [F.max("rank")]
    )
    deduped = (
        flatten_points(bronze)
        .withColumns(pack_precedence())
        .groupBy(*dedup_keys)
        .agg(array(*rank_aggregations).alias("ends"))
        .select(*dedup_keys, explode("ends").alias("rank"))
        .withColumns(unpack_precedence())
    )
    return valid_points(type_points(deduped)).select(*_POINT_COLUMNS, *per)


def get_daily_candidates(
    bronze: DataFrame, per: Sequence[str] = (), finite: bool = False
) -> DataFrame:
    """Return the latest valid point per series, day and run date, plus occasional superseded ones.

    Unlike ``deduplicate_points``, this also collapses points with conflicting values, so an
    observation keeps about one row per run date however many distinct values it had. ``per`` adds
    snapshot columns to the deduplication key, and ``finite`` ignores NaN and infinities.
    """
    dedup_keys = ["series_code", "date_text", "run_date", *per, *HIGH_BITS_COLUMNS]
    has_valid_value = is_finite() if finite else col("value").isNotNull()
    latest_points = (
        flatten_points(bronze)
        .withColumns({"value": parse_number(col("value_text")), **pack_precedence()})
        .withColumn("rank", when(has_valid_value, col("rank")))
        .groupBy(*dedup_keys)
        .agg(F.max("rank").alias("rank"), max_by("value", "rank").alias("value"))
        .withColumns(unpack_precedence())
    )
    typed = with_columns_evaluated_once(
        latest_points, obs_date=parse_day(col("date_text"))
    )
    return valid_points(typed).select(*_POINT_COLUMNS, *per)


def winning_points(bronze: DataFrame) -> DataFrame:
    """Return the silver rows, each with the ``snapshot_id`` it came from."""
    latest_points = dedup_observations(deduplicate_points(bronze, per=["source"]))
    return latest_points.select(*SILVER_COLUMNS, "snapshot_id")


def to_silver(bronze: DataFrame) -> DataFrame:
    """Return the latest valid point per series and day, by run, snapshot and array position."""
    return winning_points(bronze).drop("snapshot_id")
