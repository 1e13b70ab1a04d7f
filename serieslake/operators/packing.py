"""Compact serialization of point arrays for shuffles, sorts and checkpoints.

In Spark's row format a point takes about 60 bytes, mostly offsets and padding. Packing stores the
dates and values as two JSON strings, which take a third of the space and compress better.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    from_json,
    isnull,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from serieslake.operators.relational import with_columns_evaluated_once
from serieslake.schemas import POINTS

_UNPACKED_TYPE = POINTS.replace(" ", "")
_PACKED_TYPE = "struct<dates:string,values:string,gaps:array<boolean>>"


def pack_points(rows: DataFrame) -> DataFrame:
    """Serialize the ``points`` array, if present, to its packed form."""
    if ("points", _UNPACKED_TYPE) not in rows.dtypes:
        return rows
    # The JSON strings alone cannot distinguish a null element from one with two null fields.
    null_mask = when(exists("points", isnull), transform("points", isnull))
    packed = struct(
        to_json("points.date").alias("dates"),
        to_json("points.value").alias("values"),
        null_mask.alias("gaps"),
    )
    return rows.withColumn("points", packed)


def unpack_points(rows: DataFrame) -> DataFrame:
    """Reverse ``pack_points``, preserving the sort order known to the query planner."""
    if ("points", _PACKED_TYPE) not in rows.dtypes:
        return rows
    return rows.withColumn("points", _unpack_column("points"))


def unpack_points_once(rows: DataFrame) -> DataFrame:
    """Unpack ``points`` ahead of flattening, without re-evaluation in downstream filters."""
    if ("points", _PACKED_TYPE) not in rows.dtypes:
        return rows
    renamed = rows.withColumnRenamed("points", "packed_points")
    return with_columns_evaluated_once(
        renamed, points=_unpack_column("packed_points")
    ).select(*rows.columns)


def _unpack_column(name: str) -> Column:
    arrays = (
        from_json(f"{name}.{field}", "array<string>") for field in ("dates", "values")
    )
    points = arrays_zip(*arrays).cast(POINTS)
    null_mask = col(f"{name}.gaps")
    with_nulls = zip_with(
        points, null_mask, lambda point, is_null: when(~is_null, point)
    )
    return when(null_mask.isNull(), points).otherwise(with_nulls)
