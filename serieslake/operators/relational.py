"""General-purpose relational operators that tolerate key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

Reducer = Callable[[Column | str], Column]

_SALTS = 1024


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once per row.

    With ``withColumns``, the optimizer would inline each expression into every downstream filter
    on it. Wrapping the expressions in a generator prevents this.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``; nulls sort first.

    Map-side aggregation means each task shuffles at most one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    max_row = max_by(struct(*value_columns), struct(*order_by)).alias("greatest")
    return (
        df.groupBy(*keys).agg(max_row).select(*keys, "greatest.*").select(*df.columns)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggs: tuple[Reducer, Column]
) -> DataFrame:
    """Add group aggregates to each row, using salting to spread large groups across tasks.

    Each aggregation pairs a reducer that can merge its own results (``F.sum``, ``F.min``,
    ``F.max``) with its input column. Groups are salted by a hash of ``salt_by``; only the partial
    aggregates are combined, then joined back on the keys and salt. Keys must not be null.
    """
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), lit(_SALTS)))
    partial_aggregates = salted.groupBy(*keys, "salt").agg(
        *(reducer(column).alias(name) for name, (reducer, column) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    group_aggregates = partial_aggregates.withColumns(
        {name: reducer(name).over(window) for name, (reducer, _) in aggs.items()}
    )
    return salted.join(group_aggregates, [*keys, "salt"]).drop("salt")


def merge_spans(spans: DataFrame, keys: Sequence[str], reach: int = 0) -> DataFrame:
    """Merge integer intervals ``span_start..span_end`` per key if at most ``reach`` apart."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_span = col("span_start") - F.max("span_end").over(preceding_window) > reach
    return (
        spans.groupBy(*keys, "span_start")
        .agg(F.max("span_end").alias("span_end"))
        .withColumn("apart", is_new_span)
        .withColumn("island", count_if("apart").over(window))
        .groupBy(*keys, "island")
        .agg(
            F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
        )
        .drop("island")
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.select(aggregate).scalar()
