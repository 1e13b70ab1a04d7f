"""Upsert a new load into silver and restate the affected months of gold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, bool_or, coalesce, col, lag, lead, struct, when

from serieslake.functions.dates import format_year_month
from serieslake.operators import indicators
from serieslake.operators.series import aggregate_months
from serieslake.schemas import GOLD_COLUMNS, OBSERVATION_KEY


def is_value_changed() -> Column:
    """Return whether a ``merge_observations`` row inserts or updates a silver value."""
    return col("action").isin("inserted", "updated")


def merge_observations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert deduplicated ``incoming`` rows into ``existing``, adding ``action`` and ``old_value``.

    An incoming row is ``inserted`` if its series and date are new. It replaces an existing row
    unless that row is from a later snapshot, and is then ``confirmed`` if the values are equal or
    ``updated`` if not. All other existing rows are ``kept``. ``differs`` flags the rows that must
    be written because at least one column changed.
    """
    version = struct(
        struct("run_date", "snapshot_id").alias("origin"), "source", "value"
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull() | (old["origin"] > new["origin"]), "kept")
        .when(new["value"] == old["value"], "confirmed")
        .otherwise("updated")
    )
    change_columns = ["action", "old_value", "differs"]
    return (
        existing.select(*OBSERVATION_KEY, version.alias("old"))
        .join(
            incoming.select(*OBSERVATION_KEY, version.alias("new")),
            OBSERVATION_KEY,
            "full",
        )
        .withColumns({"action": action, "old_value": old["value"]})
        .withColumn("row", when(col("action") == "kept", old).otherwise(new))
        .withColumn("differs", ~col("row").eqNullSafe(old))
        .select(
            *OBSERVATION_KEY, "row.origin.*", "row.source", "row.value", *change_columns
        )
    )


def unsupported(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``existing`` rows with no ``incoming`` match from the same or a later snapshot."""
    origin = struct("run_date", "snapshot_id")
    incoming_origins = incoming.select(*OBSERVATION_KEY, origin.alias("offered"))
    joined = existing.join(incoming_origins, OBSERVATION_KEY, "left")
    return joined.filter(col("offered").isNull() | (origin > col("offered"))).drop(
        "offered"
    )


def recompute_changed_months(merged: DataFrame) -> DataFrame:
    """Return new statistics and ``old_avg_value`` for months with inserted or updated values.

    ``merged`` is the output of ``merge_observations`` and must contain all rows of those months.
    """
    aggregations = {**indicators.gold_aggregations(), "old_avg_value": avg("old_value")}
    return (
        aggregate_months(merged, touched=bool_or(is_value_changed()), **aggregations)
        .filter("touched")
        .select("series_code", format_year_month(), *aggregations)
    )


def restate_months(gold: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the months in ``updates`` into ``gold``, adding ``old_avg_value`` and ``reason``.

    An upserted month is marked ``new`` or ``changed``. The next month is marked ``follows``: its
    own aggregates are unchanged, but the baseline of its percent change was restated. Other rows
    keep their values and have a null reason.
    """
    reason = when(col("old_avg_value").isNull(), "new").otherwise("changed")
    existing = gold.withColumn("old_avg_value", col("avg_value")).select(
        *updates.columns
    )
    month_window = Window.partitionBy("series_code").orderBy("year_month", "reason")
    is_replaced = lead("year_month").over(month_window).eqNullSafe(col("year_month"))
    follows_reason = when(lag("reason").over(month_window).isNotNull(), "follows")
    return (
        updates.withColumn("reason", reason)
        .unionByName(existing, allowMissingColumns=True)
        .withColumn("replaced", is_replaced)
        .filter(~col("replaced"))
        .withColumn("reason", coalesce("reason", follows_reason))
        .transform(indicators.with_previous)
        .transform(indicators.with_pct_change)
        .select(*GOLD_COLUMNS, "old_avg_value", "reason")
    )
