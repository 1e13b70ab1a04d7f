"""Dashboard queries: histories, latest values, largest moves and KPI cards.

The catalog grows with the number of series, so no join here forces a broadcast; Spark chooses one
when the measured size allows it.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    when,
)

from serieslake.functions.numbers import is_finite
from serieslake.functions.text import fill_template
from serieslake.operators.relational import scalar_aggregate
from serieslake.operators.requests import DEFAULT_LOOKBACK_DAYS
from serieslake.operators.series import filter_by_series

# Portuguese column headings of the dashboard's detail table.
DETAIL_LABELS = {
    "year_month": "Mês",
    "avg_value": "Valor médio",
    "min_value": "Mínimo",
    "max_value": "Máximo",
    "obs_count": "Nº observações",
    "mom_pct": "Variação MoM (%)",
}


@dataclass(frozen=True)
class CardTexts:
    """Templates for the text on a card. The defaults are the dashboard's Portuguese wording."""

    label: str = "{name} ({obs_date})"
    value: str = "{value:.4f} {unit}"
    move: str = "Maior variação: {mom_pct:+.2f}% em {move_month}"
    no_data: str = "sem dado"


def monthly_history(gold: DataFrame, with_count: bool = True) -> DataFrame:
    """Return monthly metrics for all series, ordered by series and month."""
    drop_columns = ["prev_avg_value"] if with_count else ["prev_avg_value", "obs_count"]
    return gold.drop(*drop_columns).orderBy("series_code", "year_month")


def series_history(gold: DataFrame, code: str) -> DataFrame:
    """Return one series' gold rows, ordered by month."""
    return filter_by_series(gold, code).orderBy("year_month")


def series_detail(
    gold: DataFrame, code: str, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one series' metrics in month order, renaming columns to ``labels`` if given."""
    return (
        series_history(gold, code)
        .select(*DETAIL_LABELS)
        .withColumnsRenamed(dict(labels or {}))
    )


def series_trend(
    gold: DataFrame, catalog: DataFrame, code: str | None = None
) -> DataFrame:
    """Return chart data (name, unit, monthly mean and change) for one or all catalog series."""
    catalog_series = catalog if code is None else filter_by_series(catalog, code)
    return gold.join(catalog_series, "series_code").select(
        "series_code", "name", "unit", "year_month", "avg_value", "mom_pct"
    )


def latest_date(silver: DataFrame) -> DataFrame:
    """Return the latest observation date for each series."""
    return silver.groupBy("series_code").agg(F.max("obs_date").alias("latest_date"))


def latest_value(silver: DataFrame) -> DataFrame:
    """Return the latest observation for each series, using a single scan and no join."""
    return silver.groupBy("series_code").agg(
        F.max("obs_date").alias("obs_date"), max_by("value", "obs_date").alias("value")
    )


def defined_changes(gold: DataFrame) -> DataFrame:
    """Drop rows whose month-over-month change is null or NaN."""
    return gold.dropna(subset=["mom_pct"])


def rank_moves(gold: DataFrame) -> DataFrame:
    """Rank each series' months by descending absolute change, breaking ties by earliest month."""
    rank_window = Window.partitionBy("series_code").orderBy(
        F.abs("mom_pct").desc(), "year_month"
    )
    return defined_changes(gold).select(
        "series_code",
        "year_month",
        "mom_pct",
        row_number().over(rank_window).alias("move_rank"),
    )


def largest_move(
    gold: DataFrame, method: Literal["window", "aggregate"] = "window"
) -> DataFrame:
    """Return the month and signed value of each series' largest absolute change.

    Both methods return the same rows and keep one row per series and task before the shuffle.
    Only ``aggregate`` supports streaming DataFrames.
    """
    if method == "window":
        return rank_moves(gold).filter(col("move_rank") == 1).drop("move_rank")
    if method == "aggregate":
        sort_key = struct(-F.abs("mom_pct"), "year_month")
        move = min_by(struct("year_month", "mom_pct"), sort_key).alias("move")
        moves = defined_changes(gold).groupBy("series_code").agg(move)
        return moves.select("series_code", "move.*")
    raise ValueError(f"Unknown method {method!r}; use 'window' or 'aggregate'")


def card_figures(catalog: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the latest value and largest move for each catalog series; either may be null."""
    moves = largest_move(gold).withColumnRenamed("year_month", "move_month")
    return (
        catalog.select("series_code", "name", "unit")
        .join(latest_value(silver), "series_code", "left")
        .join(moves, "series_code", "left")
    )


def kpi_cards(metrics: DataFrame, templates: CardTexts = CardTexts()) -> DataFrame:
    """Add display text to the output of ``card_figures`` and drop name and unit."""
    fields = {name: col(name) for name in metrics.columns}
    return metrics.withColumns(
        {
            "label": coalesce(fill_template(templates.label, **fields), "name"),
            "value_text": coalesce(
                fill_template(templates.value, **fields), lit(templates.no_data)
            ),
            "move_text": fill_template(templates.move, **fields),
        }
    ).drop("name", "unit")


def top_movers(gold: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top series by finite absolute change; uncataloged ones have a null name.

    The filter directly follows the ranking, so each task emits at most ``top_n`` rows per month.
    """
    rank_window = Window.partitionBy("year_month").orderBy(
        F.abs("mom_pct").desc(), "series_code"
    )
    return (
        gold.filter(is_finite("mom_pct"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(catalog, "series_code", "left")
        .select("year_month", "place", "series_code", "name", "mom_pct")
    )


def change_quantiles(gold: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of finite changes across series, per month.

    The percentiles use mergeable sketches, with a relative rank error of at most ``1/accuracy``.
    """
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = percentile_approx("mom_pct", list(probabilities.values()), accuracy)
    return (
        gold.filter(is_finite("mom_pct"))
        .groupBy("year_month")
        .agg(
            count("*").alias("series_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def series_freshness(
    silver: DataFrame, catalog: DataFrame, stale_after_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Report each series' lag behind the latest date in silver and whether it is in the catalog."""
    latest_dates = latest_date(silver)
    catalog_series = catalog.select("series_code", lit(True).alias("listed"))
    max_obs_date = scalar_aggregate(silver, F.max("obs_date"))
    status = (
        when(col("latest_date").isNull(), "no_data")
        .when(col("days_behind") > stale_after_days, "stale")
        .otherwise("fresh")
    )
    return (
        latest_dates.join(catalog_series, "series_code", "full")
        .select("series_code", col("listed").isNotNull().alias("listed"), "latest_date")
        .withColumn("days_behind", datediff(max_obs_date, "latest_date"))
        .withColumn("status", status)
    )
