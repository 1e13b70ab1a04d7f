"""Dashboard queries over the observations and the series catalog."""

from pyspark.sql import DataFrame, SparkSession

from serieslake.operators import cleaning, indicators, serving
from serieslake.operators.series import POLICY_RATE, filter_by_series
from serieslake.sources.catalog import register_views
from serieslake.sources.inputs import CATALOG, OBSERVATIONS, SNAPSHOTS

# Ad hoc query across silver and gold: compare each latest value with its month's aggregates.
LATEST_AGAINST_MONTH = """
    WITH latest AS (
        SELECT series_code, max(obs_date) AS obs_date, max_by(value, obs_date) AS value
        FROM silver
        GROUP BY series_code
    )
    SELECT series_code, obs_date, value, year_month, min_value, avg_value, max_value
    FROM (
        SELECT *, substr(CAST(obs_date AS STRING), 1, 7) AS year_month FROM latest
    )
    JOIN gold USING (series_code, year_month)
"""


def _register_silver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the observations as the ``silver`` view and return them."""
    silver = OBSERVATIONS.read(spark, data_dir)
    register_views(silver=silver)
    return silver


def _register_gold_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``silver`` and ``gold`` views and return the monthly aggregates."""
    gold = indicators.to_gold(_register_silver_view(spark, data_dir))
    register_views(gold=gold)
    return gold


def sql_serving(
    spark: SparkSession, data_dir: str, sql: str = LATEST_AGAINST_MONTH
) -> DataFrame:
    """Run a SQL query against the ``silver`` and ``gold`` views."""
    _register_gold_view(spark, data_dir)
    return spark.sql(sql)


def monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly aggregates of all series, ordered by series and month."""
    return serving.monthly_history(_register_gold_view(spark, data_dir))


def series_filter(
    spark: SparkSession, data_dir: str, code: str = POLICY_RATE
) -> DataFrame:
    """Return the observations of the given series."""
    return filter_by_series(_register_silver_view(spark, data_dir), code)


def series_history(
    spark: SparkSession, data_dir: str, code: str = POLICY_RATE
) -> DataFrame:
    """Return the gold rows of the given series, ordered by month."""
    return serving.series_history(_register_gold_view(spark, data_dir), code)


def series_detail(
    spark: SparkSession,
    data_dir: str,
    code: str = POLICY_RATE,
    labels: dict[str, str] | None = None,
) -> DataFrame:
    """Return the detail table for a series, using ``labels`` as column names if provided."""
    return serving.series_detail(_register_gold_view(spark, data_dir), code, labels)


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean and change of every catalog series, with its name and unit."""
    return serving.series_trend(
        _register_gold_view(spark, data_dir), CATALOG.read(spark, data_dir)
    )


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation date for each series."""
    return serving.latest_date(_register_silver_view(spark, data_dir))


def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each series."""
    return serving.latest_value(_register_silver_view(spark, data_dir))


def defined_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose month-over-month change is defined."""
    return serving.defined_changes(_register_gold_view(spark, data_dir))


def rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months of each series by absolute month-over-month change.

    The rank shows whether a change is exceptional or typical for the series.
    """
    return serving.rank_moves(_register_gold_view(spark, data_dir))


def largest_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' largest monthly change by ranking."""
    return serving.largest_move(_register_gold_view(spark, data_dir))


def largest_move_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' largest monthly change with an argmax aggregation."""
    return serving.largest_move(
        _register_gold_view(spark, data_dir), method="aggregate"
    )


def largest_move_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' largest monthly change from raw snapshots, in one plan with no writes."""
    silver = cleaning.to_silver(SNAPSHOTS.read(spark, data_dir))
    return serving.largest_move(indicators.to_gold(silver))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI card per catalog series: latest value and largest change, raw and formatted."""
    silver = _register_silver_view(spark, data_dir)
    gold = _register_gold_view(spark, data_dir)
    return serving.kpi_cards(
        serving.card_figures(CATALOG.read(spark, data_dir), silver, gold)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series with the largest absolute change in each month.

    Series without a catalog entry are included so that large changes are not missed.
    """
    return serving.top_movers(
        _register_gold_view(spark, data_dir), CATALOG.read(spark, data_dir)
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each month's changes across all series.

    A change outside its month's percentiles is specific to that series, not a broad movement.
    """
    return serving.change_quantiles(_register_gold_view(spark, data_dir))


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each series and flag those missing data or a catalog entry.

    KPI cards show the latest value regardless of age; this identifies the stale ones.
    """
    return serving.series_freshness(
        _register_silver_view(spark, data_dir), CATALOG.read(spark, data_dir)
    )
