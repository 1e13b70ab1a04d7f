"""Correlate and group series by the changes in their monthly closes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    covar_pop,
    explode,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from serieslake.functions.dates import month_start_date, parse_year_month
from serieslake.functions.numbers import (
    dot_product,
    is_finite,
    total,
    has_multiple_values,
)
from serieslake.operators import neighbours
from serieslake.operators.components import connected_components
from serieslake.operators.indicators import monthly_closes
from serieslake.operators.relational import (
    with_columns_evaluated_once,
    with_group_aggregates,
)
from serieslake.operators.series import (
    EXCHANGE_RATE,
    INFLATION,
    POLICY_RATE,
    collect_histories,
)
from serieslake.session import checkpoint

HEADLINE_SERIES = (POLICY_RATE, EXCHANGE_RATE, INFLATION)
MIN_CORRELATION = 0.98


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months from ``first`` to ``last`` (``yyyy-MM``)."""

    first: str
    last: str

    @property
    def numbers(self) -> range:
        return range(parse_year_month(self.first), parse_year_month(self.last) + 1)


def headline_correlation(
    silver: DataFrame,
    headline_codes: Sequence[str] = HEADLINE_SERIES,
    max_lag_months: int = 3,
    min_pairs: int = 12,
) -> DataFrame:
    """Correlate each series' changes with each headline series' changes, lagged 0 or more months.

    The headline side is broadcast because it has only one row per headline, month and lag.
    """

    def get_monthly_changes(df: DataFrame) -> DataFrame:
        return monthly_closes(df).filter(col("change").isNotNull())

    lagged_headlines = (
        get_monthly_changes(silver.filter(col("series_code").isin(*headline_codes)))
        .withColumn("lag_months", explode(sequence(lit(0), lit(max_lag_months))))
        .select(
            col("series_code").alias("headline_code"),
            "lag_months",
            (col("month") + col("lag_months")).alias("month"),
            col("change").alias("lead"),
        )
    )
    # Computed manually because ``corr`` fails in ANSI mode when either column is constant.
    pearson = try_divide(
        covar_pop("change", "lead"), stddev_pop("change") * stddev_pop("lead")
    )
    return (
        get_monthly_changes(silver)
        .join(broadcast(lagged_headlines), "month")
        .filter(col("series_code") != col("headline_code"))
        .groupBy("series_code", "headline_code", "lag_months")
        .agg(
            F.count("*").alias("pair_count"),
            when(
                has_multiple_values("change") & has_multiple_values("lead"), pearson
            ).alias("correlation"),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def build_change_profiles(silver: DataFrame, months: MonthRange) -> DataFrame:
    """Build each series' ``profile``, the array of its standardised changes over ``months``.

    Profiles have mean 0 and population standard deviation 1. A series is dropped if it is missing
    a change for any month or if all its changes are equal.
    """
    count = len(months.numbers)
    start = month_start_date(months.numbers.start - 1)
    stop = month_start_date(months.numbers.stop)
    closes = monthly_closes(
        silver.filter((col("obs_date") >= start) & (col("obs_date") < stop))
    )
    changes = col("history.change")
    centred = col("centred")
    df = collect_histories(
        closes.filter(col("change").isNotNull()), "month", "change"
    ).filter((array_size(changes) == count) & (array_min(changes) < array_max(changes)))
    df = with_columns_evaluated_once(df, mean=total(changes) / count)
    df = with_columns_evaluated_once(
        df, centred=transform(changes, lambda x: x - col("mean"))
    )
    df = with_columns_evaluated_once(
        df, deviation=sqrt(dot_product(centred, centred) / count)
    )
    return df.filter(is_finite("deviation") & (col("deviation") > 0)).select(
        "series_code",
        transform(centred, lambda x: x / col("deviation")).alias("profile"),
    )


def find_similar_series(
    profiles: DataFrame, min_correlation: float = MIN_CORRELATION
) -> DataFrame:
    """Return series pairs whose profiles meet ``min_correlation``, with their exact correlation."""
    return neighbours.SimilaritySearch(min_correlation).pairs(profiles)


def comovement_groups(
    profiles: DataFrame, min_correlation: float = MIN_CORRELATION
) -> DataFrame:
    """Group series into the connected components of the similarity graph.

    Each series gets its component's smallest series code (``group_code``) and ``group_size``.
    """
    profiles = checkpoint(profiles)
    roots = connected_components(
        neighbours.SimilaritySearch(min_correlation).links(profiles)
    )
    labelled = profiles.join(roots, col("series_code") == col("node"), "left").select(
        "series_code", coalesce("root", "series_code").alias("group_code")
    )
    return with_group_aggregates(
        labelled, ["group_code"], "series_code", group_size=(F.sum, lit(1))
    ).select("series_code", "group_code", "group_size")
