"""Serve the dashboard from a lake's stored layers without rebuilding them."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from serieslake.functions.text import fill_template
from serieslake.operators import serving
from serieslake.operators.series import POLICY_RATE
from serieslake.sources.lake import Lake

PANELS = ("cards", "history", "trend", "detail")

# Portuguese title and axis label templates for the trend chart.
_CHART_TEXTS = {"label": "Média mensal — {name}", "value_text": "Valor médio ({unit})"}


@dataclass(frozen=True)
class Dashboard:
    """Panels for one dashboard page, with ``code`` as the selected series.

    Raises ``IncompleteTableError`` naming the layer if silver or gold is missing or partly written.
    """

    lake: Lake
    catalog: DataFrame
    code: str = POLICY_RATE

    def __post_init__(self):
        self.lake.silver.required()
        self.lake.gold.required()

    def figures(self) -> DataFrame:
        """Return the latest value and largest move for each catalog series."""
        return serving.card_figures(
            self.catalog, self.lake.silver.read(), self.lake.gold.read()
        )

    def cards(self) -> DataFrame:
        """Return the KPI card metrics with their display text."""
        return serving.kpi_cards(self.figures())

    def history(self) -> DataFrame:
        """Return monthly metrics for all series, cataloged or not, ordered by series and month."""
        return serving.monthly_history(self.lake.gold.read())

    def trend(self) -> DataFrame:
        """Return the selected series' chart data, if cataloged. Reads only its gold bucket."""
        chart_data = serving.series_trend(
            self.lake.gold.lookup(self.code), self.catalog, self.code
        )
        fields = {name: col(name) for name in ("name", "unit")}
        labels = {
            name: fill_template(template, **fields)
            for name, template in _CHART_TEXTS.items()
        }
        return chart_data.withColumns(labels).drop(*fields).orderBy("year_month")

    def detail(self) -> DataFrame:
        """Return the selected series' monthly metrics from its gold bucket, if cataloged."""
        metrics = self.lake.gold.lookup(self.code)
        return serving.monthly_history(
            metrics.join(self.catalog, "series_code", "left_semi")
        )

    def page(self) -> DataFrame:
        """Union all four panels, tagged by ``panel``. Columns missing from a panel are null."""
        cards = self.cards().select(
            "series_code",
            lit("all").alias("year_month"),
            "label",
            "value_text",
            "move_text",
        )
        panels = dict(
            card=cards, history=self.history(), trend=self.trend(), detail=self.detail()
        )
        tagged = (
            df.select(lit(name).alias("panel"), "*") for name, df in panels.items()
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
        )
