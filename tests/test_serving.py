"""Tests for dashboard metrics, text formatting and row ordering."""

import math

import pytest

from serieslake.operators import cleaning, indicators, serving
from serieslake.queries import dashboard
from serieslake.session import checkpoint
from serieslake.sources.catalog import PORTUGUESE_COLUMNS, register_views
from tests import example
from tests.rows import day, make_df, monthly, collect_sorted_tuples

MOVES = [("11", "2024-02", 25.0), ("433", "2024-05", -200.0)]


@pytest.fixture(scope="module")
def silver(spark):
    return checkpoint(
        cleaning.to_silver(make_df(spark, "snapshots", example.SNAPSHOTS))
    )


@pytest.fixture(scope="module")
def gold(silver):
    return checkpoint(indicators.to_gold(silver))


@pytest.fixture(scope="module")
def catalog(spark):
    return make_df(spark, "series_catalog", example.CATALOG)


@pytest.mark.parametrize("method", ["window", "aggregate"])
def test_largest_move_breaks_ties_by_earliest_month(gold, method):
    assert collect_sorted_tuples(serving.largest_move(gold, method)) == MOVES


def test_largest_move_rejects_unknown_method(gold):
    with pytest.raises(ValueError, match="sorting"):
        serving.largest_move(gold, "sorting")


def test_builds_one_kpi_card_per_catalog_entry(catalog, silver, gold):
    cards = serving.kpi_cards(serving.card_figures(catalog, silver, gold))
    assert collect_sorted_tuples(cards, "label", "value_text", "move_text") == [
        (
            " Prices, 100%  (2024-05-01)",
            "0.2500 ",
            "Maior variação: -200.00% em 2024-05",
        ),
        ("Exchange rate (2024-03-01)", "4.9500 LCU per FCU", None),
        ("Not fetched yet", "sem dado", None),
        (
            "Policy rate (2024-03-01)",
            "10.3125 % per day",
            "Maior variação: +25.00% em 2024-02",
        ),
    ]


def test_kpi_cards_format_edge_case_values_with_custom_templates(spark):
    values = {
        "a": [2.00005] * 2,
        "b": [1, math.inf],
        "c": [math.nan],
        "d": [1e12, 1e12 - 1],
    }
    silver = make_df(
        spark, "observations", [row for c in values for row in monthly(c, values[c])]
    )
    catalog = make_df(spark, "series_catalog", [(code, code, "u") for code in "abcde"])
    templates = serving.CardTexts(move="{mom_pct:+.2f}", no_data="no data")
    metrics = serving.card_figures(catalog, silver, indicators.to_gold(silver))
    cards = serving.kpi_cards(metrics, templates)
    assert collect_sorted_tuples(cards, "series_code", "value_text", "move_text") == [
        ("a", "2.0001 u", "+0.00"),
        ("b", "Infinity u", "+Infinity"),
        ("c", "NaN u", None),
        ("d", "999999999999.0000 u", "+0.00"),
        ("e", "no data", None),
    ]


def test_monthly_history_is_sorted_lexicographically_by_code_then_month(
    spark, sample_dir
):
    keys = [row[:2] for row in dashboard.monthly_history(spark, sample_dir).collect()]
    assert keys == sorted(keys)


def test_series_detail_is_sorted_by_month_and_uses_display_labels(gold):
    detail = serving.series_detail(gold.repartition(5), "433", serving.DETAIL_LABELS)
    assert detail.columns == list(serving.DETAIL_LABELS.values())
    assert [row["Mês"] for row in detail.collect()] == [
        "2024-01",
        "2024-02",
        "2024-03",
        "2024-05",
    ]


def test_series_codes_match_as_exact_strings(gold):
    assert serving.series_detail(gold, "011").isEmpty()


def test_series_trend_returns_only_requested_series(gold, catalog):
    assert collect_sorted_tuples(serving.series_trend(gold, catalog, "1")) == [
        ("1", "Exchange rate", "LCU per FCU", "2024-03", 4.95, None)
    ]


def test_sql_can_use_portuguese_column_names(spark, silver, gold):
    register_views(PORTUGUESE_COLUMNS, silver=silver, gold=gold)
    peak_days = spark.sql("""
        SELECT ano_mes, data_referencia, qtd_observacoes
        FROM gold JOIN silver USING (codigo_serie)
        WHERE valor = valor_maximo AND variacao_percentual_mom > 0
        """)
    assert collect_sorted_tuples(peak_days) == [("2024-02", day("2024-02-02"), 2)]
