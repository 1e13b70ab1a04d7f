"""Tests for column expressions on edge-case strings. The malformed values are synthetic."""

import json
import math
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from serieslake.functions import dates, numbers, strict_json, text
from tests.rows import instant


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, inputs) -> list:
        df = spark.createDataFrame(pa.table({"input": list(inputs)}))
        return [result for (result,) in df.select(expression(col("input"))).collect()]

    return evaluate_expression


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parse_day_requires_valid_date_in_exact_format(evaluate, set_conf, policy):
    set_conf("spark.sql.legacy.timeParserPolicy", policy)
    invalid = [
        "31/02/2024",
        "29/02/2023",
        "5/3/2024",
        "05/03/24",
        "2024-03-05",
        " 05/03/2024",
        "",
    ]
    invalid += [
        "05/03/2024 10:00",
        "5 /03/2024",
        "01/01/0000",
        "01/01/+2024",
        "01/01/12024",
        None,
    ]
    assert evaluate(dates.parse_day, invalid) == [None] * len(invalid)
    valid = {
        "29/02/2024": date(2024, 2, 29),
        "01/01/0001": date.min,
        "31/12/9999": date.max,
    }
    assert evaluate(dates.parse_day, valid) == list(valid.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_decimals_nan_and_infinity(evaluate, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    valid = {
        " 1.5 ": 1.5,
        "+4.97": 4.97,
        "4.970E0": 4.97,
        ".5": 0.5,
        "-Infinity": -math.inf,
    }
    assert evaluate(numbers.parse_number, valid) == list(valid.values())
    assert math.isnan(evaluate(numbers.parse_number, [" NaN "])[0])
    invalid = [
        "",
        " ",
        "-",
        "n/d",
        "4,97",
        "1_000",
        "30d",
        "1.5F",
        "0x1p3",
        "1.5 (draft)",
        None,
    ]
    invalid += ["inf", "+INF", "infinity", "nan", "NAN", "1e", "1-2"]
    assert evaluate(numbers.parse_number, invalid) == [None] * len(invalid)


def test_is_finite(evaluate):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf]
    assert evaluate(numbers.is_finite, values) == [True, True, False, False, False]


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        "2024-03-01 00:00",
        "2024-02-29 23:59:59.999999",
        "1969-12-31 23:59:59.5",
    ]
    days = [date(2024, 3, 1), date(2024, 2, 29), date(1969, 12, 31)]
    assert evaluate(dates.utc_date, map(instant, timestamps)) == days
    assert evaluate(lambda day: dates.utc_date(dates.utc_midnight(day)), days) == days


def test_month_numbers_and_labels_round_trip(evaluate):
    days = [date(987, 1, 31), date(2023, 12, 1), date(2024, 1, 1)]
    labels = evaluate(
        lambda day: dates.format_year_month(dates.month_number(day)), days
    )
    assert labels == ["0987-01", "2023-12", "2024-01"]
    assert evaluate(dates.month_number, days) == [
        dates.parse_year_month(label) for label in labels
    ]
    with pytest.raises(ValueError):
        dates.parse_year_month("2024-13")


def test_split_codes_trims_and_deduplicates_preserving_order(evaluate):
    cases = {
        "11": ["11"],
        " 7 ,\t007,,7\n, a b ": ["7", "007", "a b"],
        " , ,": [],
        "": [],
    }
    assert evaluate(text.split_codes, cases) == list(cases.values())


def test_fill_template_does_not_expand_substituted_values(evaluate):
    filled = evaluate(
        lambda c: text.fill_template("5% {a}/{b}", a=c, b=lit(1)), ["{b}%s", None]
    )
    assert filled == ["5% {b}%s/1", None]
    signed = evaluate(lambda c: text.fill_template("{x:+.2f}", x=c), [1.005, 0.0, None])
    assert signed == ["+1.01", "+0.00", None]
    with pytest.raises(ValueError, match="{y} in .* is not one of x"):
        text.fill_template("{y}", x=lit(1))


ARRAYS = [
    "[]",
    " [\n] ",
    '[null, 1, "]"]',
    '[{"a": [1]}, {"a": 1, "a": 2}]',
    '[7, {"x": 1, "x": 2}]',
]
NOT_ARRAYS = [
    None,
    "",
    "[",
    "[1,]",
    "[1] x",
    "[1]]",
    "[1],[2]",
    '[1],"x":[2]',
    '[],"end":true}',
]
NOT_ARRAYS += [
    "['a']",
    "[NaN]",
    "[01]",
    '["\t"]',
    "null",
    '{"a": []}',
    '"[]"',
    "<html>",
]


def test_accepts_only_complete_well_formed_json_arrays(evaluate):
    expected = [True] * len(ARRAYS) + [False] * len(NOT_ARRAYS)
    assert evaluate(strict_json.is_json_array, ARRAYS + NOT_ARRAYS) == expected
    parsed = evaluate(
        lambda body: strict_json.parse_array(body, "array<struct<a: string>>"),
        ARRAYS + NOT_ARRAYS,
    )
    assert [result is not None for result in parsed] == expected


def test_parse_array_tolerates_elements_with_mismatched_schema(evaluate):
    body = (
        r'[{"a": "é\/"}, 7, "{\"a\": 1}", {"A": 1}, {"a": 4.5}, {"a": {"b": [true]}}]'
    )
    (parsed,) = evaluate(
        lambda c: strict_json.parse_array(c, "array<struct<a: string>>").a, [body]
    )
    assert parsed == ["é/", None, None, None, "4.5", '{"b":[true]}']


NUMBERS = [
    "0.0001",
    "12345678.5",
    "1.0",
    "4.250",
    "12345678901234567890.123",
    "1e400",
    "-0",
    "7",
]


@pytest.mark.parametrize("neighbour", ["{}", "7", '{"x": 1, "x": 2.0}', '"\\"1.0:\\""'])
def test_parse_array_preserves_numeric_literals_regardless_of_other_elements(
    evaluate, neighbour
):
    bodies = [f'[{neighbour}, {{"a" : {number}}}]' for number in NUMBERS]
    parsed = evaluate(
        lambda c: strict_json.parse_array(c, "array<struct<a: string>>").a, bodies
    )
    assert parsed == [[None, number] for number in NUMBERS]


def json_containers(values):
    members = st.lists(
        st.tuples(st.sampled_from(['"a"', '"\\u0061"', '"b"']), values), max_size=3
    )
    objects = members.map(lambda pairs: "{" + ",".join(map(":".join, pairs)) + "}")
    return objects | st.lists(values, max_size=3).map(
        lambda items: f"[{','.join(items)}]"
    )


JSON_STRINGS = st.text('a:"\\{[1.,é', max_size=5).map(json.dumps)
JSON_VALUES = st.recursive(
    JSON_STRINGS | st.sampled_from([*NUMBERS, "null", "true"]), json_containers
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(JSON_VALUES, max_size=3), min_size=20, max_size=20))
def test_parse_array_matches_python_json_on_well_formed_arrays(evaluate, arrays):
    def parse_json(json_str: str):
        return json.loads(json_str, parse_int=str.encode, parse_float=str.encode)

    bodies = [f" [{' , '.join(elements)}]" for elements in arrays]
    parsed = evaluate(
        lambda c: strict_json.parse_array(c, "array<struct<a: string>>").a, bodies
    )
    for body, parsed_values in zip(bodies, parsed):
        for element, actual in zip(parse_json(body), parsed_values, strict=True):
            expected = element.get("a") if isinstance(element, dict) else None
            assert expected == (
                actual if isinstance(expected, str | None) else parse_json(actual)
            )
