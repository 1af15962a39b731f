"""Edge-case tests for scalar SQL expressions."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.functions import dates, numbers, text
from creditloom.functions.literals import literal, lookup, is_in
from creditloom.sources.inputs import create_literal_df

INF, NAN = math.inf, math.nan

fast_hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        create_literal_df(spark, rows, schema)
        .selectExpr(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_cases(spark, expression, schema, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, schema, cases))) == cases
    )


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${x}",
        "line\nbreak",
        7,
        True,
        0.1,
        -INF,
        date(2019, 2, 3),
        datetime(2019, 2, 3, 4),
    ],
)
def test_literals_round_trip(spark, value):
    assert evaluate_expression(spark, literal(value), "x int", [0]) == [value]


def test_empty_lists_and_lookups_match_nothing(spark):
    assert_cases(spark, is_in("x", []), "x int", {1: False})
    assert_cases(spark, lookup("x", {}, default=5), "x int", {1: 5})


def test_division_by_zero_returns_signed_infinity_and_never_nan(spark):
    cases = {
        (6, 3): 2,
        (5, 0): INF,
        (-5, 0): -INF,
        (0, 0): None,
        (INF, INF): None,
        (None, 0): None,
        (1, NAN): None,
    }
    assert_cases(spark, numbers.divide("a", "b"), "a double, b double", cases)
    assert_cases(
        spark,
        numbers.divide("a", "b", on_zero="null"),
        "a double, b double",
        {(5, 0): None, (6, 3): 2},
    )


def test_to_sgd_converts_only_exact_currency_code_matches(spark):
    cases = {
        (100, "USD"): 135,
        (100, "usd"): 100,
        (100, "USD "): 100,
        (100, None): 100,
        (NAN, "USD"): None,
    }
    assert_cases(
        spark, numbers.to_sgd("a", "c", {"USD": 1.35}), "a double, c string", cases
    )


def test_to_number_parses_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["-", "", "12d", "1,200", "NaN", "1e3", "10-20", ".5", "5.", "٣", "7\n", None]
    )
    assert_cases(
        spark,
        numbers.to_number("t"),
        "t string",
        {"12": 12, " -3.50 ": -3.5, "+4": 4} | invalid_cases,
    )


def test_worse_of_requires_first_value_unless_skip_missing(spark):
    cases = {(1, 3): 3, (9, 1): 9, (2, None): 2, (None, 8): None}
    assert_cases(spark, numbers.worse_of("a", "b"), "a int, b int", cases)
    assert_cases(
        spark,
        numbers.worse_of("a", "b", skip_missing=True),
        "a int, b int",
        {(None, 8): 8},
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.floats(-1e18, 1e18)
        | st.integers(-(10**13), 10**13).map(lambda n: (n + 0.5) / 1e6),
        min_size=100,
    )
)
def test_round_for_comparison_rounds_half_away_from_zero(spark, values):
    expected = [
        float(Decimal(repr(value)).quantize(Decimal("1e-6"), ROUND_HALF_UP))
        for value in values
    ]
    assert evaluate_expression(
        spark, numbers.round_for_comparison("x"), "x double", [*values, INF, None]
    ) == [*expected, INF, None]


def test_calendar_months_between_ignores_day_of_month(spark):
    cases = {
        (date(2019, 2, 28), date(2019, 3, 1)): 1,
        (date(2019, 3, 1), date(2019, 3, 31)): 0,
        (date(2018, 12, 31), date(2019, 7, 15)): 7,
    }
    assert_cases(
        spark, dates.calendar_months_between("a", "b"), "a date, b date", cases
    )


def test_parse_month_accepts_only_three_formats(spark):
    valid_cases = dict.fromkeys(["mar 2019", "MARCH 2019", "2019-03"], date(2019, 3, 1))
    invalid_cases = dict.fromkeys(
        [
            "2019-13",
            "2019-3",
            "sept 2019",
            "mar 19",
            "mar  2019",
            "page 2019",
            "jan 0000",
            "",
            None,
        ]
    )
    assert_cases(spark, dates.parse_month("t"), "t string", valid_cases | invalid_cases)


def test_from_day_serial_returns_null_when_out_of_range(spark):
    cases = {
        43525.0: date(2019, 3, 1),
        43525.9: date(2019, 3, 1),
        1e12: None,
        -INF: None,
    }
    assert_cases(spark, dates.from_day_serial("x"), "x double", cases)


def test_format_plain_decimal_avoids_scientific_notation(spark):
    cases = {
        12.0: "12",
        -2.5: "-2.5",
        0.0: "0",
        1e7: "10000000",
        12345678.25: "12345678.25",
        1.5e-5: "0.000015",
    }
    assert_cases(
        spark,
        text.format_plain_decimal("x"),
        "x double",
        cases | {1e22: "1" + "0" * 22, None: None},
    )


@fast_hypothesis_settings
@given(st.lists(st.text("ab é😀", max_size=4), min_size=20, unique=True))
def test_descending_key_reverses_code_point_order(spark, words):
    sort_keys = evaluate_expression(spark, text.descending_key("t"), "t string", words)
    assert [word for _, word in sorted(zip(sort_keys, words))] == sorted(
        words, reverse=True
    )


def test_trigrams_count_characters_not_bytes(spark):
    cases = {"aaaa": ["aaa"], "é😀\nx": ["é😀\n", "😀\nx"], "ab": [], "": []}
    assert_cases(spark, text.trigrams("t"), "t string", cases)
