"""Tests for column expressions on synthetic edge-case values."""

import itertools
import math
import re
from datetime import UTC, datetime

import pytest

from sectorflow.functions import codes, dates, numbers, text
from tests.support import as_tuples, assert_rows_equal, table


def evaluate_expression(spark, expression, values, data_type="string"):
    df = table(spark, f"cell {data_type}", [(value,) for value in values])
    return dict(as_tuples(df.select("cell", expression("cell").alias("result"))))


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (
            codes.pad_code,
            {"10121": "010121", "12345678": "12345678", " 1": "0000 1", None: None},
        ),
        (
            codes.undot_code,
            {"0101.30": "010130", "101.30": "010130", "ex 1.1.1.1": "ex 1111"},
        ),
        (
            codes.tariff_line_to_hs6,
            {
                "1012100": "010121",
                "87032310": "870323",
                "010121": "000101",
                "8703231000": "870323",
            },
        ),
        (
            codes.correlated_code,
            {"10121": "010121", "NULL": None, "999999": None, "": None},
        ),
        (text.is_missing, {"": True, None: True, " ": False}),
        (text.trim_space, {"\t a b\v\r\n": "a b", " a": " a"}),
        (text.plain_name, {" Côte \t d'A ": "CÔTE D'A", "a b": "A B", None: None}),
        (numbers.parse_decimal, {" 6.5 ": 6.5, "6,5": None, "unbound": None}),
    ],
)
def test_text_expressions(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_parse_amount_matches_reference_parser_on_short_strings(spark):
    def parse_with_regex(value):
        cleaned = value.replace(",", "").strip(text.ASCII_WHITESPACE)
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned, re.ASCII
        )
        return float(cleaned) if is_number and math.isfinite(float(cleaned)) else None

    short_strings = (
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("7.,e-+ d", repeat=n)
    )
    values = [
        *short_strings,
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "0x1p3",
        "１２",
        "\x001",
        "1.25E+07",
        "1\v",
    ]
    assert evaluate_expression(spark, numbers.parse_amount, values) == {
        value: parse_with_regex(value) for value in values
    }


def test_weighted_avg_uses_only_positive_weights_and_treats_null_rate_as_zero(spark):
    rows = [
        ("mixed", 10.0, 100.0),
        ("mixed", None, 100.0),
        ("mixed", 99.0, -50.0),
        ("mixed", 99.0, math.nan),
        ("mixed", 99.0, None),
        ("weightless", 99.0, 0.0),
        ("unrated", None, 1.0),
    ]
    grouped = table(spark, "name string, rate double, weight double", rows).groupBy(
        "name"
    )
    assert_rows_equal(
        grouped.agg(numbers.weighted_avg("rate", "weight")),
        [("mixed", 5.0), ("weightless", 0.0), ("unrated", 0.0)],
    )


def test_approx_equal_uses_relative_tolerance(spark):
    pairs_df = table(
        spark,
        "a double, b double",
        [(1e9, 1e9 + 1), (1.0, 1.001), (0.0, 1e-30), (0.0, 0.0)],
    )
    result = as_tuples(pairs_df.select(numbers.approx_equal("a", "b")))
    assert result == [(True,), (False,), (False,), (True,)]


def test_utc_month_ignores_session_timezone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, UTC) for year in (1969, 2023)
    ]
    months = evaluate_expression(
        spark, lambda c: dates.month_label(dates.utc_month(c)), timestamps, "timestamp"
    )
    assert sorted(months.values()) == ["1969-12", "2023-12"]


def test_stringify_handles_dotted_names_and_nulls(spark):
    df = text.stringify_columns(table(spark, "`a.b` int, c string", [(1, None)]))
    assert (df.columns, as_tuples(df)) == (["a.b", "c"], [("1", "")])
