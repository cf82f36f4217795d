"""Tests for row-level SQL expressions. Malformed inputs are synthetic."""

import datetime
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from filmhouse.functions import dates, json_text, parsing, text
from filmhouse.functions.sql import literal
from tests.support import create_df


def evaluate(spark, build_expr, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.selectExpr("value", build_expr("value")).collect())


CASES = {
    "cleaned": (
        text.clean_text,
        {
            None: "",
            "a\r\nb\rc\n\rd": "a\nb\nc\n\nd",
            "\t a\x00b\N{LINE SEPARATOR}c\td\N{NO-BREAK SPACE}": "a b c\td",
            "\x85\N{IDEOGRAPHIC SPACE}a  b\x1f": "a  b",
            "\N{ZERO WIDTH SPACE}a\x7f": "\N{ZERO WIDTH SPACE}a\x7f",
        },
    ),
    "folded": (
        text.normalize_name,
        {"  ÉL   Niño ": "él niño", "a\tb": "a\tb", None: None},
    ),
    "integer": (
        parsing.to_integer,
        {"0012": 12, "+12": 12, str(-(2**63)): -(2**63)}
        | dict.fromkeys([str(2**63), "1.0", "1\n", " 1", "", "١"]),
    ),
    "smallint": (
        partial(parsing.to_integer, data_type="smallint"),
        {"32767": 32767, "40000": None},
    ),
    "number": (
        parsing.to_number,
        {".75": 0.75, "12.": 12.0, "-2.5e-1": -0.25}
        | dict.fromkeys(["NaN", "inf", "1e999", "7,5", "1.5d", ".", "1e"]),
    ),
    "float": (
        partial(parsing.to_number, data_type="float"),
        {"0.5": 0.5, "1e-60": 0.0, "1e40": None},
    ),
    "tenths": (
        parsing.to_tenths,
        {
            "7.25": Decimal("7.3"),
            "10.04": Decimal("10.0"),
            "10.0499999999999999999999999999999999999999999": Decimal("10.0"),
            "-0.05": Decimal("-0.1"),
            "1e-999999999": Decimal(0),
            "0e99": Decimal(0),
            "1e999": Decimal(99),
            "-150": Decimal(-99),
            "x": None,
            None: None,
        },
    ),
    "date": (
        parsing.to_date,
        {"2020-02-29": datetime.date(2020, 2, 29)}
        | dict.fromkeys(
            [
                "2021-02-29",
                "2020",
                "2020-03",
                "2020-3-1",
                "2020-01-01 junk",
                "0000-01-01",
            ]
        ),
    ),
    "partial_date": (
        parsing.to_partial_date,
        {
            "2020": datetime.date(2020, 1, 1),
            "2020-03": datetime.date(2020, 3, 1),
            "2020-13": None,
            "20": None,
        },
    ),
    "boolean": (
        parsing.to_boolean,
        {
            "t": True,
            "YES": True,
            "on": True,
            "0": False,
            "of": False,
            "Fal": False,
            "o": None,
            "1.0": None,
            "": None,
        },
    ),
    "json_object": (
        json_text.is_json_object,
        dict.fromkeys(["{}", ' \n{"a": [1, {"b": null}]} ', '{"a": 1, "a": 2}'], True)
        | dict.fromkeys(
            [
                None,
                "",
                "[]",
                '"{}"',
                "{",
                "{} x",
                "{}{}",
                "{},{}",
                "{}]",
                "{'a': 1}",
                '{"a": NaN}',
            ],
            False,
        ),
    ),
    "json_ids": (
        lambda column: f"flatten(transform({json_text.split_json_array(column, 2)}, p -> {json_text.parse_chunk_ids('p')}))",
        {
            '[3, "7", null, 3, 5.9, -5.9, 1e3]': [3, 7, 3, 5, -5, 1000],
            "[]": [],
            f"[{2**63 - 1}.5]": [2**63 - 1],
        }
        | dict.fromkeys(
            [
                None,
                "7",
                "{}",
                "[1",
                "[1]]",
                '["5.9"]',
                "[true]",
                "[[1]]",
                f"[{2**63}]",
                "[1e30]",
            ]
        ),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    build_expr, expected = CASES[name]
    assert evaluate(spark, build_expr, expected) == expected


def test_completed_years_increments_on_anniversary(spark):
    expected = {
        datetime.date(2000, 2, 28): 25,
        datetime.date(2000, 2, 29): 24,
        datetime.date(2025, 2, 28): 0,
        datetime.date(2025, 3, 1): -1,
    }
    build_expr = partial(dates.completed_years, today=datetime.date(2025, 2, 28))
    assert evaluate(spark, build_expr, expected, "date") == expected


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(categories=["Cc", "Z", "Ll"]), max_size=8),
        min_size=20,
        max_size=50,
    )
)
def test_clean_text_is_idempotent(spark, values):
    cleaned = evaluate(spark, text.clean_text, values)
    assert (
        evaluate(spark, lambda column: text.clean_text(text.clean_text(column)), values)
        == cleaned
    )
    assert all(
        value == value.strip() and "\r" not in value for value in cleaned.values()
    )


def test_sql_literal_round_trips(spark):
    values = [
        "it's",
        "back\\slash\\",
        "\\%_",
        "${system:user.name}",
        "two\nlines",
        "🎬",
        "' OR 1=1 --",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
