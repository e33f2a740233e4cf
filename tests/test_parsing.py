"""Tests for the feed parsers. All input strings, including the malformed ones, are synthetic."""

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from salesmart.functions.parsing import (
    batch_date,
    iso_date,
    require_batch_date,
    unit_amount,
    whole_number,
)
from salesmart.schemas import TEXT, schema
from salesmart.session import create_literal_df
from tests.helpers import settings

INTEGER_CASES = {
    **dict.fromkeys(
        ["17", "17.0", "17.9", "0017", "+17", "1.7E+1", "170e-1", "  17 ", "17."], 17
    ),
    **dict.fromkeys([".5", "-0.9", "0e99", "1e-99999999"], 0),
    "-7.9": -7,
    "7." + "9" * 60: 7,
    "7" + "9" * 60 + "e-60": 7,
    "9007199254740993": 2**53 + 1,
    "9007199254740993.0": 2**53 + 1,
    "9223372036854775807.99999999999999999999": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    **dict.fromkeys(
        [
            "9223372036854775808",
            "1e30",
            "1e999999999999",
            "NaN",
            "Infinity",
            "NOT_A_NUMBER",
        ]
    ),
    **dict.fromkeys(
        [
            "",
            " ",
            ".",
            "+",
            "1e",
            "1 7",
            "1,7",
            "17d",
            "0x11",
            "\t17",
            "17\n",
            "١٧",
            None,
        ]
    ),
}
UNIT_AMOUNT_CASES = {
    "4.5": Decimal("4.5"),
    " 1.0439e+02 ": Decimal("104.39"),
    "0.00005": Decimal("0.0001"),
    "-0.00005": Decimal("-0.0001"),
    "0.00004" + "9" * 60: Decimal(0),
    "99999999999999.99994": Decimal("99999999999999.9999"),
    **dict.fromkeys(
        [
            "99999999999999.99995",
            "1e30",
            "NaN",
            "-Infinity",
            "$4.50",
            "4,50",
            "4.5\n",
            None,
        ]
    ),
}
DATE_CASES = {
    "2026-06-01": date(2026, 6, 1),
    "2024-02-29": date(2024, 2, 29),
    "1582-10-10": date(1582, 10, 10),
    **dict.fromkeys(
        [
            "2026-6-1",
            "2026-02-30",
            "2026-06-01 10:00:00",
            "01/06/2026",
            "20260601",
            "0000-01-01",
        ]
    ),
    **dict.fromkeys([" 2026-06-01", "2026-06-01\n", "+2026-06-01", "", None]),
}
PATH_CASES = {
    "raw/dt=2026-06-01/orders.csv": date(2026, 6, 1),
    "raw/dt=2026-06-02/resent/dt=2026-06-01/orders.csv": date(2026, 6, 2),
    "raw/dt=latest/dt=2026-06-01": date(2026, 6, 1),
    "raw/dt=0000-06-01/dt=2026-06-01/orders.csv": None,
    **dict.fromkeys(
        [
            "raw/orders.csv",
            "raw/dt=01-06-2026/a.csv",
            "raw/dt=2026-06-31/dt=2026-06-01/a.csv",
        ]
    ),
}
NUMBER_LIKE_PATTERN = r" ?[+-]?[0459]{0,21}\.?[0459]{0,24}([eE][+-]?[0-9]{1,2})? ?"


def read(spark, parser, texts) -> dict:
    df = create_literal_df(spark, zip(texts), schema(text=TEXT)).repartition(1)
    return dict(df.select("text", parser(col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parser", "expected"),
    [
        (whole_number, INTEGER_CASES),
        (unit_amount, UNIT_AMOUNT_CASES),
        (iso_date, DATE_CASES),
        (batch_date, PATH_CASES),
    ],
)
def test_parsers_are_strict_and_return_null_for_invalid_input(
    spark, parser, expected, ansi
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert read(spark, parser, expected) == expected


@pytest.mark.parametrize(("path", "expected"), PATH_CASES.items())
def test_require_batch_date_matches_column_parser(path, expected):
    if expected:
        assert require_batch_date(path) == expected
    else:
        with pytest.raises(ValueError, match="dt=YYYY-MM-DD"):
            require_batch_date(path)


def parse_exact_value(text: str) -> Fraction | None:
    is_number = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return Fraction(Decimal(text)) if is_number else None


@hypothesis_settings(max_examples=15, deadline=None, database=None)
@given(st.sets(st.from_regex(NUMBER_LIKE_PATTERN, fullmatch=True), min_size=60))
def test_numeric_parsers_match_exact_arithmetic(spark, texts):
    integers = read(spark, whole_number, texts)
    amounts = read(spark, unit_amount, texts)
    for text in texts:
        value = parse_exact_value(text)
        if value is None:
            assert integers[text] is None and amounts[text] is None
            continue
        unscaled_amount = int(abs(value) * 10**4 + Fraction(1, 2)) * (
            -1 if value < 0 else 1
        )
        assert integers[text] == (
            int(value) if -(2**63) <= int(value) < 2**63 else None
        )
        assert amounts[text] == (
            Decimal(unscaled_amount).scaleb(-4)
            if abs(unscaled_amount) < 10**18
            else None
        )
