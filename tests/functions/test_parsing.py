"""Tests for parsers of untrusted text. The malformed values are synthetic."""

import csv
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import collect_rows
from yardbook.functions.parsing import finish_position, parse_as, parse_date

INVALID_NUMBERS = [
    "",
    "NA",
    "NaN",
    "--",
    "+",
    ".",
    "1d",
    "0x1p3",
    "2019/20",
    "１２",
    "7\n",
    None,
]


def read(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_rows(df, "text", parser(col("text"))))


def test_finish_position_accepts_only_digits_with_optional_tie_prefix(spark):
    invalid_positions = [
        "CUT",
        "TT3",
        "t3",
        "T",
        "3.0",
        "-1",
        " 3",
        "3\n",
        "",
        "99999999999",
        "３",
        None,
    ]
    expected = {"1": 1, "T1": 1, "T32": 32, "03": 3, "0": 0} | dict.fromkeys(
        invalid_positions
    )
    assert read(spark, finish_position, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                "+7": 7,
                "-07": -7,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "1.0": None,
            },
        ),
        (
            "bigint",
            {
                "2147483648": 2**31,
                str(-(2**63)): -(2**63),
                str(2**63): None,
                "1e2": None,
            },
        ),
        (
            "double",
            {"1": 1.0, "-.5": -0.5, "5.": 5.0, "+1E-2": 0.01, "1e": None, "inf": None},
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, data_type, cases):
    expected = cases | dict.fromkeys(INVALID_NUMBERS)
    assert read(spark, lambda column: parse_as(column, data_type), expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2021-02-29",
        "2021-2-3",
        "07/03/2020",
        "2020-07-03 00:00",
        "0000-01-01",
        "TBD",
    ]
    expected = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid_dates)
    assert read(spark, parse_date, expected) == expected
