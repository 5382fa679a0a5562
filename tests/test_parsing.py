"""Test the parsers against Python's Fraction and datetime. Malformed inputs are synthetic."""

import random
import re
from datetime import datetime
from fractions import Fraction

import pytest

from latelane.functions.parsing import parse_cents, parse_score, parse_time


def parse_values(spark, parser, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(df.selectExpr("text", parser("text")).collect())


@pytest.fixture(params=["true", "false"], autouse=True)
def with_and_without_ansi(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parse_cents_parses_valid_amounts_exactly(spark):
    expected = {
        "0": 0,
        "-0.00": 0,
        "0e999999999999": 0,
        "12.34": 1234,
        "12.340": 1234,
        "1e2": 10000,
        " +.5 ": 50,
        "7.": 700,
        "1234E-2": 1234,
        "0.000000000000000000000000000000000000000001e42": 100,
        "9999999999999999.99": 10**18 - 1,
        "0000000000000000001.10": 110,
        "0." + "0" * 9999 + "1e10000": 100,
        "25" + "0" * 100_000 + "e-100001": 250,
    }
    assert parse_values(spark, parse_cents, expected) == expected


def test_parse_cents_rejects_invalid_amounts_without_rounding(spark):
    inputs = [
        None,
        "",
        " ",
        ".",
        "-1",
        "-0.01",
        "12.345",
        "0.005",
        "0.999",
        "1,50",
        "NaN",
        "Infinity",
        "1e",
        "1e16",
    ]
    inputs += [
        "9999999999999999.995",
        "12.34" + "0" * 60 + "1",
        "1e-999999999",
        "1\t",
        "1.00\n",
        "\uff11",
        "1_0",
        "1d",
    ]
    inputs += ["1e" + "9" * 400, "1e-" + "9" * 400]
    assert parse_values(spark, parse_cents, inputs) == dict.fromkeys(inputs)


def test_parse_cents_matches_fraction_on_random_inputs(spark):
    def expected_cents(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        cents = Fraction(text.strip()) * 100
        return int(cents) if cents.denominator == 1 and 0 <= cents < 10**18 else None

    rng = random.Random(1)
    inputs = {
        rng.choice(["", "", "", " ", "+", "-"])
        + "".join(rng.choices("0000159.", k=rng.choice([1, 2, 3, 4, 6, 18])))
        + rng.choice(["", "", " ", f"e{rng.randint(-20, 20)}"])
        for _ in range(8000)
    }
    assert parse_values(spark, parse_cents, inputs) == {
        text: expected_cents(text) for text in inputs
    }


def test_parse_time_parses_valid_timestamps(spark):
    inputs = [
        "2018-01-05",
        "2018-01-05 10:20",
        "2018-01-05T10:20:30",
        "2016-02-29 23:59:59.999999",
    ]
    inputs += ["2017-10-15 00:30:00.5", "0001-01-01", "1582-10-10", "9999-12-31 23:59"]
    assert parse_values(spark, parse_time, inputs) == {
        text: datetime.fromisoformat(text) for text in inputs
    }


def test_parse_time_rejects_invalid_timestamps(spark):
    inputs = [
        None,
        "",
        "2018",
        "2018-01",
        "2018-7-5",
        "2018-13-01",
        "2018-02-29",
        "0000-01-01",
        "2018-01-05 ",
    ]
    inputs += [
        " 2018-01-05",
        "2018-01-05\n",
        "2018-01-05 10",
        "2018-01-05 24:00",
        "2018-01-05 10:00:60",
        "now",
    ]
    inputs += [
        "2018-01-05 10:00:00Z",
        "2018-01-05 10:00+01:00",
        "2018-01-05 10:00:00.",
        "2018-01-05 10:00:00.1234567",
    ]
    assert parse_values(spark, parse_time, inputs) == dict.fromkeys(inputs)


def test_parse_score_accepts_only_digits_one_to_five(spark):
    expected = {
        "1": 1,
        "5": 5,
        **dict.fromkeys([None, "0", "6", "5.0", " 5", "05", "\uff15"]),
    }
    assert parse_values(spark, parse_score, expected) == expected
