"""Compare column expressions with Python reference implementations on exhaustive short edge-case strings."""

import calendar
import csv
import re
import sys
import unicodedata
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit
from subtally.functions.dates import billing_day, month_end
from subtally.functions.text import SPACES, parse_date, parse_money, trim_spaces
from subtally.operators.frames import create_small_df
from tests.support import settings


def evaluate(spark, expression, texts):
    return dict(
        create_small_df(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def words(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def reference_parse_date(text):
    text = text.strip(SPACES)
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def reference_parse_money(text):
    text = text.strip(SPACES)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    with localcontext() as context:
        context.prec = 200
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**8 else None


def test_spaces_match_unicode_space_separators():
    assert set(SPACES) == {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    }


def test_trim_spaces_preserves_tabs_newlines_and_inner_spaces(spark):
    texts = words(" \xa0\t\naé", 4) + [f"{space}x{space}" for space in SPACES]
    assert evaluate(spark, trim_spaces("text"), texts) == {
        text: text.strip(SPACES) for text in texts
    }


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_date_accepts_only_valid_iso_dates(spark, ansi):
    texts = {
        "",
        "2024-03",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "2024-02-29 10:00",
        "12024-01-01",
    }
    texts |= {
        f"{prefix}2024-02-29{suffix}"
        for prefix, suffix in product(words(" \xa0\t+T0", 1), repeat=2)
    }
    for positions, chars in product(
        combinations(range(10), 2), product("013-+T \t٣", repeat=2)
    ):
        replacements = dict(zip(positions, chars, strict=True))
        texts.add(
            "".join(replacements.get(i, char) for i, char in enumerate("2024-02-29"))
        )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_date("text"), texts) == {
            text: reference_parse_date(text) for text in texts
        }


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_money_accepts_only_plain_decimals(spark, ansi):
    texts = words("05.-+eE \t٣", 4) + [
        "1.005",
        "-1.005",
        "1.0049999",
        "99999999.994",
        "99999999.995",
        "1,000",
        "NaN",
    ]
    texts += ["0" * 60 + "1.5", "1." + "4" * 60, "9" * 60, "\xa07\xa0", "1d", "0x10"]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_money("text"), texts) == {
            text: reference_parse_money(text) for text in texts
        }


@pytest.mark.parametrize("step", [1, 12])
def test_billing_day_matches_iterative_month_end_clamping(spark, step):
    expected = {}
    for start in (date(2022, 12, 1) + timedelta(offset) for offset in range(800)):
        day = start
        for steps in range(50):
            expected[start, steps] = day
            year, month = divmod(day.year * 12 + day.month - 1 + step, 12)
            day = date(
                year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
            )
    charges_df = create_small_df(spark, expected, "start date, steps int")
    rows = charges_df.withColumn(
        "day", billing_day(col("start"), lit(step), col("steps"))
    ).collect()
    assert {(row.start, row.steps): row.day for row in rows} == expected


def test_month_end_handles_offsets_across_years():
    assert month_end(date(2024, 2, 10)) == date(2024, 2, 29)
    assert month_end(date(2024, 12, 31), -12) == date(2023, 12, 31)
    assert month_end(date(2024, 11, 30), 3) == date(2025, 2, 28)
