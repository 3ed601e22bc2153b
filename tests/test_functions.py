"""Scalar rules on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from margin_engine.functions.months import month_from_filename, month_number, parse_period
from margin_engine.functions.text import (
    EXACT_TYPE,
    code_text,
    code_to_long,
    integer_text,
    item_key,
    lenient_number,
    plain_number,
)


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_parse_period(spark):
    values = ["ene-25", " DIC-25 ", "Ene-2025", "2025-01", "01-2025", "2025-13", "2025-1", "Desconocido", "",
              None, "marzo", "jan-25", "set-25", "\tfeb-24\n", "0000-01", "13-2025", "dic-125"]
    got = _eval(spark, values, parse_period)
    d = dt.date
    assert got == [d(2025, 1, 1), d(2025, 12, 1), d(2025, 1, 1), d(2025, 1, 1), d(2025, 1, 1), None, None, None, None,
                   None, None, None, None, d(2024, 2, 1), None, None, None]


def test_month_number(spark):
    values = ["ene-25", " DIC-25 ", "marzo", "2025-07", "01-2025", "jan-25", "set-25", "2025-1", "Desconocido", "2025-13"]
    assert _eval(spark, values, month_number) == [1, 12, 3, 7, 1, None, None, None, None, None]


def test_lenient_number(spark):
    values = ["2,5", "1.234", "1.234,56", "x", "s/d", "-", "", None, " 12 ", "-50", "350.0", "1e3", "nan", "inf", ".5"]
    with_comma = _eval(spark, values, lambda c: lenient_number(c, True))
    plain = _eval(spark, values, lambda c: lenient_number(c, False))
    D = Decimal
    assert with_comma == [D("2.5"), D("1.234"), 0, 0, 0, 0, 0, 0, D(12), D(-50), D(350), 0, 0, 0, D("0.5")]
    assert plain[:3] == [0, D("1.234"), 0]


def test_item_key(spark):
    values = ["371", " 371.0 ", "000371", "1234567", "-12", None, "\t371\t", "371.00", "A-371"]
    assert _eval(spark, values, item_key) == ["000371", "000371", "000371", "1234567", "-00012", None, "000371",
                                              "371.00", "0A-371"]


def test_integer_text_and_codes(spark):
    assert _eval(spark, ["371.0", "12.7", "A12", None, "-3.9", " 5 "], integer_text) == ["371", "12", "0", "0", "-3", "5"]
    assert _eval(spark, ["10.0", "10.05", None, "7"], code_text) == ["10", "10.05", None, "7"]
    assert _eval(spark, ["10", "10.05", "x", None], code_to_long) == [10, None, None, None]


@pytest.mark.parametrize("name,mes", [("ER_03-2025_SUPERFICIE.XLSX", "03-2025"), ("ER_SUPERFICIE_07_2025.XLSX", "Desconocido"),
                                      ("ER_99-9999_x_01-2025.XLS", "99-9999")])
def test_month_from_filename(spark, name, mes):
    assert _eval(spark, [name], month_from_filename) == [mes]


def test_codes_that_end_in_a_line_break_stay_text(spark):
    values = ["10", "10\n", "10.0", "10.0\n", "10\r\n", "+7"]
    assert _eval(spark, values, code_to_long) == [10, None, None, None, None, 7]
    assert _eval(spark, values, code_text) == ["10", "10\n", "10", "10.0\n", "10\r\n", "+7"]


def test_amounts_are_rounded_once(spark):
    amount = lambda c: F.bround(plain_number(c, EXACT_TYPE), 2).cast("decimal(18,2)")
    assert _eval(spark, ["0.0149999999", "0.0150000001", "1234567890123.455"], amount) == [
        Decimal("0.01"), Decimal("0.02"), Decimal("1234567890123.46")
    ]
