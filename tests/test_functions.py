"""Scalar expressions: names, title case, money rounding, parsing, calendar."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kirana.functions import (
    calendar_columns, date_spine, fiscal_year, full_name, parse_date, parse_timestamp,
    round_money, rounded_percent, rounded_ratio, title_case,
)


def test_full_name_skips_nulls(spark):
    df = spark.createDataFrame([("Asha", "Rao"), (None, "Rao"), ("Asha", None), (None, None)],
                               "f string, l string")
    got = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert got == ["Asha Rao", "Rao", "Asha", ""]


def test_title_case(spark):
    df = spark.createDataFrame([("BeveragesCo",), ("home-care x",), ("HOME CARE",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Beveragesco", "Home-care X", "Home Care", None]


def test_round_money_half_up(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),)], "x decimal(10,3)")
    assert [r[0] for r in df.select(round_money("x")).collect()] == [Decimal("1.01"), Decimal("-1.01")]


def test_rounded_ratio_exact_half_up(spark):
    rows = [(Decimal("10.05"), 2), (Decimal("-10.05"), 2), (Decimal("1.00"), 3),
            (Decimal("5.00"), 0), (None, 4)]
    df = spark.createDataFrame(rows, "x decimal(28,2), n long")
    got = [r[0] for r in df.select(rounded_ratio("x", "n")).collect()]
    assert got == [Decimal("5.03"), Decimal("-5.03"), Decimal("0.33"), None, None]


def test_rounded_ratio_large_values_do_not_overflow(spark):
    df = spark.createDataFrame([(Decimal("12345678901234567890.99"), 7)], "x decimal(28,2), n long")
    assert df.select(rounded_ratio("x", "n")).first()[0] == Decimal("1763668414462081127.28")


def test_rounded_percent(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.00")),
                                (Decimal("1.00"), None)], "p decimal(28,2), w decimal(28,2)")
    got = [r[0] for r in df.select(rounded_percent("p", "w")).collect()]
    assert got == [Decimal("33.33"), None, None]


def test_strict_parsing(spark):
    # made-up values in the layouts the exports contain
    df = spark.createDataFrame([("2024-02-29", "2024-01-05 10:00:00"), ("31/12/2020", "05/01/2024 10:00"),
                                ("unknown", ""), ("2024-02-30", "2024-02-30 10:00:00"), (None, "N/A")],
                               "d string, t string")
    got = df.select(parse_date("d"), parse_timestamp("t")).collect()
    assert got[0][0] == dt.date(2024, 2, 29) and got[0][1] == dt.datetime(2024, 1, 5, 10, 0)
    assert all(r[0] is None and r[1] is None for r in got[1:])


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 3, 31),), (dt.date(2024, 4, 1),)], "d date")
    rows = df.select(*calendar_columns("d")).collect()
    first = rows[0].asDict()
    assert first["week_of_year"] == 52 and first["day_name"] == "Sunday" and first["is_weekend"]
    assert first["month_name"] == "January" and first["quarter"] == 1
    assert [r["fiscal_year"] for r in rows] == [2022, 2023, 2024]


def test_date_spine_counts_both_ends(spark):
    spine = date_spine(spark, dt.date(2022, 1, 1), dt.date(2026, 12, 31))
    assert spine.count() == 1826
    assert spine.agg(F.min("date_key"), F.max("date_key")).first() == (dt.date(2022, 1, 1), dt.date(2026, 12, 31))


def test_fiscal_year_start_month(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 30),)], "d date")
    assert df.select(fiscal_year("d", 7)).first()[0] == 2023
