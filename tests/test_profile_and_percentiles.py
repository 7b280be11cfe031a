"""Column profiles and exact percentiles against plain Python on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from kirana.operators.percentiles import exact_percentiles
from kirana.operators.profile import profile_table

COLUMNS = "word string, `a.b` int, price decimal(18,2), at timestamp_ntz, day date"


def test_profile_of_odd_values(spark):
    noon = dt.datetime(2024, 1, 2, 12)
    rows = [("b", 10, D("9.50"), noon, dt.date(2024, 1, 2)), ("B", 9, D("10"), noon.replace(microsecond=500_000), None),
            ("  ", 9, D("-0.01"), None, None), ("", None, None, None, None), ("b", None, D("10.00"), noon, None),
            ("\t", 9, None, noon, None), ("é", -2, D("0"), noon, None), (None, 9, None, noon, None)]
    got = {r.column_name: tuple(r)[2:] for r in profile_table(spark.createDataFrame(rows, COLUMNS), "t").collect()}
    assert got == {
        "word": (8, 1, 2, 6, 2, "", "é"),
        "a.b": (8, 2, 0, 3, 4, "-2", "10"),
        "price": (8, 3, 0, 4, 2, "-0.01", "10.00"),
        "at": (8, 2, 0, 2, 5, "2024-01-02 12:00:00", "2024-01-02 12:00:00.5"),
        "day": (8, 7, 0, 1, 1, "2024-01-02", "2024-01-02"),
    }


def test_profile_without_rows(spark):
    got = profile_table(spark.createDataFrame([], COLUMNS), "t").collect()
    assert len(got) == 5 and all(tuple(r)[2:] == (0, 0, 0, 0, 0, None, None) for r in got)


@pytest.mark.parametrize("parts", [16, 4096])
def test_percentiles_equal_a_sorted_list(spark, parts):
    rnd = random.Random(parts)
    groups = {
        "even": [D(rnd.randrange(-500, 90_000)) / 100 for _ in range(400)],
        "ties": [D("7.00")] * 300 + [D("7.01")] * 3 + [D("-99999999.99"), D("99999999.99")],
        "one": [D("0.00")],
        None: [D(k) for k in range(1, 11)],
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("even", None), ("nulls", None)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "company string, amount decimal(18,2)").repartition(5)
    percents = (0, 1, 50, 90, 99, 100)
    got = {r.company: tuple(r)[1:] for r in exact_percentiles(df, "company", "amount", percents, parts).collect()}
    assert got == {g: tuple(sorted(v)[max(1, -(-len(v) * p // 100)) - 1] for p in percents) for g, v in groups.items()}


def test_percentiles_without_rows(spark):
    df = spark.createDataFrame([], "company string, amount decimal(18,2)")
    assert exact_percentiles(df, "company", "amount").columns == ["company", "p50", "p90", "p99"]
    assert exact_percentiles(df, "company", "amount").count() == 0
