"""Upsert truth table, watermark filter and idempotency."""

import datetime as dt

import pytest

from kirana.operators.merge import (
    filter_after_watermark, high_watermark_value, upsert_dimension,
    upsert_dimension_protected, upsert_newer_wins,
)

T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
SCHEMA = "k string, v string, ts timestamp_ntz"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0] is None, str(t)))


def test_newer_wins_truth_table(spark):
    target = spark.createDataFrame([("only_target", "t", T1), ("newer", "t", T1),
                                    ("equal", "t", T2), ("older", "t", T2),
                                    ("stored_null", "t", None), ("null_attr", "t", T1)], SCHEMA)
    source = spark.createDataFrame([("newer", "s", T2), ("equal", "s", T2), ("older", "s", T1),
                                    ("stored_null", "s", T3), ("only_source", "s", T1),
                                    (None, "s", T1), ("null_attr", None, T2)], SCHEMA)
    got = dict(((k, v) for k, v, _ in rows(upsert_newer_wins(target, source, "k", "ts")) if k))
    assert got == {"only_target": "t", "newer": "s", "equal": "t", "older": "t",
                   "stored_null": "t", "only_source": "s", "null_attr": None}
    assert upsert_newer_wins(target, source, "k", "ts").filter("k is null").count() == 1


def test_newer_wins_null_lowest_option(spark):
    target = spark.createDataFrame([("a", "t", None), ("b", "t", T1)], SCHEMA)
    source = spark.createDataFrame([("a", "s", T1), ("b", "s", None)], SCHEMA)
    got = dict((k, v) for k, v, _ in rows(upsert_newer_wins(target, source, "k", "ts", True)))
    assert got == {"a": "s", "b": "t"}


def test_newer_wins_is_idempotent(spark):
    target = spark.createDataFrame([("a", "t", T1), ("b", "t", T2)], SCHEMA)
    source = spark.createDataFrame([("a", "s", T2), ("c", "s", T1)], SCHEMA)
    once = upsert_newer_wins(target, source, "k", "ts")
    twice = upsert_newer_wins(once, source, "k", "ts")
    assert rows(once) == rows(twice)


def test_newer_wins_without_target_is_source(spark):
    source = spark.createDataFrame([("a", "s", T1)], SCHEMA)
    assert rows(upsert_newer_wins(None, source, "k", "ts")) == rows(source)


def test_dimension_upsert_overwrites_and_keeps(spark):
    target = spark.createDataFrame([("a", "old", T1), ("b", "old", T1)], SCHEMA)
    source = spark.createDataFrame([("a", None, T2), ("c", "new", T2)], SCHEMA)
    got = rows(upsert_dimension(target, source, ["k"]))
    assert got == [("a", None, T2), ("b", "old", T1), ("c", "new", T2)]


def test_protected_upsert(spark):
    target = spark.createDataFrame([("a", "keep me", T1), ("b", "old", T1)], SCHEMA)
    source = spark.createDataFrame([("a", "CHANGED", T2), ("c", "inserted", T2)], SCHEMA)
    got = rows(upsert_dimension_protected(target, source, ["k"], ["v"]))
    assert got == [("a", "keep me", T2), ("b", "old", T1), ("c", "inserted", T2)]


def test_watermark_filter(spark):
    df = spark.createDataFrame([("a", "x", T1), ("b", "x", T2), ("c", "x", None)], SCHEMA)
    assert high_watermark_value(df, "ts") == T2
    assert high_watermark_value(None, "ts") is None
    assert [r.k for r in filter_after_watermark(df, "ts", T1).collect()] == ["b"]
    assert filter_after_watermark(df, "ts", T2).count() == 0
    assert filter_after_watermark(df, "ts", None).count() == 3


@pytest.mark.parametrize("empty_target", [True, False])
def test_scalar_watermark_keeps_all_when_target_empty(spark, empty_target):
    from kirana.operators.merge import high_watermark
    df = spark.createDataFrame([("a", "x", T1), ("c", "x", None)], SCHEMA)
    target = df.limit(0) if empty_target else df.filter("k = 'a'")
    kept = filter_after_watermark(df, "ts", high_watermark(target, "ts")).count()
    assert kept == (2 if empty_target else 0)


def test_watermark_literal_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("a", "x", T1), ("b", "x", T2)], SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert [r.k for r in filter_after_watermark(df, "ts", T1).collect()] == ["b"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
