"""Gates pass on clean data, fail on dirty data, and report what they saw."""

import pytest

from kirana.operators.quality import (
    DataQualityError, GateSpec, check_min_rows, check_references, check_unique, enforce,
    gate_report, orphan_keys,
)


def observed(report, check):
    return report.filter(f"check = '{check}'").first()["observed"]


def test_unique_counts_null_keys(spark):
    one_null = spark.createDataFrame([("a",), (None,)], "k string")
    two_null = spark.createDataFrame([("a",), (None,), (None,)], "k string")
    assert observed(check_unique(one_null, ["k"], "t"), "unique") == 0
    assert observed(check_unique(two_null, ["k"], "t"), "unique") == 1


def test_references_count_distinct_orphans_and_null(spark):
    fact = spark.createDataFrame([("x",), ("x",), ("x",), (None,), ("a",)], "k string")
    dim = spark.createDataFrame([("a",)], "k string")
    assert observed(check_references(fact, dim, "k", "k", "t"), "references") == 2
    assert orphan_keys(fact, dim, "k", "k").count() == 2


def test_min_rows_boundary(spark):
    df = spark.range(5)
    assert check_min_rows(df, 5, "t").first()["passed"]
    assert not check_min_rows(df.limit(4), 5, "t").first()["passed"]


def test_enforce_raises_with_details(spark):
    df = spark.createDataFrame([("a", None), ("a", "x")], "k string, v string")
    report = gate_report(df, GateSpec("t", not_null=["k", "v"], unique=["k"]))
    assert report.count() == 3
    with pytest.raises(DataQualityError, match="t.v not_null"):
        enforce(report)
    enforce(gate_report(df.filter("v is not null"), GateSpec("t", not_null=["k", "v"], unique=["k"])))
