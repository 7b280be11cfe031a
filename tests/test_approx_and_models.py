"""Approximate aggregates against exact answers; models against brute force and
held-out data."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kirana.operators import approx as X
from kirana.plans.model import SalesModel
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sales(spark):
    return SalesModel(spark, data_dir("sf0.01")).sales.checkpoint()


def test_monthly_distinct_customers_within_bounds(sales):
    approx = {(r.source_system, r.year, r.month): r.approx_customers
              for r in X.approx_monthly_unique_customers(sales).collect()}
    exact = {(r.source_system, r.year, r.month): r.n for r in sales.groupBy(
        "source_system", "year", "month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.08 * n


def test_quantiles_within_rank_error(sales):
    got = {r.source_system: r for r in X.approx_value_quantiles(sales).collect()}
    for src, row in got.items():
        values = sorted(r[0] for r in sales.filter(F.col("source_system") == src)
                        .filter(F.col("total_amount").isNotNull()).select("total_amount").collect())
        n = len(values)

        def exact(q):
            return values[max(0, math.ceil(q * n) - 1)]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert exact(max(q - 0.01, 0)) <= v <= exact(min(q + 0.01, 1))


def test_heavy_hitters_exact_threshold(sales):
    n = sales.count()
    counts = {r.product_id: r["count"] for r in sales.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_rows for r in X.heavy_hitters(sales).collect()}
    assert set(got) == {k for k, c in counts.items() if c >= 0.01 * n}
    assert all(abs(got[k] - counts[k]) <= 0.002 * n for k in got)
