"""Approximate aggregates for dashboards over very large sales tables.

* distinct buyers per month from HyperLogLog sketches built per day and merged, so a
  month is the union of its days' sketches and a new day only adds one sketch;
* quantiles of transaction value with a bounded rank error;
* heavy-hitter products holding at least a given share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 12  # 4096 buckets: about 1.6% relative standard error


def daily_customer_sketches(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HyperLogLog sketch of buying customers per company and day."""
    return (sales.groupBy("source_system", "year", "month", "transaction_date")
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch")))


def approx_monthly_unique_customers(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buyers per company and month, by merging daily sketches.

    Small groups stay exact in practice: the sketch keeps individual hashes until it
    fills, far beyond a hundred customers.
    """
    days = daily_customer_sketches(sales, lg_k)
    return (days.groupBy("source_system", "year", "month")
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("source_system", "year", "month",
                    F.hll_sketch_estimate("sketch").cast("long").alias("approx_customers")))


def approx_value_quantiles(sales: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                           names: Sequence[str] = ("p50", "p90", "p99"),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``total_amount`` per company (nulls ignored).

    The rank error is at most 1 / ``accuracy`` of the rows.
    """
    agg = sales.groupBy("source_system").agg(
        F.percentile_approx("total_amount", list(quantiles), accuracy).alias("__q"))
    return agg.select("source_system",
                      *[F.col("__q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(names)])


def heavy_hitters(sales: DataFrame, key: str = "product_id", share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts are combined map-side before the shuffle, so only one partial count per
    key and task moves; the total comes from the small per-key result.
    """
    counts = sales.groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.filter(F.col("approx_rows") >= F.lit(share) * total).select(key, "approx_rows")
