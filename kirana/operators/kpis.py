"""Gold KPI tables, pre-aggregated from the wide sales table S.

S holds one row per ``transaction_id`` (the fact's key, gated before loading), so an
order count is a row count: it aggregates map-side instead of shuffling every
transaction id, as a distinct count would.  Distinct customers are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.numeric import rounded_ratio
from kirana.operators.lookup import split_by_repeats

MONTHLY_KEY = ("year", "month", "month_name", "fiscal_year", "source_system", "product_category")


def revenue() -> Column:
    """Sum of total_amount, nulls ignored; null when every amount is null."""
    return F.sum("total_amount").alias("revenue")


def orders(name: str = "order_count") -> Column:
    """Orders: one line item is one order, and S is unique on transaction_id."""
    return F.count("transaction_id").alias(name)


def buyers(name: str) -> Column:
    return F.count_distinct("customer_id").alias(name)


def monthly_revenue_by_category(sales: DataFrame) -> DataFrame:
    """Revenue, units, orders and distinct buyers per month, source and category."""
    return _monthly(sales, buyers("unique_customers"))


def monthly_from_stored(sales: DataFrame) -> DataFrame:
    """As ``monthly_revenue_by_category``, for sales that are cheap to read again.

    Most customers buy once in a month and category.  They are counted where their sales lie, and only
    the others are shuffled to be counted once.
    """
    once, repeated = split_by_repeats(sales, *MONTHLY_KEY, "customer_id")
    parts = _monthly(once, F.count("customer_id").alias("unique_customers")).unionByName(
        _monthly(repeated, buyers("unique_customers")))
    return parts.groupBy(*MONTHLY_KEY).agg(*[
        F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in parts.columns if c not in MONTHLY_KEY])


def _monthly(sales: DataFrame, unique_customers: Column) -> DataFrame:
    return sales.groupBy(*MONTHLY_KEY).agg(
        revenue(), F.sum("quantity").cast("long").alias("units_sold"), orders(), unique_customers)


def store_performance(sales: DataFrame) -> DataFrame:
    """Revenue, orders and average basket value per store."""
    agg = (sales.groupBy("store_id", "store_name", "store_city", "store_state",
                         "store_type", "source_system")
           .agg(revenue(), orders()))
    return agg.select("store_id", "store_name", "store_city", "store_state", "store_type",
                      "source_system", "revenue", "order_count",
                      rounded_ratio("revenue", "order_count").alias("avg_basket_value"))


def customer_segment_summary(sales: DataFrame) -> DataFrame:
    """Buying customers, revenue and revenue per customer by segment and source."""
    agg = sales.groupBy("loyalty_segment", "source_system").agg(buyers("customers"),
                                                                revenue())
    return agg.select("loyalty_segment", "source_system", "customers", "revenue",
                      rounded_ratio("revenue", "customers").alias("revenue_per_customer"))
