"""Dimension builders: customer, product, store and the calendar.

Each builder takes the union of conformed source rows and returns the dimension
batch: one whole source row per natural key, tidied, stamped with ``updated_at``.
The gates a batch must pass before it is upserted are given next to each builder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana import schemas as S
from kirana.functions.numeric import round_money
from kirana.functions.temporal import calendar_columns, date_spine
from kirana.functions.text import full_name, title_case
from kirana.operators.conform import dedup_by_key, total_order
from kirana.operators.quality import GateSpec

CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
FISCAL_START_MONTH = 4


def _one_per_key(rows: DataFrame, key: str) -> DataFrame:
    # Any row of a key may survive whole; the total order makes the choice repeatable.
    return dedup_by_key(rows, [key], total_order(rows, exclude=[key]))


def customer_dimension(rows: DataFrame, run_time: Column) -> DataFrame:
    """One row per ``customer_id`` with ``full_name``; text is kept exactly."""
    one = _one_per_key(rows, "customer_id")
    return one.select(
        "customer_id", full_name("first_name", "last_name").alias("full_name"),
        "first_name", "last_name", "city", "state", "signup_date", "loyalty_segment",
        "source_system", run_time.cast("timestamp").alias("updated_at"))


def customer_gates(table: str = "dim_customer") -> GateSpec:
    return GateSpec(table, not_null=["customer_id", "full_name"], unique=["customer_id"])


def product_dimension(rows: DataFrame, run_time: Column) -> DataFrame:
    """One row per ``product_id``; category and brand title-cased, price rounded."""
    one = _one_per_key(rows, "product_id")
    return one.select(
        "product_id", "product_name", title_case("category").alias("category"),
        title_case("brand").alias("brand"), round_money("unit_price").alias("unit_price"),
        "unit_of_measure", "source_system", run_time.cast("timestamp").alias("updated_at"))


def product_gates(table: str = "dim_product") -> GateSpec:
    return GateSpec(table, not_null=["product_id", "product_name", "category"],
                    unique=["product_id"])


def store_dimension(rows: DataFrame, run_time: Column) -> DataFrame:
    """One row per ``store_id``; text kept exactly."""
    one = _one_per_key(rows, "store_id")
    return one.select(
        "store_id", "store_name", "city", "state", "store_type", "opened_date",
        "source_system", run_time.cast("timestamp").alias("updated_at"))


def store_gates(table: str = "dim_store") -> GateSpec:
    return GateSpec(table, not_null=["store_id", "store_name", "city"], unique=["store_id"])


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END,
                   fiscal_start_month: int = FISCAL_START_MONTH) -> DataFrame:
    """The calendar: one row per day from ``start`` to ``end``, both included."""
    spine = date_spine(spark, start, end)
    return spine.select("date_key", *calendar_columns("date_key", fiscal_start_month))
