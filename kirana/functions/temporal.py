"""Date and time expressions: strict parsing and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str) -> Column:
    """Text read only as ``yyyy-MM-dd``; anything else (other layouts, impossible
    dates, junk) gives null rather than an error.  Typed dates pass through."""
    c = _c(col)
    return F.when(c.cast("string").rlike(DATE_PATTERN), c.cast("string").try_cast("date"))


def parse_timestamp(col: Column | str) -> Column:
    """Text read only as ``yyyy-MM-dd HH:mm:ss`` into a zone-less timestamp, else null."""
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def ntz_literal(value: dt.datetime | None) -> Column:
    """A zone-less timestamp literal.  Built from text, so neither the machine's nor the
    session's time zone can shift it (a bare ``lit(datetime)`` is zoned)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def fiscal_year(date: Column | str, start_month: int = 4) -> Column:
    """Fiscal year labelled by the calendar year it starts in (2024-03-31 -> 2023)."""
    d = _c(date)
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1).cast("int")


def is_weekend(date: Column | str) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_c(date)).isin(1, 7)


def calendar_columns(date: Column | str, fiscal_start_month: int = 4) -> list[Column]:
    """Calendar attributes of a date, in the order of the calendar dimension."""
    d = _c(date)
    return [
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_name"),
        is_weekend(d).alias("is_weekend"),
        fiscal_year(d, fiscal_start_month).alias("fiscal_year"),
    ]


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, column ``date_key``.

    Generated with ``spark.range`` so a long range is spread over tasks.
    """
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key"))
