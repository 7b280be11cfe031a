"""Profiles of tables, to judge data before it is merged with other data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_column(df: DataFrame, column: str) -> DataFrame:
    """One row on a column: its rows, nulls, blank texts, different values, and least and greatest value.

    Values are counted before they are shuffled, so a frequent one reaches its task as one row from
    each task before.  Values are compared in their own type and shown as text.  The counts of a
    table without rows are 0.
    """
    counted = df.groupBy(F.col(f"`{column}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    held = F.col("value").isNotNull()
    is_text = isinstance(df.schema[column].dataType, T.StringType)
    blank = held & (F.trim("value") == "") if is_text else F.lit(False)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    return counted.agg(
        total(F.lit(True)).alias("row_count"), total(~held).alias("null_count"), total(blank).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.max(F.when(held, F.col("n"))), F.lit(0)).cast("long").alias("top_count"),
        F.min("value").cast("string").alias("min_value"), F.max("value").cast("string").alias("max_value"),
    ).select(F.lit(column).alias("column_name"), "*")


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """``profile_column`` of every column.  Each is scanned by itself, so all scans together read the table once."""
    columns = [profile_column(df.select(f"`{c}`"), c) for c in df.columns]
    return reduce(DataFrame.unionByName, columns).select(F.lit(name).alias("table_name"), "*")
