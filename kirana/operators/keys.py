"""Surrogate keys that stay the same from load to load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SURROGATE_KEY, CREATED = "surrogate_key", "created_ts"

#: Rows that are numbered together.
SLOT_ROWS = 100_000


def numbered(rows: DataFrame, key: str, name: str, after: int = 0, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Add ``name``, numbers from ``after + 1`` without gaps, to rows with distinct keys.

    Rows are dealt into slots by a hash of their key.  The slots' counts add up to where each
    slot begins, and rows are numbered within their slot, so no task sorts all rows.  The
    numbers depend on the rows alone, not on partitions or retries.
    """
    slots = max(1, -(-rows.count() // slot_rows))
    dealt = rows.withColumn("__slot", F.pmod(F.xxhash64(key), F.lit(slots)))
    earlier = Window.orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("__slot").agg(F.count(F.lit(1)).alias("__n")).select(
        "__slot", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) + after).alias("__start"))
    place = F.row_number().over(Window.partitionBy("__slot").orderBy(key))
    return dealt.join(F.broadcast(starts), "__slot").withColumn(name, F.col("__start") + place).select(*rows.columns, name)


def with_surrogate_keys(batch: DataFrame, stored: DataFrame | None, key: str, run_time: Column) -> DataFrame:
    """Add a surrogate key and the time of creation to the rows of ``batch`` that are not stored yet.

    Both are null for the others, whose stored values a protected upsert keeps.
    """
    new, greatest = batch.select(key), 0
    if stored is not None:
        new = new.join(stored.select(key), key, "left_anti")
        greatest = stored.agg(F.max(SURROGATE_KEY)).first()[0] or 0
    given = numbered(new, key, SURROGATE_KEY, greatest).withColumn(CREATED, run_time.cast("timestamp"))
    return batch.join(given, key, "left").select(*batch.columns, SURROGATE_KEY, CREATED)
