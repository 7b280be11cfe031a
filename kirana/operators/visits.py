"""Visits: a user's events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visit_sessions(events: DataFrame, gap: str = "6 hours") -> DataFrame:
    """One row per user and visit; a pause longer than ``gap`` starts a new one.

    Events within one clock block of length ``gap`` always belong together, so they are added up
    before the pauses are looked at: a user has one row for each block, however active.  Events
    without a user or time are left out, and repeated ones count once.
    """
    seen = (events.select("event_id", "user_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "event_type")
            .filter("user_id is not null and ts is not null").distinct())
    total = lambda n: F.sum(n).alias(n)
    blocks = seen.groupBy("user_id", F.window("ts", gap)).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    line = Window.partitionBy("user_id").orderBy("first")
    pause = F.col("first") > F.lag("last").over(line) + F.expr(f"interval {gap}")
    visit = F.count_if("pause").over(line.rowsBetween(Window.unboundedPreceding, 0))
    return (blocks.withColumn("pause", pause).withColumn("visit", visit).groupBy("user_id", "visit")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), total("events"),
                 total("purchases")).drop("visit"))
