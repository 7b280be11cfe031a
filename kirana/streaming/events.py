"""Hourly counts of events as they arrive, with late arrivals kept and counted apart.

A watermark on streaming state would drop events that come too late.  Here every micro-batch is
added up by itself and stored under its number, so a batch that is run again after a stop
replaces its own counts, and the totals are sums over batches.  They don't depend on the order of
events or on how these are split into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kirana.sources.store import TableStore

COUNTS = ("gold", "event_counts_by_batch")


def event_stream(spark: SparkSession, folder: str, table: str = "events") -> DataFrame:
    """The folder's events as a stream of (ts, event_type)."""
    path = f"{folder}/{table}.parquet"
    # Streams read folders or patterns; the pattern also finds a table that is a single file.
    return (spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", 1).parquet(f"{path}*").select(
        F.col("ts").cast("timestamp_ntz").alias("ts"), "event_type"))


def count_batch(store: TableStore, delay: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores a batch's counts by hour and type.

    An event is late if it is more than ``delay`` behind the latest event of earlier batches.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = store.read(*COUNTS)
        latest = earlier.filter(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0] if earlier is not None else None
        behind = F.col("ts") < F.lit(str(latest)).cast("timestamp_ntz") - F.expr(f"interval {delay}") if latest else F.lit(False)
        counts = batch.filter("ts is not null").groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"),
                                                        "event_type").agg(
            F.count(F.lit(1)).alias("events"), F.count_if(behind).alias("late_events"), F.max("ts").alias("latest"))
        store.append_partition(counts.withColumn("batch_id", F.lit(batch_id).cast("long")), *COUNTS, "batch_id")
    return apply


def start_event_counts(events: DataFrame, store: TableStore, checkpoint: str, delay: str = "1 hour") -> StreamingQuery:
    """Count the events that have arrived; a later start goes on where this one ends."""
    return (events.writeStream.foreachBatch(count_batch(store, delay)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def event_counts(store: TableStore) -> DataFrame | None:
    """Events and late events by hour and type so far; None before the first."""
    counts = store.read(*COUNTS)
    return None if counts is None else counts.groupBy("hour_start", "event_type").agg(
        F.sum("events").alias("events"), F.sum("late_events").alias("late_events"))
