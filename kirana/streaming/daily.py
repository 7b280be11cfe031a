"""Streaming loads of the daily transaction files.

Three queries share one conformed stream of both companies' daily rows:

* ``start_quarantine``: every raw row that breaks a row rule, with its reason, into
  a Parquet file sink.  The file sink commits each micro-batch once, so a restart
  never writes a row twice.
* ``start_fact_upsert``: clean rows merged into the stored sales fact, newer version
  wins, with no watermark filter, so late rows are never lost.
* ``start_store_daily_revenue``: revenue and orders per store and day where a newer
  version of a sale replaces the older one, even in another day or store.

The merges run in ``foreachBatch`` and are idempotent: a micro-batch replayed after a
failure gives the same tables, which with the checkpoint's offsets makes them
exactly-once.  Row rules are checked with stream-static joins against the stored
dimensions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kirana import schemas as S
from kirana.operators import facts as FX
from kirana.operators.conform import conform_transactions, union_sources
from kirana.operators.merge import merge_changes
from kirana.sources.store import TableStore

VERSION = "last_updated_ts"


def daily_stream(spark: SparkSession, landing_dir: str, max_bytes_per_trigger: int = 256 << 20,
                 entity: str = "sales_incremental") -> DataFrame:
    """Conformed daily rows of both companies as one stream.

    Each company's exports are picked from ``landing_dir`` by name, with the declared raw
    schema (no inference).  An export is one file or a folder of part files.  A trigger
    takes files up to a volume, one at least, so many small files don't make many micro-batches,
    each of which rewrites the months or days it touches.
    """
    parts = []
    for src in S.SOURCES:
        entry = S.manifest_entry(src, entity)
        raw = (spark.readStream.schema(S.RAW_SCHEMAS[entry.table])
               .option("maxBytesPerTrigger", max_bytes_per_trigger)
               .parquet(f"{landing_dir.rstrip('/')}/{entry.table}*.parquet"))
        parts.append(conform_transactions(raw, src))
    return union_sources(*parts)


def classified_stream(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each streamed row with its quarantine reason (null when clean)."""
    return FX.classify_sales(rows, dims["customer_id"].select("customer_id"),
                             dims["product_id"].select("product_id"),
                             dims["store_id"].select("store_id"))


def start_quarantine(rows: DataFrame, dims: dict[str, DataFrame], output: str,
                     checkpoint: str) -> StreamingQuery:
    """Every failing raw row with its first reason, exactly once, into ``output``."""
    bad = (classified_stream(rows, dims).filter(F.col("reason").isNotNull())
           .select("transaction_id", "source_system", "reason", VERSION))
    return (bad.writeStream.format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def _newest(rows: DataFrame) -> DataFrame:
    return FX.newest_per_transaction(rows)


def fact_upsert_batch(store: TableStore, layer: str, name: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging clean rows into the stored fact.

    Per key the greatest version wins (null lowest) and the stored row wins ties;
    replaying a batch changes nothing.  Only the days a batch touches are rewritten.
    """
    from kirana.plans.jobs import apply_changes

    def apply(batch: DataFrame, batch_id: int) -> None:
        # quarantined rows go to their own partition per micro-batch: a replay overwrites it
        bad = (batch.filter(F.col("reason").isNotNull())
               .select("transaction_id", "source_system", "reason", VERSION,
                       F.lit(batch_id).cast("long").alias("batch_id")))
        store.append_partition(bad, layer, f"{name}_stream_quarantine", "batch_id")
        clean = _newest(batch.filter(F.col("reason").isNull()).drop("reason"))
        clean = store.replace(clean.select(*S.SALES_COLUMNS), "_work", f"{name}_stream_batch")
        current = store.read(layer, name)
        if current is not None:
            current = current.select(*S.SALES_COLUMNS)
        changes = merge_changes(current, clean, "transaction_id", VERSION, null_version_lowest=True)
        apply_changes(store, current, store.replace(changes, "_work", f"{name}_stream_changes"), layer, name)
    return apply


def start_fact_upsert(rows: DataFrame, dims: dict[str, DataFrame], store: TableStore,
                      checkpoint: str, layer: str = "silver",
                      name: str = "fact_sales") -> StreamingQuery:
    """Merge the clean streamed rows into ``layer.name`` until the files run out."""
    return (classified_stream(rows, dims).writeStream
            .foreachBatch(fact_upsert_batch(store, layer, name))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


STORE_DAY_KEYS = ("source_system", "store_id", "transaction_date")


def store_day_totals(current: DataFrame) -> DataFrame:
    """Revenue and orders per store and day over rows with a store and a time."""
    counted = current.filter(F.col("store_id").isNotNull() & F.col("transaction_ts").isNotNull())
    return (counted.groupBy(*STORE_DAY_KEYS)
            .agg(F.sum("total_amount").alias("revenue"),
                 F.count(F.lit(1)).alias("orders")))


def month_of(day: str) -> Column:
    """First day of the month that a row is stored under; rows without a day share a month of their own."""
    return F.coalesce(F.trunc(day, "month"), F.lit(date(1900, 1, 1)))


def store_daily_batch(store: TableStore, layer: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping the newest version of every streamed sale
    (``<layer>.stream_latest``) and the store-day totals (``<layer>.store_daily_revenue``).

    Both tables are partitioned by month.  Only the months a batch touches -- the old place of
    a replaced version and the new place of the winner -- are rewritten.
    """
    from kirana.plans.jobs import apply_changes

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = _newest(batch.select(*S.SALES_COLUMNS)).withColumn("month", month_of("transaction_date"))
        newest = store.replace(newest, "_work", "store_day_batch")
        latest = store.read(layer, "stream_latest", newest.columns)
        changes = store.replace(merge_changes(latest, newest, "transaction_id", VERSION, null_version_lowest=True),
                                "_work", "store_day_changes")
        # A replayed batch may find its rows stored already while the totals still lack them, so
        # every row's month counts, and old places are kept from the batch's first attempt.
        touched = newest.select("month").unionByName(changes.select("month"))
        saved = store.read("_work", "touched_months")
        if saved is not None:
            touched = touched.unionByName(saved.filter(F.col("batch_id") == batch_id).select("month"))
        touched = store.replace(touched.distinct().withColumn("batch_id", F.lit(batch_id).cast("long")),
                                "_work", "touched_months", durable=True)
        latest = apply_changes(store, latest, changes, layer, "stream_latest", "month")
        months = sorted(r.month for r in touched.collect())
        totals = store_day_totals(latest.filter(F.col("month").isin(months))).withColumn(
            "month", month_of("transaction_date"))
        if store.read(layer, "store_daily_revenue") is None:
            store.replace(totals, layer, "store_daily_revenue", partition_by=["month"], durable=True)
        elif months:
            store.replace_days(totals, layer, "store_daily_revenue", "month", months)
    return apply


def start_store_daily_revenue(rows: DataFrame, store: TableStore, checkpoint: str,
                              layer: str = "gold") -> StreamingQuery:
    return (rows.writeStream.foreachBatch(store_daily_batch(store, layer))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
