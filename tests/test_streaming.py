"""Micro-batch functions are idempotent: a replayed batch changes nothing."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kirana import schemas as S
from kirana.operators.conform import conform_transactions
from kirana.settings import new_warehouse
from kirana.sources.store import TableStore
from kirana.streaming.daily import daily_stream, fact_upsert_batch, start_store_daily_revenue, store_daily_batch

M = Decimal("10.00")


def batch(spark, rows):
    # made-up daily rows in the acquirer's export layout
    raw = spark.createDataFrame(rows, S.RAW_SCHEMAS["acquirer_txn_daily"])
    return conform_transactions(raw, S.ACQUIRER)


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact_upsert_replay_and_order(spark):
    store = TableStore(spark, new_warehouse(spark, "replay-fact"), register=False)
    apply = fact_upsert_batch(store, "silver", "fact_sales")
    first = batch(spark, [
        ("TX-1", "C", "P", "S", 1, M, M, "2025-01-01 10:00:00", "Card", "2025-01-01 10:00:00"),
        ("TX-2", "C", "P", "S", 2, M, M, "2025-01-02 10:00:00", "UPI", None)])
    second = batch(spark, [
        ("TX-1", "C", "P", "S", 5, M, M, "2024-12-20 10:00:00", "Card", "2025-01-03 10:00:00"),
        ("TX-2", "C", "P", "S", 9, M, M, "2025-01-02 10:00:00", "UPI", "2025-01-02 11:00:00")])
    for i, b in enumerate((first, second)):
        apply(b.withColumn("reason", F.lit(None).cast("string")), i)
    after = snapshot(store.read("silver", "fact_sales").select(*S.SALES_COLUMNS))
    apply(second.withColumn("reason", F.lit(None).cast("string")), 1)
    bad = first.withColumn("reason", F.lit("orphan_store"))
    apply(bad, 2)
    apply(bad, 2)
    assert store.read("silver", "fact_sales_stream_quarantine").count() == 2
    assert snapshot(store.read("silver", "fact_sales").select(*S.SALES_COLUMNS)) == after
    got = {r[0]: (r[4], r[-1]) for r in after}
    # TX-1 moved to its corrected day; TX-2's dated version beat the null one
    assert got == {"TX-1": (5, dt.date(2024, 12, 20)), "TX-2": (9, dt.date(2025, 1, 2))}


def test_store_daily_totals_follow_newest_version(spark):
    store = TableStore(spark, new_warehouse(spark, "replay-store"), register=False)
    apply = store_daily_batch(store, "gold")
    apply(batch(spark, [("TX-1", "C", "P", "S1", 1, M, M, "2025-01-01 10:00:00", "Card",
                         "2025-01-01 10:00:00")]), 0)
    moved = batch(spark, [("TX-1", "C", "P", "S2", 1, M, Decimal("20.00"), "2025-01-02 10:00:00",
                           "Card", "2025-01-02 10:00:00")])
    apply(moved, 1)
    apply(moved, 2)
    totals = {(r.store_id, r.transaction_date): (r.revenue, r.orders)
              for r in store.read("gold", "store_daily_revenue").collect()}
    assert totals == {("S2", dt.date(2025, 1, 2)): (Decimal("20.00"), 1)}


def test_store_daily_batches_leave_other_months_alone(spark):
    store = TableStore(spark, new_warehouse(spark, "store-months"), register=False)
    apply = store_daily_batch(store, "gold")
    sale = lambda k, amount, when, version: (f"TX-{k}", "C", "P", "S", 1, M, Decimal(amount), when, "Card", version)
    files = lambda: {(table, r.month.month, r.file_path) for table in ("stream_latest", "store_daily_revenue")
                     for r in store.read("gold", table).select("month", "_metadata.file_path").collect()}
    apply(batch(spark, [sale(1, "5.00", "2025-01-01 10:00:00", "2025-01-01 10:00:00"),
                        sale(2, "6.00", "2025-02-01 10:00:00", "2025-02-01 10:00:00"),
                        sale(3, "7.00", None, "2025-02-01 10:00:00")]), 0)
    before = files()
    # The sale without a time gets one.
    late = batch(spark, [sale(3, "8.00", "2025-02-01 11:00:00", "2025-02-02 10:00:00"), sale(4, "9.00", None, None)])
    apply(late, 1)
    apply(late, 1)
    assert {f for f in before if f[2].count("month=2025-01-01")} == {f for f in files() if f[2].count("month=2025-01-01")}
    assert not {f for f in before if f[2].count("month=2025-02-01")} & files()
    assert {(r.transaction_date.month, r.revenue, r.orders) for r in store.read("gold", "store_daily_revenue").collect()} == {
        (1, Decimal("5.00"), 1), (2, Decimal("14.00"), 2)}


def test_exports_in_part_files_are_streamed(spark):
    root = new_warehouse(spark, "parts")
    sale = lambda k, day: (f"TX-{k}", "C", "P", "S", 1, M, M, f"2025-01-0{day} 10:00:00", "Card", f"2025-01-0{day} 10:00:00")
    raw = spark.createDataFrame([sale(k, k % 2 + 1) for k in range(6)], S.RAW_SCHEMAS["acquirer_txn_daily"])
    raw.repartition(2).write.parquet(f"{root}/acquirer_txn_daily.parquet")
    store = TableStore(spark, f"{root}/lake", register=False)
    query = start_store_daily_revenue(daily_stream(spark, root), store, f"{root}/checkpoint")
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [6]
    assert {(r.transaction_date.day, r.orders) for r in store.read("gold", "store_daily_revenue").collect()} == {(1, 3), (2, 3)}
