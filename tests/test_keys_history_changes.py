"""Surrogate keys, loyalty history, the change feed, and quarantine over several loads."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kirana import schemas as S
from kirana.operators.history import as_of_join, update_history
from kirana.operators.keys import numbered
from kirana.operators.merge import merge_changes, upsert_newer_wins
from kirana.plans.jobs import SILVER, Lakehouse
from kirana.settings import new_warehouse
from tests.conftest import data_dir


@pytest.mark.parametrize("slot", [7, 100_000])
def test_numbers_have_no_gaps_and_depend_on_rows_alone(spark, slot):
    rows = spark.createDataFrame([(f"c{k}",) for k in range(100)], "id string")
    first = {r.id: r.n for r in numbered(rows, "id", "n", 40, slot).collect()}
    assert sorted(first.values()) == list(range(41, 141))
    assert {r.id: r.n for r in numbered(rows.repartition(7), "id", "n", 40, slot).collect()} == first
    assert numbered(rows.limit(0), "id", "n").count() == 0


def test_customers_keep_their_keys_through_loads(spark):
    root, keys, created = new_warehouse(spark, "keys"), [], []
    for sources in ([S.ACQUIRED], S.SOURCES, S.SOURCES):
        lake = Lakehouse(spark, data_dir("sf0.001"), root, sources=sources)
        lake.land(["customers"])
        stored = lake.build_dimension("customers").collect()
        keys.append({r.customer_id: r.surrogate_key for r in stored})
        created.append({r.customer_id: r.created_ts for r in stored})
        assert None not in keys[-1].values() and len(set(keys[-1].values())) == len(stored)
    assert len(keys[0]) < len(keys[1]) and keys[0].items() <= keys[1].items() and keys[2] == keys[1]
    assert created[0].items() <= created[1].items() and created[2] == created[1] and None not in created[1].values()


def test_periods_have_no_gaps(spark):
    rnd, history, want = random.Random(1), None, {}
    for month in range(1, 9):
        day = dt.date(2024, month, 1)
        shown = {k: rnd.choice(["Gold", "Silver", None]) for k in range(40) if rnd.random() < 0.7}
        export = spark.createDataFrame([(f"c{k}", t) for k, t in shown.items()], "id string, tier string")
        for _ in range(2):
            rows = update_history(history, export, "id", "tier", day).collect()
            history = spark.createDataFrame(rows, "id string, valid_from date, valid_to date, tier string")
        for k, tier in shown.items():
            periods = want.setdefault(f"c{k}", [])
            if not periods or periods[-1][1] != tier:
                periods.append((day, tier))
    found = {}
    for r in sorted(history.collect(), key=lambda r: (r.id, r.valid_from)):
        found.setdefault(r.id, []).append(r)
    assert {k: [(r.valid_from, r.tier) for r in rows] for k, rows in found.items()} == want
    assert all([r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None] for rows in found.values())


def test_latest_version_at_a_time(spark):
    rnd = random.Random(2)
    versions = [(k, day, f"{k}-{day}") for k in range(5) for day in rnd.sample(range(100), 6)] + [(7, 3, None)]
    rows = [(n, rnd.choice([*range(8), None]), rnd.randrange(-5, 110)) for n in range(400)]
    found = as_of_join(spark.createDataFrame(rows, "n int, k int, day int"),
                       spark.createDataFrame(versions, "k int, since int, value string"), "k", "day", "since")
    assert found.columns == ["n", "k", "day", "value"]
    for r in found.collect():
        earlier = [v for v in versions if v[0] == r.k and v[1] <= r.day]
        assert r.value == (max(earlier, key=lambda v: v[1])[2] if earlier else None)


@pytest.mark.parametrize("lowest", [False, True])
def test_changes_turn_the_old_rows_into_the_merged_ones(spark, lowest):
    old = [(k, k % 4 or None, "old") for k in range(20)]
    new = [(k, k % 3 or None, "new") for k in range(10, 30)]
    target, source = (spark.createDataFrame(rows, "id int, version int, value string") for rows in (old, new))
    changes = merge_changes(target, source, "id", "version", lowest).collect()
    left = Counter(old)
    left.subtract(tuple(r[:3]) for r in changes if r.change_type == "update_preimage")
    left.update(tuple(r[:3]) for r in changes if r.change_type != "update_preimage")
    merged = upsert_newer_wins(target, source, "id", "version", lowest).collect()
    assert +left == Counter(map(tuple, merged)) and min(left.values()) >= 0


def test_two_loads_from_one_watermark_keep_all_quarantined_rows(spark):
    raw = new_warehouse(spark, "exports")
    source = data_dir("sf0.001")
    for table in S.RAW_SCHEMAS:
        if table != "acquirer_txn_daily":
            spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{raw}/{table}.parquet")
    daily = spark.read.parquet(f"{source}/acquirer_txn_daily.parquet")
    lake = Lakehouse(spark, raw, new_warehouse(spark, "two-loads"), min_rows=100)
    aside, changes = [], []
    for part in (0, 1, 1):
        daily.filter(F.crc32(F.col("transaction_id").cast("binary")) % 2 == part).write.mode("overwrite").parquet(
            f"{raw}/acquirer_txn_daily.parquet")
        lake.land()
        if not aside:
            lake._dimensions_and_calendar()
            lake.load_history()
        lake.load_increment(since=dt.datetime(2024, 12, 30))
        rows = lambda name: Counter(map(str, lake.table(SILVER, name).drop("load").collect()))
        aside.append(rows("fact_quarantine"))
        changes.append(rows("fact_changes"))
    assert aside[0] < aside[1] == aside[2]
    assert changes[0] < changes[1] == changes[2]


def test_lakes_of_single_companies_stand_apart(spark):
    from kirana.plans.queries import company_lakes
    counts = {(r.lake, r.table_name): r.row_count for r in company_lakes(spark, data_dir("sf0.001")).collect()}
    raw = {e.table: spark.read.parquet(f"{data_dir('sf0.001')}/{e.table}.parquet").count() for e in S.MANIFEST}
    assert {k: n for k, n in counts.items() if k[1].startswith("acqui")} == {
        (e.source_system, e.bronze_table): raw[e.table] for e in S.MANIFEST}
    names = {name for lake, name in counts if lake == S.ACQUIRER and not name.startswith("acqui")}
    assert len(names) == 10 and all(counts[(lake, name)] > 0 for lake in S.SOURCES for name in names)


def test_erased_customers_leave_no_trace_and_others_stay(spark):
    lake = Lakehouse(spark, data_dir("sf0.001"), new_warehouse(spark, "erase"), min_rows=100)
    lake.backfill()
    lake.load_increment()
    lake.record_loyalty(dt.date(2025, 1, 1))
    lake.build_wide()
    tables = {name: (layer, column) for layer, name, column in [
        ("bronze", "acquirer_customers", "customer_id"), ("bronze", "acquired_customers", "cust_no"),
        ("bronze", "acquirer_sales_historical", "customer_id"), ("bronze", "acquired_sales_historical", "cust_no"),
        ("bronze", "acquirer_sales_incremental", "customer_id"), ("bronze", "acquired_sales_incremental", "cust_no"),
        (SILVER, "dim_customer", "customer_id"), (SILVER, "fact_sales", "customer_id"),
        (SILVER, "fact_quarantine", "customer_id"), ("gold", "denormalized_sales", "customer_id")]}
    more = {"fact_changes": (SILVER, "customer_id"), "customer_history": (SILVER, "customer_id")}
    listed = lambda r, column: str(r[column]).endswith("7")
    held = lambda: {n: [r.asDict() for r in lake.table(layer, n).collect()] for n, (layer, _) in {**tables, **more}.items()}
    before = held()
    ids = lake.table(SILVER, "dim_customer").filter("customer_id like '%7'").select("customer_id")
    ids = ids.unionByName(lake.table("bronze", "acquirer_sales_historical").filter("customer_id like '%7'").select("customer_id"))
    ids = ids.unionByName(lake.table("bronze", "acquired_sales_historical").selectExpr("string(cust_no) customer_id").filter("customer_id like '%7'"))
    ids = ids.unionByName(lake.table("bronze", "acquirer_sales_incremental").filter("customer_id like '%7'").select("customer_id"))
    ids = ids.unionByName(lake.table("bronze", "acquired_sales_incremental").selectExpr("string(cust_no) customer_id").filter("customer_id like '%7'"))
    ids = lake.store.replace(ids, "_work", "asked")
    counts = {r.table_name: (r.rows_removed, r.rows_left) for r in lake.erase_customers(ids).collect()}
    after = held()
    for name, (_, column) in {**tables, **more}.items():
        kept = [r for r in before[name] if r[column] is None or not listed(r, column)]
        assert Counter(map(str, after[name])) == Counter(map(str, kept)), name
        if name in tables:
            assert counts[name] == (len(before[name]) - len(kept), len(kept))
    assert lake.table("gold", "store_performance").agg(F.sum("revenue")).first()[0] == sum(
        r["total_amount"] for r in after["denormalized_sales"] if r["total_amount"] is not None)
    assert {r.rows_removed for r in lake.erase_customers(ids).collect()} == {0}


def test_event_counts_do_not_depend_on_batches_or_a_restart(spark):
    from kirana.sources.store import TableStore
    from kirana.streaming.events import event_counts, event_stream, start_event_counts
    events = spark.read.parquet(f"{data_dir('sf0.001')}/events.parquet")
    folder = new_warehouse(spark, "events")
    store = TableStore(spark, f"{folder}/lake", register=False)
    for part in range(3):
        # The newest events come first, so all later ones are late.
        late = F.ntile(3).over(Window.orderBy(F.desc_nulls_last("ts"))) == part + 1
        events.withColumn("late", late).filter("late").drop("late").repartition(2).write.mode("append").parquet(
            f"{folder}/in/events.parquet")
        start_event_counts(event_stream(spark, f"{folder}/in"), store, f"{folder}/progress").awaitTermination()
    found = {(r.hour_start, r.event_type): (r.events, r.late_events) for r in event_counts(store).collect()}
    want = Counter((r.ts.replace(minute=0, second=0, microsecond=0), r.event_type) for r in events.collect() if r.ts)
    assert {k: n for k, (n, _) in found.items()} == want
    assert all(0 <= late <= n for n, late in found.values()) and sum(late for _, late in found.values()) > want.total() / 2
