"""Stopped writes, quarantine of several loads, and tables of others in the catalog."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from kirana.settings import new_warehouse
from kirana.sources.store import NULL_PARTITION, TableStore
from kirana.streaming import daily
from tests.test_streaming import M, batch


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def table(spark, data):
    return spark.createDataFrame(data, "id int, day string")


@pytest.mark.parametrize("days", [None, ["a", "b"]])
def test_next_run_finishes_a_stopped_swap(spark, monkeypatch, days):
    root = new_warehouse(spark, "stopped")
    store = TableStore(spark, root, register=False)
    store.replace(table(spark, [(1, "a"), (2, "b"), (3, "c")]), "silver", "t", partition_by=["day"], durable=True)

    def stop(*args):
        raise KeyboardInterrupt
    change = table(spark, [(4, "a")])
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(store, "_swap", stop)
        if days:
            store.replace_days(change, "silver", "t", "day", days)
        else:
            store.replace(change, "silver", "t", partition_by=["day"], durable=True)
    expected = [(3, "c"), (4, "a")] if days else [(4, "a")]
    for _ in range(2):
        assert rows(TableStore(spark, root, register=False).read("silver", "t").select("id", "day")) == expected


def test_unfinished_copy_is_ignored(spark):
    root = new_warehouse(spark, "partial")
    store = TableStore(spark, root, register=False)
    store.replace(table(spark, [(1, "a")]), "silver", "t", durable=True)
    table(spark, [(2, "b")]).write.parquet(f"{root}/_staging/silver/t/9/rows")
    assert rows(TableStore(spark, root, register=False).read("silver", "t")) == [(1, "a")]


def test_table_of_others_survives(spark):
    layer = f"others_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {layer}")
    table(spark, [(1, "theirs")]).write.saveAsTable(f"{layer}.t")
    TableStore(spark, new_warehouse(spark, "ours")).replace(table(spark, [(2, "ours")]), layer, "t", durable=True)
    assert rows(spark.table(f"{layer}.t")) == [(1, "theirs")]


def test_replayed_batch_catches_up_with_its_totals(spark, monkeypatch):
    store = TableStore(spark, new_warehouse(spark, "replay-totals"), register=False)
    apply = daily.store_daily_batch(store, "gold")
    sale = lambda key, amount, day: (key, "C", "P", "S1", 1, M, Decimal(amount), f"2025-01-0{day} 10:00:00", "Card",
                                     f"2025-01-0{day} 10:00:00")
    apply(batch(spark, [sale("TX-1", "10.00", 1)]), 0)
    second = batch(spark, [sale("TX-1", "5.00", 2), sale("TX-2", "7.00", 2)])

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(daily, "store_day_totals", stop)
        apply(second, 1)
    apply(second, 1)
    totals = {r.transaction_date: (r.revenue, r.orders) for r in store.read("gold", "store_daily_revenue").collect()}
    assert totals == {dt.date(2025, 1, 2): (Decimal("12.00"), 2)}


def test_swap_stopped_between_partitions_goes_on(spark, monkeypatch):
    root = new_warehouse(spark, "half-moved")
    store = TableStore(spark, root, register=False)
    store.replace(table(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d")]), "silver", "t", partition_by=["day"], durable=True)
    move, moved = store._move_in, []

    def move_one(*folders):
        if moved:
            raise KeyboardInterrupt
        moved.append(folders)
        move(*folders)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(store, "_move_in", move_one)
        store.replace_days(table(spark, [(5, "a"), (6, "b")]), "silver", "t", "day", ["a", "b", "c"])
    for _ in range(2):
        again = TableStore(spark, root, register=False)
        assert rows(again.read("silver", "t").select("id", "day")) == [(4, "d"), (5, "a"), (6, "b")]
    # the staged rows themselves became the table; they were not written again
    files, staged = again._files(f"{root}/_staging/silver/t/*/rows/day=*")
    assert len(files.globStatus(staged)) == 0


def test_a_part_of_a_table_becomes_another_table_without_a_copy(spark, monkeypatch):
    root = new_warehouse(spark, "by-part")
    store = TableStore(spark, root, register=False)
    store.replace(table(spark, [(9, "z")]), "silver", "t", partition_by=["day"], durable=True)
    checked = spark.createDataFrame([(1, "a", None), (3, "b", None), (2, "b", None), (4, None, "bad")],
                                    "id int, day string, reason string")
    source = store.replace(checked, "_work", "checked", partition_by=["reason", "day"], sort_by=["id"])
    files = {f.rsplit("/", 1)[1] for f in source.filter("reason is null").inputFiles()}

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(store, "_move_in", stop)
        store.replace_by_part("silver", "t", ("_work", "checked"), f"reason={NULL_PARTITION}")
    again = TableStore(spark, root, register=False)  # the next run goes on with the stopped move
    stored = again.read("silver", "t").select("id", "day")
    assert rows(stored) == [(1, "a"), (2, "b"), (3, "b")]
    assert {f.rsplit("/", 1)[1] for f in stored.inputFiles()} == files
    assert rows(again.read("_work", "checked").select("id", "reason")) == [(4, "bad")]
