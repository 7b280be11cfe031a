"""Taking back a daily load."""

import random

import pytest

from kirana import schemas as S
from kirana.operators.merge import merge_changes, taken_back
from kirana.plans.jobs import GOLD, SILVER, Lakehouse
from kirana.settings import new_warehouse
from tests.conftest import data_dir

TABLES = [(SILVER, "fact_sales"), (SILVER, "fact_quarantine"), (SILVER, "dim_customer"), (SILVER, "dim_product"),
          (SILVER, "dim_store"), (GOLD, "denormalized_sales"), (GOLD, "monthly_revenue_by_category"),
          (GOLD, "store_performance"), (GOLD, "customer_segment_summary")]


def contents(lake, run_times=True):
    out = {}
    for layer, name in TABLES:
        df = lake.table(layer, name)
        columns = sorted(c for c in df.columns if run_times or c not in ("updated_at", "created_ts"))
        out[name] = sorted(map(str, df.select(*columns).collect()))
    return out


def test_several_loads_are_taken_back_at_once(spark):
    rnd = random.Random(3)
    schema = "id int, version int, value string"
    first = {k: (k, rnd.randrange(5), "first") for k in range(40)}
    table, changes = dict(first), None
    for load in range(1, 4):
        batch = [(k, rnd.randrange(12), f"load {load}") for k in rnd.sample(range(60), 25)]
        made = merge_changes(spark.createDataFrame(list(table.values()), schema), spark.createDataFrame(batch, schema),
                             "id", "version")
        rows = made.collect()
        table.update({r.id: tuple(r)[:3] for r in rows if r.change_type != "update_preimage"})
        made = spark.createDataFrame(rows, made.schema)
        changes = made if changes is None else changes.unionByName(made)
    assert table != first
    undone = taken_back(changes, "id", "version").select("id", "version", "value", "change_type").collect()
    for r in undone:
        if r.change_type == "update_preimage":
            table.pop(r.id, None)
    table.update({r.id: tuple(r)[:3] for r in undone if r.change_type != "update_preimage"})
    assert table == first


def test_all_tables_are_as_before_the_load(spark, monkeypatch):
    root = new_warehouse(spark, "undo")
    lake = Lakehouse(spark, data_dir("sf0.001"), root, min_rows=100)
    lake.backfill()
    before = contents(lake)
    lake.daily_refresh()
    after = contents(lake, run_times=False)
    assert lake.table(SILVER, "fact_changes").count() > 0 and len(after["fact_sales"]) > len(before["fact_sales"])

    without_files = Lakehouse(spark, f"{root}/no-such-folder", root)
    with monkeypatch.context() as stopped:
        stopped.setattr(without_files, "build_wide", lambda: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            without_files.undo_daily_load()
    for _ in range(2):
        fact = without_files.undo_daily_load()
        assert fact.columns == list(S.SALES_COLUMNS) and contents(without_files) == before
    assert without_files.table(SILVER, "fact_changes").count() == 0

    lake.daily_refresh()
    assert contents(lake, run_times=False) == after
