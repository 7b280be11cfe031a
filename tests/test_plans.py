"""Physical plans: built-in expressions only, no cartesian products, pruned scans."""

import datetime as dt

from pyspark.sql import functions as F

from kirana.operators.conform import conform_transactions
from kirana.operators.dimensions import date_dimension
from kirana.operators.facts import classify_sales
from kirana.operators.merge import filter_after_watermark
from kirana.operators.reports import kpi_summary
from kirana.operators.star import denormalize_sales
from kirana.plans.model import SalesModel
from kirana.sources.raw import RawTables
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_plan_uses_builtins_and_equi_joins(spark):
    plan = physical(kpi_summary(SalesModel(spark, data_dir("sf0.001"), materialize=False).sales))
    assert not [f for f in FORBIDDEN if f in plan]


def test_watermark_reaches_the_typed_scan(spark):
    raw = RawTables(spark, data_dir("sf0.001")).read("acquired_txn_daily")
    rows = filter_after_watermark(conform_transactions(raw, "acquired"), "last_updated_ts",
                                  dt.datetime(2025, 1, 3))
    plan = physical(rows.select("transaction_id"))
    assert "PushedFilters: [IsNotNull(modified_at), GreaterThan(modified_at," in plan
    assert "ReadSchema: struct<txn_no:bigint,modified_at:timestamp_ntz>" in plan


def test_report_reads_only_needed_columns(spark, tmp_path):
    sales = SalesModel(spark, data_dir("sf0.001")).sales
    sales.write.parquet(str(tmp_path / "s"))
    stored = spark.read.parquet(str(tmp_path / "s"))
    plan = physical(stored.groupBy("payment_mode").agg(F.sum("total_amount")))
    assert "ReadSchema: struct<total_amount:decimal(18,2),payment_mode:string>" in plan


def test_a_report_stores_only_the_columns_it_needs(spark):
    from kirana.plans.model import LOAD_COLUMNS, SalesModel
    wanted = ("year", "quarter", "source_system", "store_city", "product_category", "total_amount")
    model = SalesModel(spark, data_dir("sf0.001"), columns=wanted, whole_dimensions=False)
    for stored in (model.history_classified.drop("reason"), model.daily_classified.drop("reason"), model.fact):
        assert set(stored.columns) == {*LOAD_COLUMNS, "source_system", "total_amount"}
    assert (model.dim_customer.columns, model.dim_store.columns) == (["customer_id"], ["store_id", "city"])
    assert set(wanted) <= set(model.sales.columns)
    lazy = SalesModel(spark, data_dir("sf0.001"), columns=wanted, whole_dimensions=False, materialize=False)
    plan = lazy.history_fact._jdf.queryExecution().executedPlan().toString()
    assert "payment_mode" not in plan and "qty" not in plan and "total_amount" in plan


def test_sales_are_classified_and_widened_without_needless_reads(spark):
    sales = spark.createDataFrame(
        [("T1", "C1", "P", "S", "2024-05-01"), ("T2", None, "P", "S", "2024-05-01"), ("T3", "C9", "P", "S", "2024-05-01"),
         ("C1", None, "P", "S", "2024-05-01"), ("T5", "C1", "P", None, None)],
        "transaction_id string, customer_id string, product_id string, store_id string, day string",
    ).withColumn("transaction_date", F.to_date("day"))
    customers, products, stores = (spark.createDataFrame([(v,)], f"{k} string") for k, v in
                                   (("customer_id", "C1"), ("product_id", "P"), ("store_id", "S")))
    classified = classify_sales(sales, customers, products, stores)
    # a sale without a customer stays so, even where its own id equals a customer's
    assert {r.transaction_id: r.reason for r in classified.collect()} == {
        "T1": None, "T2": "null_key", "T3": "orphan_customer", "C1": "null_key", "T5": "null_key"}
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan(classified)
    calendar = date_dimension(spark, dt.date(2024, 5, 1), dt.date(2024, 5, 2), 4)
    clean = classified.filter("reason is null").localCheckpoint()
    wide, checked = (denormalize_sales(clean, customers, products, stores, calendar, keys_checked=k) for k in (False, True))
    assert wide.collect() == checked.collect() and wide.count() == 1
    assert (plan(wide).count("Join "), plan(checked).count("Join ")) == (4, 1)
