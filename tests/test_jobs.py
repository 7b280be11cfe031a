"""The stored lakehouse: backfill, daily refresh, reruns, gates and streams."""

import pytest
from pyspark.sql import functions as F

from kirana import schemas as S
from kirana.operators.kpis import monthly_revenue_by_category
from kirana.operators.quality import DataQualityError
from kirana.plans.jobs import GOLD, SILVER, Lakehouse
from kirana.plans.model import SalesModel
from kirana.settings import new_warehouse
from tests.conftest import data_dir

RAW = "sf0.001"


def rows(df, drop=()):
    keep = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*keep).collect())


@pytest.fixture(scope="module")
def lake(spark):
    lake = Lakehouse(spark, data_dir(RAW), new_warehouse(spark, "test"), min_rows=100)
    lake.backfill().collect()
    lake.daily_refresh().collect()
    return lake


def test_stored_fact_equals_model(spark, lake):
    model = SalesModel(spark, data_dir(RAW))
    stored = lake.table(SILVER, "fact_sales").select(*S.SALES_COLUMNS)
    assert rows(stored) == rows(model.fact)
    assert stored.groupBy("transaction_id").count().filter("count > 1").count() == 0


def test_rerun_changes_only_run_times(spark, lake):
    before = {n: rows(lake.table(GOLD, n)) for n in
              ("denormalized_sales", "monthly_revenue_by_category", "store_performance")}
    fact_before = rows(lake.table(SILVER, "fact_sales"))
    dim_before = rows(lake.table(SILVER, "dim_customer"), drop=["updated_at"])
    lake.daily_refresh().collect()
    assert rows(lake.table(SILVER, "fact_sales")) == fact_before
    assert rows(lake.table(SILVER, "dim_customer"), drop=["updated_at"]) == dim_before
    for n, r in before.items():
        assert rows(lake.table(GOLD, n)) == r


def test_descriptions_survive(spark, lake):
    wide = lake.table(GOLD, "denormalized_sales")
    assert "'" in wide.schema["customer_name"].metadata["comment"]
    assert "It's" in spark.catalog.getTable("gold.denormalized_sales").description


def test_failed_gate_writes_nothing(spark):
    lake = Lakehouse(spark, data_dir(RAW), new_warehouse(spark, "gate"), min_rows=10**9)
    lake.land()
    for entity in ("customers", "products", "stores"):
        lake.build_dimension(entity)
    lake.build_calendar()
    with pytest.raises(DataQualityError, match="min_rows"):
        lake.load_history()
    assert lake.table(SILVER, "fact_sales") is None


def test_touched_month_refresh_matches_full_rebuild(spark):
    lake = Lakehouse(spark, data_dir(RAW), new_warehouse(spark, "touched"), min_rows=100)
    lake.backfill().collect()
    lake.load_increment()
    fresh = lake.refresh_monthly_touched()
    lake.build_wide()
    full = monthly_revenue_by_category(lake.table(GOLD, "denormalized_sales"))
    assert rows(lake.table(GOLD, "monthly_revenue_by_category")) == rows(full)
    keys = [y * 100 + m for y, m in lake.touched_months()]
    assert rows(fresh) == rows(full.filter((F.col("year") * 100 + F.col("month")).isin(keys)))


def test_stream_restart_neither_loses_nor_repeats(spark):
    from kirana.streaming.daily import daily_stream, start_quarantine
    model = SalesModel(spark, data_dir(RAW))
    dims = {"customer_id": model.dim_customer, "product_id": model.dim_product,
            "store_id": model.dim_store}
    root = new_warehouse(spark, "stream-test")
    for _ in range(2):
        start_quarantine(daily_stream(spark, data_dir(RAW)), dims, f"{root}/q",
                         f"{root}/ck").awaitTermination()
    out = spark.read.parquet(f"{root}/q")
    expected = model.classify(model.daily_rows).filter("reason is not null")
    assert out.count() == expected.count()


def test_views_are_published(spark, lake):
    views = lake.publish_views()
    assert spark.table("v_kpi_summary").count() == 2
    assert set(views) == {"v_kpi_summary", "v_revenue_trend", "v_top_products", "v_category_mix"}
