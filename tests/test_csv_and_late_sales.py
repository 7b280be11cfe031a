"""CSV exports, several lakes in one catalog, and daily loads from an earlier watermark."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kirana import schemas as S
from kirana.plans.jobs import SILVER, Lakehouse
from kirana.settings import new_warehouse
from kirana.sources.raw import CSV_OPTIONS, RawTables, SchemaMismatchError
from kirana.sources.store import TableStore
from tests.conftest import data_dir

PRODUCTS = S.RAW_SCHEMAS["acquirer_products"]


def test_csv_keeps_texts_and_finds_columns_by_name(spark):
    # Made up for the test: names with everything that CSV could spoil.
    names = ["", None, "  padded ", 'say "hi", twice', "two\nlines", "back\\slash\\", "NULL", "é ’"]
    rows = [(f"P{k}", name, "Snacks", None, Decimal("1.50"), "EA") for k, name in enumerate(names)]
    given = spark.createDataFrame(rows, "product_id string, product_name string, category string, brand string, "
                                        "unit_price decimal(18,2), unit_of_measure string").select(*PRODUCTS.names)
    folder = new_warehouse(spark, "csv-texts")
    given.select(*sorted(given.columns)).write.csv(f"{folder}/acquirer_products.csv", **CSV_OPTIONS)
    back = RawTables(spark, folder, file_format="csv").read("acquirer_products").select(*PRODUCTS.names)
    assert back.dtypes == given.dtypes
    assert sorted(back.collect(), key=lambda r: r.product_id) == given.orderBy("product_id").collect()

    given.drop("category").write.csv(f"{folder}/less/acquirer_products.csv", **CSV_OPTIONS)
    with pytest.raises(SchemaMismatchError, match="category"):
        RawTables(spark, f"{folder}/less", file_format="csv").read("acquirer_products")


def test_lakes_share_a_catalog_by_prefix(spark):
    layer = f"l{uuid.uuid4().hex[:8]}"
    for prefix in ("north_", "south_"):
        store = TableStore(spark, new_warehouse(spark, prefix), catalog_prefix=prefix)
        store.replace(spark.createDataFrame([(prefix,)], "lake string"), layer, "t")
    assert [spark.table(f"{p}{layer}.t").first().lake for p in ("north_", "south_")] == ["north_", "south_"]


def test_earlier_watermark_recovers_late_sales(spark):
    lake = Lakehouse(spark, data_dir("sf0.001"), new_warehouse(spark, "late"), min_rows=100)
    lake.backfill()
    lake.load_increment()
    fact = lambda: {r.transaction_id: r for r in lake.table(SILVER, "fact_sales").select(*S.SALES_COLUMNS).collect()}
    before, months = fact(), set(lake.touched_months())
    aside = lake.table(SILVER, "fact_quarantine").count()
    since = dt.datetime(2024, 12, 22)
    lake.load_increment(since=since)
    after = fact()
    late = after.keys() - before.keys()
    assert late and before.keys() <= after.keys()
    assert all(after[k].last_updated_ts > since for k in late)
    assert all(after[k] == row or after[k].last_updated_ts > row.last_updated_ts for k, row in before.items())
    assert lake.table(SILVER, "fact_quarantine").count() >= aside
    assert months | {(2024, 12)} <= set(lake.touched_months())
    lake.load_increment(since=since)
    assert fact() == after
    lake.build_wide()
    lake.build_kpis()
    assert lake.table("gold", "store_performance").agg(F.sum("revenue")).first()[0] == sum(
        r.total_amount for r in after.values() if r.total_amount is not None)
