"""Generated raw tables round-trip through the model exactly."""

import datetime as dt

from pyspark.sql import functions as F

from kirana import schemas as S
from kirana.operators.reports import kpi_summary
from kirana.plans.model import SalesModel
from kirana.sources import synthetic as G


def _write(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_generated_tables_match_schemas_and_load(spark, tmp_path):
    folder = str(tmp_path)
    counts = {}
    for src in S.SOURCES:
        n_c, n_p, n_s = (300, 40, 8) if src == S.ACQUIRER else (100, 25, 4)
        products = G.generate_products(spark, n_p, src)
        tables = {
            "customers": G.generate_customers(spark, n_c, src),
            "products": products, "stores": G.generate_stores(spark, n_s, src),
            "sales_historical": G.generate_transactions(
                spark, 2000, products, n_c, n_s, dt.date(2023, 1, 1), dt.date(2024, 12, 31), src),
            "sales_incremental": G.generate_transactions(
                spark, 200, products, n_c, n_s, dt.date(2025, 1, 1), dt.date(2025, 1, 7), src,
                start_id=2001)}
        for entity, df in tables.items():
            table = S.manifest_entry(src, entity).table
            assert [(f.name, f.dataType) for f in df.schema] == \
                [(f.name, f.dataType) for f in S.RAW_SCHEMAS[table]]
            _write(df, folder, table)
        counts[src] = 2200
    model = SalesModel(spark, folder)
    assert model.history_quarantine.count() == 0 and model.daily_quarantine.count() == 0
    got = {r.source_system: r.total_orders for r in kpi_summary(model.sales).collect()}
    assert got == counts
    # amounts are quantity x catalogue price and generation is repeatable
    assert model.sales.filter(F.col("total_amount") != F.col("quantity") * F.col("unit_price")).count() == 0
    again = G.generate_customers(spark, 300).exceptAll(G.generate_customers(spark, 300))
    assert again.count() == 0
