"""Named queries over one raw export folder.

Each function takes ``(spark, raw_dir)`` and returns a DataFrame.  Reports read the
lazily assembled sales model (``SalesModel``): the history fact with the daily
increment merged in, flattened with current dimensions into S.  Queries that build
tables run the corresponding ``Lakehouse`` steps into a fresh warehouse inside the
session's shared work folder and return what was stored.  Parameters default to the
values the dashboards use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana import schemas as S
from kirana.operators import analysis as A
from kirana.operators import approx as X
from kirana.operators import reports as R
from kirana.operators.kpis import customer_segment_summary, monthly_revenue_by_category, store_performance
from kirana.operators.percentiles import exact_percentiles
from kirana.operators.profile import profile_table
from kirana.operators.visits import visit_sessions as sessions
from kirana.plans.jobs import GOLD, SILVER, Lakehouse
from kirana.plans.model import SalesModel
from kirana.settings import new_warehouse
from kirana.sources.raw import RawTables

TEST_MIN_ROWS = 1_000


def _model(spark: SparkSession, raw_dir: str, *columns: str, whole_dimensions: bool = True) -> SalesModel:
    return SalesModel(spark, raw_dir, columns=columns or None, whole_dimensions=whole_dimensions)


def _sales(spark: SparkSession, raw_dir: str, *columns: str) -> DataFrame:
    """S with the given columns; no others are read from the raw tables or stored on the way."""
    return _model(spark, raw_dir, *columns, whole_dimensions=False).sales


#: Columns of S that the KPI tables are made of.
MONTHLY_COLUMNS = ("transaction_id", "year", "month", "month_name", "fiscal_year", "customer_id", "product_category",
                   "quantity", "total_amount", "source_system")
STORE_COLUMNS = ("transaction_id", "store_id", "store_name", "store_city", "store_state", "store_type",
                 "total_amount", "source_system")
SEGMENT_COLUMNS = ("customer_id", "loyalty_segment", "total_amount", "source_system")


def _lake(spark: SparkSession, raw_dir: str, label: str, min_rows: int = TEST_MIN_ROWS) -> Lakehouse:
    return Lakehouse(spark, raw_dir, new_warehouse(spark, label), min_rows=min_rows)


# reports over S -------------------------------------------------------------------
def kpi_summary(spark, raw_dir):
    sales = _sales(spark, raw_dir, "transaction_id", "customer_id", "total_amount", "source_system")
    return R.kpi_summary(sales)


def scorecard(spark, raw_dir):
    return R.scorecard(_sales(spark, raw_dir, "transaction_id", "customer_id", "total_amount"))


def revenue_by_source(spark, raw_dir):
    return R.revenue_by_source(_sales(spark, raw_dir, "total_amount", "source_system"))


def source_revenue_share(spark, raw_dir):
    return R.source_revenue_share(_sales(spark, raw_dir, "total_amount", "source_system"))


def source_comparison_monthly(spark, raw_dir):
    sales = _sales(spark, raw_dir, "transaction_id", "year", "month", "total_amount", "source_system")
    return R.source_comparison_monthly(sales)


def revenue_yoy_growth(spark, raw_dir):
    return R.revenue_yoy_growth(_sales(spark, raw_dir, "year", "month", "total_amount", "source_system"))


def category_trend(spark, raw_dir, categories: Sequence[str] = ("Beverages", "Snacks"),
                   year: int = 2024):
    sales = _sales(spark, raw_dir, "year", "month", "month_name", "product_category", "total_amount")
    return R.category_trend(sales, categories, year)


def payment_mix_by_source_month(spark, raw_dir):
    sales = _sales(spark, raw_dir, "year", "month", "total_amount", "payment_mode", "source_system")
    return R.payment_mix_by_source_month(sales)


def sales_by_weekday_hour(spark, raw_dir):
    return R.sales_by_weekday_hour(_sales(spark, raw_dir, "transaction_ts", "day_name", "total_amount"))


def revenue_by_category(spark, raw_dir):
    return R.revenue_by_category(_sales(spark, raw_dir, "product_category", "total_amount"))


def fiscal_year_category_revenue(spark, raw_dir, fy: int = 2024):
    sales = _sales(spark, raw_dir, "fiscal_year", "product_category", "total_amount")
    return R.fiscal_year_category_revenue(sales, fy)


def filtered_category_sales(spark, raw_dir, year: int = 2024, quarter: int = 4,
                            source: str = "acquired", city: str = "Kavalipur"):
    sales = _sales(spark, raw_dir, "year", "quarter", "source_system", "store_city", "product_category",
                    "total_amount")
    return R.filtered_category_sales(sales, year, quarter, source, city)


def category_mix(spark, raw_dir):
    return R.category_mix(_sales(spark, raw_dir, "product_category", "total_amount"))


def category_share_by_source(spark, raw_dir):
    sales = _sales(spark, raw_dir, "product_category", "total_amount", "source_system")
    return R.category_share_by_source(sales)


def top_category_by_basket(spark, raw_dir):
    sales = _sales(spark, raw_dir, "transaction_id", "product_category", "total_amount")
    return R.top_category_by_basket(sales)


def top_products(spark, raw_dir, k: int = 10):
    sales = _sales(spark, raw_dir, "product_id", "product_name", "product_category", "product_brand",
                    "quantity", "total_amount")
    return R.top_products(sales, k)


def revenue_by_city(spark, raw_dir):
    return R.revenue_by_city(_sales(spark, raw_dir, "store_city", "total_amount"))


def store_daily_sales(spark, raw_dir):
    sales = _sales(spark, raw_dir, "source_system", "store_id", "transaction_date", "quantity", "total_amount")
    return R.store_daily_sales(sales)


def payment_mix(spark, raw_dir):
    return R.payment_mix(_sales(spark, raw_dir, "total_amount", "payment_mode"))


def customer_cohort_retention(spark, raw_dir):
    m = _model(spark, raw_dir, "transaction_date", "customer_id")
    return R.customer_cohort_retention(m.sales, m.dim_customer)


def product_affinity(spark, raw_dir):
    return R.product_affinity(_sales(spark, raw_dir, "customer_id", "product_id"))


def shared_product_comparison(spark, raw_dir):
    m = _model(spark, raw_dir, "product_id", "quantity", "total_amount")
    return R.shared_product_comparison(m.sales, m.dim_product)


def sales_rollup(spark, raw_dir):
    return R.sales_rollup(_sales(spark, raw_dir, "source_system", "store_city", "store_id", "transaction_id",
                                 "customer_id", "total_amount"))


def store_trailing_revenue(spark, raw_dir):
    return R.store_trailing_revenue(_sales(spark, raw_dir, "store_id", "transaction_date", "total_amount"))


def store_daily_sales_alerts(spark, raw_dir, weeks: int = 26):
    return R.store_daily_sales_alerts(_sales(spark, raw_dir, "store_id", "transaction_date", "total_amount"), weeks)


def visit_sessions(spark, raw_dir, gap: str = "6 hours"):
    return sessions(spark.read.parquet(f"{raw_dir}/events.parquet"), gap)


def weekend_pattern(spark, raw_dir):
    return R.weekend_pattern(_sales(spark, raw_dir, "is_weekend", "total_amount"))


def loyalty_customers_by_city(spark, raw_dir, segments: Sequence[str] = ("Gold", "Platinum")):
    sales = _sales(spark, raw_dir, "customer_id", "customer_city", "loyalty_segment")
    return R.loyalty_customers_by_city(sales, segments)


def customer_lifetime_summary(spark, raw_dir):
    sales = _sales(spark, raw_dir, "transaction_id", "transaction_ts", "transaction_date", "customer_id",
                    "quantity", "total_amount", "source_system")
    return R.customer_lifetime_summary(sales)


def new_vs_returning_customers(spark, raw_dir):
    sales = _sales(spark, raw_dir, "transaction_date", "year", "month", "customer_id", "source_system")
    return R.new_vs_returning_customers(sales)


def dormant_customers(spark, raw_dir, as_of: dt.date = dt.date(2025, 1, 8), days: int = 180):
    m = _model(spark, raw_dir, "transaction_date", "customer_id")
    return R.dormant_customers(m.sales, m.dim_customer, as_of, days)


# reports over the KPI tables --------------------------------------------------------
def revenue_trend(spark, raw_dir):
    return R.revenue_trend(monthly_revenue_by_category(_sales(spark, raw_dir, *MONTHLY_COLUMNS)))


def revenue_trend_by_source(spark, raw_dir):
    return R.revenue_trend_by_source(monthly_revenue_by_category(_sales(spark, raw_dir, *MONTHLY_COLUMNS)))


def top_stores(spark, raw_dir, k: int = 10):
    return R.top_stores(store_performance(_sales(spark, raw_dir, *STORE_COLUMNS)), k)


def top_stores_in_city(spark, raw_dir, city: str = "Kavalipur", k: int = 5):
    return R.top_stores_in_city(store_performance(_sales(spark, raw_dir, *STORE_COLUMNS)), city, k)


def store_rank_within_city(spark, raw_dir):
    return R.store_rank_within_city(store_performance(_sales(spark, raw_dir, *STORE_COLUMNS)))


def loyalty_breakdown(spark, raw_dir):
    return R.loyalty_breakdown(customer_segment_summary(_sales(spark, raw_dir, *SEGMENT_COLUMNS)))


# load monitoring ------------------------------------------------------------------
def load_audit(spark, raw_dir):
    return R.load_audit(_model(spark, raw_dir, "source_system", whole_dimensions=False).fact)


def fact_high_watermark(spark, raw_dir):
    return R.fact_high_watermark(_model(spark, raw_dir, "last_updated_ts", whole_dimensions=False).history_fact)


def fact_history_gate_report(spark, raw_dir, min_rows: int = TEST_MIN_ROWS):
    m = _model(spark, raw_dir)
    dims = {"customer_id": m.dim_customer, "product_id": m.dim_product,
            "store_id": m.dim_store}
    return A.fact_gate_report(m.history_newest, dims, min_rows)


def quarantine_invalid_transactions(spark, raw_dir):
    m = _model(spark, raw_dir)
    return m.history_quarantine.unionByName(m.daily_quarantine)


def orphan_key_report(spark, raw_dir):
    m = _model(spark, raw_dir)
    rows = m.history_rows.unionByName(m.daily_rows)
    return A.orphan_key_report(rows, {"customer_id": m.dim_customer,
                                      "product_id": m.dim_product, "store_id": m.dim_store})


def revenue_reconciliation(spark, raw_dir):
    m = _model(spark, raw_dir)
    return A.revenue_reconciliation(m.fact, m.sales, m.monthly, m.store_performance, m.segments)


def schema_drift_check(spark, raw_dir):
    m = _model(spark, raw_dir)
    tables = {e.table: m.raw.read_unchecked(e.table) for e in S.MANIFEST}
    return A.schema_drift_report(spark, tables, m.raw.schemas)


def profile_raw_sources(spark, raw_dir):
    """Every column of every raw table of both companies: nulls, blanks, distinct values and range."""
    raw = RawTables(spark, raw_dir)
    return reduce(DataFrame.unionByName, [profile_table(raw.read_unchecked(entry.table), entry.table)
                                          for entry in S.MANIFEST])


def duplicate_transaction_report(spark, raw_dir):
    m = _model(spark, raw_dir)
    parts = []
    for e in S.MANIFEST:
        if not e.entity.startswith("sales"):
            continue
        id_col = "transaction_id" if e.source_system == S.ACQUIRER else "txn_no"
        batch = "history" if e.entity == "sales_historical" else "daily"
        parts.append(A.duplicate_ids(m.raw.read(e.table), id_col, e.source_system, batch))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_dedup_conflicts(spark, raw_dir):
    m = _model(spark, raw_dir)
    a = A.record_conflicts(m.raw.read("acquirer_customers"), F.col("customer_id"), S.ACQUIRER)
    b = A.record_conflicts(m.raw.read("acquired_customers"), F.col("cust_no").cast("string"),
                           S.ACQUIRED)
    return a.unionByName(b)


def price_consistency_report(spark, raw_dir):
    m = _model(spark, raw_dir)
    return A.price_consistency(m.fact, m.dim_product)


def increment_accounting(spark, raw_dir):
    m = _model(spark, raw_dir)
    return A.increment_accounting(m.daily_rows, m.daily_after_watermark, m.daily_newest,
                                  m.daily_classified, m.history_fact)


def late_arrival_report(spark, raw_dir):
    m = _model(spark, raw_dir)
    return A.late_arrivals(m.daily_rows, m.history_fact, m.watermark)


def correction_impact(spark, raw_dir):
    m = _model(spark, raw_dir)
    return A.correction_impact(m.history_fact, m.daily_clean)


# approximate ----------------------------------------------------------------------
def approx_monthly_unique_customers(spark, raw_dir):
    sales = _sales(spark, raw_dir, "transaction_date", "year", "month", "customer_id", "source_system")
    return X.approx_monthly_unique_customers(sales)


def approx_basket_value_quantiles(spark, raw_dir):
    return X.approx_value_quantiles(_sales(spark, raw_dir, "total_amount", "source_system"))


def exact_basket_percentiles(spark, raw_dir, percents: Sequence[int] = (50, 90, 99)):
    return exact_percentiles(_sales(spark, raw_dir, "source_system", "total_amount"), "source_system", "total_amount",
                             percents)


def approx_top_products(spark, raw_dir, share: float = 0.01):
    return X.heavy_hitters(_sales(spark, raw_dir, "product_id"), "product_id", share)


# table builds (write into a fresh warehouse) ----------------------------------------
def land_raw_sources(spark, raw_dir):
    return _lake(spark, raw_dir, "land").land()


def _dimension(spark, raw_dir, entity):
    lake = _lake(spark, raw_dir, entity)
    lake.land()
    return lake.build_dimension(entity)


def build_dim_customer(spark, raw_dir):
    return _dimension(spark, raw_dir, "customers").select(*S.CUSTOMER.names)


def customer_surrogate_keys(spark, raw_dir):
    """Every customer's key, and the key after a first load that only had the acquirer's customers."""
    root = new_warehouse(spark, "keys")
    keys = []
    for sources in ([S.ACQUIRER], S.SOURCES):
        lake = Lakehouse(spark, raw_dir, root, sources=sources)
        lake.land(["customers"])
        keys.append(lake.store.replace(lake.build_dimension("customers").select("customer_id", "surrogate_key"),
                                       "_work", f"keys_{len(sources)}"))
    return keys[1].join(keys[0].withColumnRenamed("surrogate_key", "first_load_key"), "customer_id", "left")


def company_lakes(spark, raw_dir, min_rows: int = 100):
    """Rows of every table in the lakes of the two companies, which stand apart in one catalog."""
    lakes = [Lakehouse(spark, raw_dir, new_warehouse(spark, company), min_rows=min_rows, catalog_prefix=f"{company}_",
                       sources=[company]) for company in S.SOURCES]
    for lake in lakes:
        lake.backfill()
    first, second = (lake.catalog_counts().select(F.lit(lake.sources[0]).alias("lake"), "table_name", "row_count")
                     for lake in lakes)
    return first.unionByName(second)


def build_dim_product(spark, raw_dir):
    return _dimension(spark, raw_dir, "products")


def build_dim_store(spark, raw_dir):
    return _dimension(spark, raw_dir, "stores")


def _history_loaded(spark, raw_dir, label, min_rows=TEST_MIN_ROWS) -> Lakehouse:
    lake = _lake(spark, raw_dir, label, min_rows)
    lake.land()
    lake._dimensions_and_calendar()
    lake.load_history()
    return lake


def load_fact_history(spark, raw_dir, min_rows: int = TEST_MIN_ROWS):
    lake = _history_loaded(spark, raw_dir, "history", min_rows)
    return lake.table(SILVER, "fact_sales").select(*S.SALES_COLUMNS)


def load_fact_increment(spark, raw_dir):
    lake = _history_loaded(spark, raw_dir, "increment")
    lake.load_increment()
    return lake.table(SILVER, "fact_sales").select(*S.SALES_COLUMNS)


def fact_change_feed(spark, raw_dir):
    """Every sale that the daily load inserts into the stored history or replaces there."""
    lake = _history_loaded(spark, raw_dir, "changes")
    lake.load_increment()
    columns = ["transaction_id", "change_type", *S.SALES_COLUMNS[1:]]
    feed = lake.table(SILVER, "fact_changes")
    return feed.select(*columns) if feed is not None else spark.createDataFrame(
        [], S.SALES).withColumn("change_type", F.lit("insert")).select(*columns)


def _refreshed(spark, raw_dir, label) -> Lakehouse:
    lake = _history_loaded(spark, raw_dir, label)
    lake.load_increment()
    lake.build_wide()
    return lake


def recover_late_sales(spark, raw_dir, from_ts: dt.datetime = dt.datetime(2024, 12, 22)):
    """The fact after a second daily load from ``from_ts``, which brings in late sales that the
    fact's own watermark dropped; gold is rebuilt from it."""
    lake = _history_loaded(spark, raw_dir, "late")
    lake.load_increment()
    lake.load_increment(since=from_ts)
    lake.build_wide()
    lake.build_kpis()
    return lake.table(SILVER, "fact_sales").select(*S.SALES_COLUMNS)


def build_denormalized_sales(spark, raw_dir):
    return _refreshed(spark, raw_dir, "wide").table(GOLD, "denormalized_sales").select(*S.WIDE_COLUMNS)


def _kpi(spark, raw_dir, name):
    lake = _refreshed(spark, raw_dir, name)
    return lake.build_kpis()[name]


def build_monthly_revenue_by_category(spark, raw_dir):
    return _kpi(spark, raw_dir, "monthly_revenue_by_category")


def build_store_performance(spark, raw_dir):
    return _kpi(spark, raw_dir, "store_performance")


def build_customer_segment_summary(spark, raw_dir):
    return _kpi(spark, raw_dir, "customer_segment_summary")


def backfill_lakehouse(spark, raw_dir, min_rows: int = TEST_MIN_ROWS):
    return _lake(spark, raw_dir, "backfill", min_rows).backfill()


def daily_refresh(spark, raw_dir, min_rows: int = TEST_MIN_ROWS):
    lake = _lake(spark, raw_dir, "refresh", min_rows)
    lake.backfill()
    return lake.daily_refresh()


def undo_daily_load(spark, raw_dir):
    """The fact after a daily refresh was taken back."""
    lake = _lake(spark, raw_dir, "undo")
    lake.backfill()
    lake.daily_refresh()
    return lake.undo_daily_load()


def erase_customers(spark, raw_dir, suffix: str = "07"):
    """What is removed and left when the customers whose id ends in ``suffix`` ask to be erased."""
    lake = _lake(spark, raw_dir, "erase")
    lake.backfill()
    lake.daily_refresh()
    return lake.erase_customers(lake.table(SILVER, "dim_customer").filter(F.col("customer_id").endswith(suffix)))


def refresh_gold_touched_months(spark, raw_dir):
    lake = _lake(spark, raw_dir, "touched")
    lake.backfill()
    lake.land()
    lake._dimensions_and_calendar()
    lake.load_increment()
    return lake.refresh_monthly_touched()


# streams (run to exhaustion with an available-now trigger) --------------------------
def _dims_of(model: SalesModel) -> dict[str, DataFrame]:
    return {"customer_id": model.dim_customer, "product_id": model.dim_product,
            "store_id": model.dim_store}


def stream_fact_upsert(spark, raw_dir):
    from kirana.streaming.daily import daily_stream, start_fact_upsert
    lake = _history_loaded(spark, raw_dir, "stream-fact")
    c, p, s = lake._dims()
    dims = {"customer_id": c, "product_id": p, "store_id": s}
    query = start_fact_upsert(daily_stream(spark, raw_dir), dims, lake.store,
                              f"{lake.store.root}/_checkpoints/fact_upsert")
    query.awaitTermination()
    return lake.table(SILVER, "fact_sales").select(*S.SALES_COLUMNS)


def stream_quarantine(spark, raw_dir):
    from kirana.streaming.daily import daily_stream, start_quarantine
    root = new_warehouse(spark, "stream-quarantine")
    query = start_quarantine(daily_stream(spark, raw_dir), _dims_of(_model(spark, raw_dir)),
                             f"{root}/silver/stream_quarantine", f"{root}/_checkpoints/quarantine")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/silver/stream_quarantine")


def stream_event_counts(spark, raw_dir, delay: str = "1 hour"):
    from kirana.sources.store import TableStore
    from kirana.streaming.events import event_counts, event_stream, start_event_counts
    store = TableStore(spark, new_warehouse(spark, "stream-events"), register=False)
    start_event_counts(event_stream(spark, raw_dir), store, f"{store.root}/_checkpoints/events", delay).awaitTermination()
    return event_counts(store)


def stream_store_daily_revenue(spark, raw_dir):
    from kirana.sources.store import TableStore
    from kirana.streaming.daily import daily_stream, start_store_daily_revenue
    store = TableStore(spark, new_warehouse(spark, "stream-store-daily"), register=False)
    query = start_store_daily_revenue(daily_stream(spark, raw_dir), store,
                                      f"{store.root}/_checkpoints/store_daily")
    query.awaitTermination()
    return store.read(GOLD, "store_daily_revenue").select(
        "source_system", "store_id", "transaction_date", "revenue", "orders")
