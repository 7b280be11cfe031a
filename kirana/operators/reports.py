"""Report queries over the wide sales table S and the gold KPI tables.

Each report is a ``DataFrame -> DataFrame`` function.  Reports marked "from the KPI
table" read a pre-aggregated gold table, so they never rescan S.  Grand totals for
shares are taken with an unpartitioned window over the already aggregated rows
(a handful of groups), never over S itself.  Sorted outputs end with a key column so
their order is total.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.numeric import exact_half_up, rounded_percent, rounded_ratio
from kirana.operators.kpis import buyers, orders, revenue

def _share_of_total(df: DataFrame, name: str, over: Window | None = None) -> DataFrame:
    total = F.sum("revenue").over(over if over is not None else Window.partitionBy())
    return df.withColumn(name, rounded_percent(F.col("revenue"), total))


# headline and company comparison ---------------------------------------------------
def kpi_summary(sales: DataFrame) -> DataFrame:
    """Orders, buying customers, revenue and average order value per company."""
    agg = sales.groupBy("source_system").agg(orders("total_orders"),
                                             buyers("total_customers"),
                                             revenue().alias("total_revenue"))
    return agg.select("source_system", "total_orders", "total_customers", "total_revenue",
                      rounded_ratio("total_revenue", "total_orders").alias("avg_order_value"))


def scorecard(sales: DataFrame) -> DataFrame:
    """One row, even over no sales: revenue, orders, average order value, buyers."""
    agg = sales.agg(revenue().alias("total_revenue"), orders("total_orders"),
                    buyers("total_customers"))
    return agg.select("total_revenue", "total_orders",
                      rounded_ratio("total_revenue", "total_orders").alias("avg_order_value"),
                      "total_customers")


def revenue_by_source(sales: DataFrame) -> DataFrame:
    return sales.groupBy("source_system").agg(revenue())


def source_revenue_share(sales: DataFrame) -> DataFrame:
    """Each company's revenue and percentage of the total."""
    return _share_of_total(revenue_by_source(sales), "pct_of_total")


def source_comparison_monthly(sales: DataFrame,
                              sources: Sequence[str] = ("acquirer", "acquired")) -> DataFrame:
    """Per month, revenue, orders and average order value of each company side by side.

    Conditional aggregation: one pass, no pivot discovery job, no self-join.
    """
    aggs = []
    for s in sources:
        mine = F.col("source_system") == s
        aggs += [F.sum(F.when(mine, F.col("total_amount"))).alias(f"{s}_revenue"),
                 F.count(F.when(mine, F.col("transaction_id"))).alias(f"{s}_orders")]
    agg = sales.groupBy("year", "month").agg(*aggs)
    cols = ["year", "month"]
    for s in sources:
        cols += [f"{s}_revenue", f"{s}_orders",
                 rounded_ratio(f"{s}_revenue", f"{s}_orders").alias(f"{s}_aov")]
    return agg.select(*cols).orderBy("year", "month")


# time trends -----------------------------------------------------------------------
def revenue_trend(monthly: DataFrame) -> DataFrame:
    """Monthly revenue and units of both companies, in calendar order (KPI table)."""
    return (monthly.groupBy("year", "month", "month_name", "fiscal_year")
            .agg(F.sum("revenue").alias("revenue"),
                 F.sum("units_sold").cast("long").alias("units_sold"))
            .orderBy("year", "month"))


def revenue_trend_by_source(monthly: DataFrame) -> DataFrame:
    """Monthly revenue per company, in calendar order (KPI table)."""
    return (monthly.groupBy("year", "month", "month_name", "source_system")
            .agg(F.sum("revenue").alias("revenue"))
            .orderBy("year", "month", "source_system"))


def revenue_yoy_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue per company against the same month a year earlier.

    The prior year is found with a self-join of the small monthly aggregate on
    (source, year - 1, month), so a missing month gives null rather than the
    previous row.
    """
    monthly = sales.groupBy("source_system", "year", "month").agg(revenue())
    prior = monthly.select("source_system", (F.col("year") + 1).alias("year"), "month",
                           F.col("revenue").alias("prior_year_revenue"))
    joined = monthly.join(prior, ["source_system", "year", "month"], "left")
    change = F.col("revenue") - F.col("prior_year_revenue")
    return (joined.select("source_system", "year", "month", "revenue", "prior_year_revenue",
                          rounded_percent(change, F.col("prior_year_revenue")).alias("yoy_pct"))
            .orderBy("source_system", "year", "month"))


def category_trend(sales: DataFrame, categories: Sequence[str], year: int) -> DataFrame:
    """Monthly revenue of the chosen categories within one calendar year."""
    rows = sales.filter((F.col("year") == year) & F.col("product_category").isin(*categories))
    return (rows.groupBy("year", "month", "month_name", "product_category").agg(revenue())
            .orderBy("month", "product_category"))


def payment_mix_by_source_month(sales: DataFrame) -> DataFrame:
    """Transactions and revenue per company, month and payment mode as stored."""
    return (sales.groupBy("source_system", "year", "month", "payment_mode")
            .agg(F.count(F.lit(1)).alias("txn_count"), revenue()))


def sales_by_weekday_hour(sales: DataFrame) -> DataFrame:
    """Transactions and revenue by weekday name and hour of the written time."""
    return (sales.groupBy("day_name", F.hour("transaction_ts").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("txn_count"), revenue()))


# categories and products -----------------------------------------------------------
def revenue_by_category(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("product_category").agg(revenue())
            .orderBy(F.col("revenue").desc_nulls_last(), "product_category"))


def fiscal_year_category_revenue(sales: DataFrame, fy: int) -> DataFrame:
    """Revenue by category within one April-to-March fiscal year (passed in)."""
    return revenue_by_category(sales.filter(F.col("fiscal_year") == fy))


def filtered_category_sales(sales: DataFrame, year: int, quarter: int, source: str,
                            city: str) -> DataFrame:
    """Revenue by category for one calendar quarter, company and store city."""
    rows = sales.filter((F.col("year") == year) & (F.col("quarter") == quarter)
                        & (F.col("source_system") == source) & (F.col("store_city") == city))
    return revenue_by_category(rows)


def category_mix(sales: DataFrame) -> DataFrame:
    """Revenue per category and its share of the total, largest first."""
    return (_share_of_total(sales.groupBy("product_category").agg(revenue()), "pct_of_total")
            .orderBy(F.col("revenue").desc_nulls_last(), "product_category"))


def category_share_by_source(sales: DataFrame) -> DataFrame:
    """Revenue per category within each company and its share of that company."""
    agg = sales.groupBy("source_system", "product_category").agg(revenue())
    return _share_of_total(agg, "pct_of_source", Window.partitionBy("source_system"))


def top_category_by_basket(sales: DataFrame) -> DataFrame:
    """The category with the greatest revenue per order (rounded); ties alphabetical."""
    agg = sales.groupBy("product_category").agg(revenue(), orders())
    ranked = agg.select("product_category",
                        rounded_ratio("revenue", "order_count").alias("avg_basket_value"),
                        "revenue", "order_count")
    return ranked.orderBy(F.col("avg_basket_value").desc_nulls_last(),
                          F.col("product_category").asc_nulls_last()).limit(1)


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue, with units sold; ties by product_id."""
    agg = (sales.groupBy("product_id", "product_name", "product_category", "product_brand")
           .agg(revenue(), F.sum("quantity").cast("long").alias("units_sold")))
    return (agg.select("product_id", "product_name", "product_category",
                       F.col("product_brand").alias("brand"), "revenue", "units_sold")
            .orderBy(F.col("revenue").desc_nulls_last(), "product_id").limit(k))


# stores and places -----------------------------------------------------------------
def top_stores(performance: DataFrame, k: int = 10) -> DataFrame:
    """Store leaderboard from the store KPI table; ties by lower store_id."""
    return (performance.select("store_id", "store_name", "store_city", "store_type",
                               "source_system", "revenue", "order_count", "avg_basket_value")
            .orderBy(F.col("revenue").desc_nulls_last(), "store_id").limit(k))


def top_stores_in_city(performance: DataFrame, city: str, k: int = 5) -> DataFrame:
    """The k stores of one city (compared exactly) with the highest revenue."""
    return (performance.filter(F.col("store_city") == city)
            .select("store_id", "store_name", "store_type", "source_system", "revenue")
            .orderBy(F.col("revenue").desc_nulls_last(), "store_id").limit(k))


def store_rank_within_city(performance: DataFrame) -> DataFrame:
    """Each store's revenue rank within its city (ties share a rank) and city share."""
    city = Window.partitionBy("store_city")
    ranked = performance.withColumn(
        "city_rank", F.rank().over(city.orderBy(F.col("revenue").desc_nulls_last())))
    return _share_of_total(ranked, "city_share_pct", city).select(
        "store_id", "store_city", "source_system", "revenue",
        F.col("city_rank").cast("int").alias("city_rank"), "city_share_pct")


def revenue_by_city(sales: DataFrame) -> DataFrame:
    """Revenue per store city (where the sale happened), largest first."""
    return (sales.groupBy("store_city").agg(revenue())
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("store_city").asc_nulls_last()))


def store_daily_sales(sales: DataFrame) -> DataFrame:
    """Revenue, orders and units per store and day."""
    return (sales.groupBy("store_id", "transaction_date", "source_system")
            .agg(orders("orders"), F.sum("quantity").cast("long").alias("units"), revenue())
            .select("store_id", "transaction_date", "source_system", "orders", "units",
                    "revenue"))


# payments and time of sale ---------------------------------------------------------
def sales_rollup(sales: DataFrame) -> DataFrame:
    """Revenue, orders and buyers per store, city and company and in all.

    Sales are first added up by store and customer.  One customer may buy in several stores, so among
    a customer's stores the first of each city, of each company and of all is marked.  Counting the
    marks gives the buyers of a level, and no level needs a list of its customers.
    """
    place = ["source_system", "store_city", "store_id"]
    bought = sales.groupBy(*place, "customer_id").agg(F.sum("total_amount").alias("revenue"),
                                                      F.count("transaction_id").alias("orders"))
    before = F.lag(F.struct(*place)).over(Window.partitionBy("customer_id").orderBy(*place))
    in_all = F.col("before").isNull()
    in_company = in_all | ~F.col("before.source_system").eqNullSafe(F.col("source_system"))
    in_city = in_company | ~F.col("before.store_city").eqNullSafe(F.col("store_city"))
    is_buyer = F.col("customer_id").isNotNull()
    marked = bought.withColumn("before", before).select(
        *place, "revenue", "orders", is_buyer.alias("in_store"), (is_buyer & in_city).alias("in_city"),
        (is_buyer & in_company).alias("in_company"), (is_buyer & in_all).alias("in_all"))
    levels = {0: ("store", "in_store"), 1: ("city", "in_city"), 3: ("company", "in_company"), 7: ("total", "in_all")}
    at = lambda values: F.element_at(F.create_map(*[x for level, value in values.items() for x in (F.lit(level), value)]),
                                     F.grouping_id().cast("int"))
    return marked.rollup(*place).agg(
        at({k: F.lit(name) for k, (name, _) in levels.items()}).alias("level"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("orders").alias("orders"),
        at({k: F.count_if(mark) for k, (_, mark) in levels.items()}).alias("customers")).select(
            "level", *place, "revenue", "orders", "customers")


def _store_days(sales: DataFrame) -> DataFrame:
    """Revenue by store and day, with a row for every day from a store's first sale to the last one anywhere."""
    daily = sales.groupBy("store_id", "transaction_date").agg(F.sum("total_amount").alias("revenue"))
    spans = daily.groupBy("store_id").agg(F.min("transaction_date").alias("first"))
    last = sales.agg(F.max("transaction_date")).scalar()
    days = spans.select("store_id", F.explode(F.sequence("first", last)).alias("transaction_date"))
    return days.join(daily, ["store_id", "transaction_date"], "left").select(
        "store_id", F.col("transaction_date").alias("sales_date"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def store_trailing_revenue(sales: DataFrame) -> DataFrame:
    """Each store's revenue by day, and over the 7 and 28 days that end with it.

    Days without sales have rows too, so frames of rows are frames of days.
    """
    line = Window.partitionBy("store_id").orderBy("sales_date")
    return _store_days(sales).withColumns({
        f"revenue_{n}d": F.sum("revenue").over(line.rowsBetween(1 - n, 0)).cast("decimal(28,2)") for n in (7, 28)})


def store_daily_sales_alerts(sales: DataFrame, weeks: int = 26) -> DataFrame:
    """Store-days with revenue outside what the store took on that weekday in the ``weeks`` before.

    A day is judged by earlier days alone, and only once there are ``weeks`` of them, so later sales
    never change an alert that was given.
    """
    before = (Window.partitionBy("store_id", F.weekday("sales_date")).orderBy("sales_date")
              .rowsBetween(-weeks, -1))
    judged = _store_days(sales).withColumns({
        "usual_low": F.min("revenue").over(before), "usual_high": F.max("revenue").over(before),
        "__earlier": F.count("revenue").over(before)}).filter(F.col("__earlier") == weeks)
    alert = (F.when(F.col("revenue") > F.col("usual_high"), "high")
             .when(F.col("revenue") < F.col("usual_low"), "low"))
    return (judged.withColumn("alert", alert).filter("alert is not null")
            .select("store_id", "sales_date", "revenue", "usual_low", "usual_high", "alert"))


def payment_mix(sales: DataFrame) -> DataFrame:
    """Transactions and revenue per payment mode exactly as stored (null included)."""
    return sales.groupBy("payment_mode").agg(F.count(F.lit(1)).alias("txn_count"), revenue())


def weekend_pattern(sales: DataFrame) -> DataFrame:
    """Average transaction value (rounded once, from the exact quotient) and count,
    weekends against weekdays."""
    agg = sales.groupBy("is_weekend").agg(F.sum("total_amount").alias("__sum"),
                                          F.count("total_amount").alias("__n"),
                                          F.count(F.lit(1)).alias("txn_count"))
    return agg.select("is_weekend", rounded_ratio("__sum", "__n").alias("avg_txn_value"),
                      "txn_count")


# customers -------------------------------------------------------------------------
def loyalty_breakdown(segments: DataFrame) -> DataFrame:
    """Revenue and buying customers per segment and company (segment KPI table)."""
    return (segments.select("loyalty_segment", "source_system", "revenue", "customers")
            .orderBy(F.col("loyalty_segment").asc_nulls_last(), "source_system"))


def loyalty_customers_by_city(sales: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Distinct buyers of the chosen tiers per customer city (text as stored)."""
    return (sales.filter(F.col("loyalty_segment").isin(*segments))
            .groupBy("customer_city", "loyalty_segment").agg(buyers("customers")))


def customer_lifetime_summary(sales: DataFrame) -> DataFrame:
    """Per customer: orders, units, revenue, first and last purchase, active days."""
    return (sales.groupBy("customer_id", "source_system")
            .agg(orders("orders"), F.sum("quantity").cast("long").alias("units"), revenue(),
                 F.min("transaction_ts").alias("first_purchase_ts"),
                 F.max("transaction_ts").alias("last_purchase_ts"),
                 F.count_distinct("transaction_date").alias("active_days")))


def new_vs_returning_customers(sales: DataFrame) -> DataFrame:
    """Per company and month: buyers, first-time buyers and returning buyers.

    Sales are first reduced to distinct (customer, month) pairs; each customer's first
    month is the least of those, found with a window over that small set.
    """
    months = sales.select("source_system", "customer_id", "year", "month").distinct()
    first = Window.partitionBy("customer_id")
    first_key = F.min(F.col("year") * 100 + F.col("month")).over(first)
    flagged = months.withColumn("__new", (F.col("year") * 100 + F.col("month")) == first_key)
    agg = (flagged.groupBy("source_system", "year", "month")
           .agg(F.count(F.lit(1)).alias("buyers"), F.count_if("__new").alias("new_customers")))
    return agg.withColumn("returning_customers", F.col("buyers") - F.col("new_customers"))


def _percent_of_count(part: str, whole: Column | str) -> Column:
    """``100 * part / whole`` for two counts, rounded half-up to 2 places."""
    whole = F.col(whole) if isinstance(whole, str) else whole
    return exact_half_up((F.col(part) * 100).cast("decimal(38,0)"), whole.cast("decimal(38,0)"))


def customer_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """How many of the customers who first bought in a month buy again in the months after.

    One row per company of the customer, first month and number of months since.
    """
    months = sales.select("customer_id", F.trunc("transaction_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    active = (months.withColumn("cohort_month", first)
              .join(customers.select("customer_id", "source_system"), "customer_id")
              .groupBy("source_system", "cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("source_system", "cohort_month"))
    return (active.withColumn("cohort_customers", cohort)
            .select("source_system", "cohort_month", "months_since", "cohort_customers", "active_customers",
                    _percent_of_count("active_customers", "cohort_customers").alias("retention_pct")))


def product_affinity(sales: DataFrame) -> DataFrame:
    """Pairs of products bought by the same customers, with the share of buyers of either.

    A customer counts once per product, so a pair list is bounded by the catalogue and not
    by how often someone buys; pairs are summed before they are shuffled.
    """
    bought = sales.select("customer_id", "product_id").distinct()
    buyers_of = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    first = bought.withColumnRenamed("product_id", "product_a")
    second = bought.withColumnRenamed("product_id", "product_b")
    pairs = (first.join(second, "customer_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers")))
    either = F.col("customers_a") + F.col("customers_b") - F.col("customers")
    return (pairs.join(buyers_of.toDF("product_a", "customers_a"), "product_a")
            .join(buyers_of.toDF("product_b", "customers_b"), "product_b")
            .select("product_a", "product_b", "customers", "customers_a", "customers_b",
                    _percent_of_count("customers", either).alias("overlap_pct")))


def shared_product_comparison(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and average price of the products that both companies name alike.

    Case and white space of names don't matter.  Unsold products count as products.
    """
    sold = sales.groupBy("product_id").agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue"))
    name = F.trim(F.regexp_replace(F.lower("product_name"), r"\s+", " "))
    named = (products.select("product_id", "source_system", name.alias("shared_name")).filter("shared_name is not null")
             .join(sold, "product_id", "left"))
    columns, prices = [], []
    for company in ("acquirer", "acquired"):
        own = lambda value: F.when(F.col("source_system") == company, value)
        columns += [F.count(own(F.lit(1))).alias(f"{company}_products"),
                    F.coalesce(F.sum(own(F.col("units"))), F.lit(0)).cast("long").alias(f"{company}_units"),
                    F.coalesce(F.sum(own(F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias(f"{company}_revenue")]
        prices += [f"{company}_products", f"{company}_units", f"{company}_revenue",
                   rounded_ratio(f"{company}_revenue", f"{company}_units").alias(f"{company}_avg_price")]
    return (named.groupBy("shared_name").agg(*columns)
            .filter("acquirer_products > 0 and acquired_products > 0").select("shared_name", *prices))


def dormant_customers(sales: DataFrame, customers: DataFrame, as_of: dt.date,
                      days: int) -> DataFrame:
    """Customers whose latest purchase is before ``as_of - days``, or who never bought."""
    last = sales.groupBy("customer_id").agg(F.max("transaction_date").alias("last_purchase_date"))
    cutoff = F.date_sub(F.lit(as_of), days)
    joined = customers.select("customer_id", "source_system").join(last, "customer_id", "left")
    dormant = joined.filter(F.col("last_purchase_date").isNull()
                            | (F.col("last_purchase_date") < cutoff))
    return dormant.select("customer_id", "source_system", "last_purchase_date",
                          F.datediff(F.lit(as_of), F.col("last_purchase_date"))
                          .cast("int").alias("days_since"))


# load monitoring -------------------------------------------------------------------
def load_audit(fact: DataFrame) -> DataFrame:
    """Fact rows and the latest version time per company."""
    return fact.groupBy("source_system").agg(F.count(F.lit(1)).alias("txn_count"),
                                             F.max("last_updated_ts").alias("latest"))


def fact_high_watermark(fact: DataFrame) -> DataFrame:
    """Exactly one row: the fact's greatest version time (null when empty)."""
    return fact.agg(F.max("last_updated_ts").alias("watermark"))
