"""Seeded synthetic raw tables for both companies, generated by Spark at any scale.

Every value is a function of (seed, column, row id) through a 64-bit hash, so output
does not depend on partitioning or task order and needs no driver-side data; ids are
continuous from ``start_id`` so successive batches never reuse an id.  Tables follow
the declared raw schemas, so they feed the same loads as real exports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana import schemas as S

# Small illustrative value domains for generated rows (invented, not real data).
CITIES = ("Kavalipur", "Tejgarh", "Sonapur", "Mirzaghat", "Dhanvali", "Ratnagiri Nagar")
STATES = ("North Region", "East Region", "South Region", "West Region", "Hill Region",
          "Coast Region")
FIRST_NAMES = ("Asha", "Ravi", "Meera", "Kiran", "Anil", "Sunita", "Farah", "Joseph")
LAST_NAMES = ("Rao", "Iyer", "Khan", "Das", "Pillai", "Mehta", "D'Souza", "Sharma")
CATEGORIES = ("Beverages", "Snacks", "Personal Care", "Home Care", "Staples")
SEGMENTS = ("Bronze", "Silver", "Gold", "Platinum")
STORE_TYPES = ("Supermarket", "Convenience", "Hypermarket")
PAYMENT_MODES = ("Card", "UPI", "Cash", "Wallet")


def _u(seed: int, column: str, n: int | Column) -> Column:
    """A deterministic integer in [0, n) for the current row's ``id``."""
    h = F.xxhash64(F.lit(seed), F.lit(column), F.col("id"))
    return F.pmod(h, n if isinstance(n, Column) else F.lit(n))


def _pick(seed: int, column: str, values: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (_u(seed, column, len(values)) + 1).cast("int"))


def _day(seed: int, column: str, start: dt.date, end: dt.date) -> Column:
    return F.date_add(F.lit(start), _u(seed, column, (end - start).days + 1).cast("int"))


def generate_customers(spark: SparkSession, n: int, source_system: str = S.ACQUIRER,
                       seed: int = 42, start_id: int = 1) -> DataFrame:
    """``n`` customers in the company's raw layout; city decides state."""
    base = spark.range(start_id, start_id + n)
    city_ix = _u(seed, "city", len(CITIES)).cast("int") + 1
    cols = {
        "first": _pick(seed, "first", FIRST_NAMES), "last": _pick(seed, "last", LAST_NAMES),
        "city": F.element_at(F.array(*[F.lit(c) for c in CITIES]), city_ix),
        "state": F.element_at(F.array(*[F.lit(s) for s in STATES]), city_ix),
        "signup": _day(seed, "signup", dt.date(2019, 1, 1), dt.date(2024, 12, 31)),
        "segment": _pick(seed, "segment", SEGMENTS)}
    if source_system == S.ACQUIRER:
        return base.select(F.format_string("CUS-%010d", "id").alias("customer_id"),
                           cols["first"].alias("first_name"), cols["last"].alias("last_name"),
                           cols["city"].alias("city"), cols["state"].alias("state"),
                           F.date_format(cols["signup"], "yyyy-MM-dd").alias("signup_date"),
                           cols["segment"].alias("loyalty_segment"))
    return base.select((F.col("id") + 10 ** 9).alias("cust_no"),
                       cols["segment"].alias("loyalty_tier"), cols["last"].alias("family_name"),
                       cols["first"].alias("given_name"), cols["city"].alias("town"),
                       cols["state"].alias("state_name"), cols["signup"].alias("joined_on"))


def generate_products(spark: SparkSession, n: int, source_system: str = S.ACQUIRER,
                      seed: int = 42, start_id: int = 1) -> DataFrame:
    """``n`` products; brand follows category, price 15.00 to 650.00."""
    base = spark.range(start_id, start_id + n)
    cat_ix = _u(seed, "category", len(CATEGORIES)).cast("int") + 1
    category = F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), cat_ix)
    brand = F.concat(F.split(category, " ")[0], F.lit("Co"))
    name = F.concat_ws(" ", category, F.lit("item"), F.col("id").cast("string"))
    price = ((_u(seed, "price", 63501) + 1500) / 100).cast("decimal(18,2)")
    if source_system == S.ACQUIRER:
        return base.select(F.format_string("PRD-%05d", "id").alias("product_id"),
                           name.alias("product_name"), category.alias("category"),
                           brand.alias("brand"), price.alias("unit_price"),
                           F.lit("EA").alias("unit_of_measure"))
    return base.select((F.col("id") + 8_900_000_000_000).alias("sku"), name.alias("item_desc"),
                       brand.alias("brand_name"), F.upper(category).alias("item_category"),
                       price.alias("mrp"), F.lit("PCS").alias("uom"))


def generate_stores(spark: SparkSession, n: int, source_system: str = S.ACQUIRER,
                    seed: int = 42, start_id: int = 1) -> DataFrame:
    base = spark.range(start_id, start_id + n)
    city_ix = _u(seed, "city", len(CITIES)).cast("int") + 1
    city = F.element_at(F.array(*[F.lit(c) for c in CITIES]), city_ix)
    state = F.element_at(F.array(*[F.lit(s) for s in STATES]), city_ix)
    kind = _pick(seed, "type", STORE_TYPES)
    opened = _day(seed, "opened", dt.date(2015, 1, 1), dt.date(2023, 6, 30))
    name = F.concat_ws("-", F.lit("Store"), city, F.col("id").cast("string"))
    if source_system == S.ACQUIRER:
        return base.select(F.format_string("STR-%04d", "id").alias("store_id"),
                           name.alias("store_name"), city.alias("city"), state.alias("state"),
                           kind.alias("store_type"),
                           F.date_format(opened, "yyyy-MM-dd").alias("opened_date"))
    return base.select((F.col("id") + 70_000).alias("outlet_no"), name.alias("outlet_name"),
                       kind.alias("outlet_format"), city.alias("town"),
                       state.alias("state_name"), opened.alias("opened_on"))


def generate_transactions(spark: SparkSession, n: int, products: DataFrame, n_customers: int,
                          n_stores: int, start: dt.date, end: dt.date,
                          source_system: str = S.ACQUIRER, seed: int = 42,
                          start_id: int = 1) -> DataFrame:
    """``n`` sales with uniform foreign keys into ids 1..n_customers / n_stores and the
    rows of ``products`` (generated by ``generate_products`` with ``start_id`` 1);
    quantity 1-10, amount = quantity x catalogue price, version = sale time."""
    base = spark.range(start_id, start_id + n)
    n_products = products.count()
    seconds = ((end - start).days + 1) * 86400
    ts = F.timestamp_seconds(F.unix_timestamp(F.lit(start).cast("timestamp"))
                             + _u(seed, "ts", seconds)).cast("timestamp_ntz")
    rows = base.select(
        "id", (_u(seed, "customer", n_customers) + 1).alias("c"),
        (_u(seed, "product", n_products) + 1).alias("p"),
        (_u(seed, "store", n_stores) + 1).alias("s"),
        (_u(seed, "qty", 10) + 1).cast("int").alias("q"), ts.alias("ts"),
        _pick(seed, "pay", PAYMENT_MODES).alias("pay"))
    if source_system == S.ACQUIRER:
        price = products.select(F.col("product_id").substr(5, 5).cast("long").alias("p"),
                                F.col("unit_price").alias("price"))
        j = rows.join(price, "p")
        return j.select(
            F.format_string("TX-%012d", "id").alias("transaction_id"),
            F.format_string("CUS-%010d", "c").alias("customer_id"),
            F.format_string("PRD-%05d", "p").alias("product_id"),
            F.format_string("STR-%04d", "s").alias("store_id"), F.col("q").alias("quantity"),
            F.col("price").alias("unit_price"),
            (F.col("q") * F.col("price")).cast("decimal(18,2)").alias("total_amount"),
            F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("transaction_ts"),
            F.col("pay").alias("payment_mode"),
            F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("last_updated_ts"))
    price = products.select((F.col("sku") - 8_900_000_000_000).alias("p"), F.col("mrp").alias("price"))
    j = rows.join(price, "p")
    return j.select(
        (F.col("id") + 5 * 10 ** 11).alias("txn_no"), F.col("ts").alias("txn_time"),
        (F.col("s") + 70_000).alias("outlet_no"), (F.col("c") + 10 ** 9).alias("cust_no"),
        (F.col("p") + 8_900_000_000_000).alias("sku"), F.col("q").alias("qty"),
        F.col("price").alias("price"),
        (F.col("q") * F.col("price")).cast("decimal(18,2)").alias("amount"),
        F.col("pay").alias("pay_type"), F.col("ts").alias("modified_at"))
