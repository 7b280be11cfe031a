"""Declared schemas of the raw source tables and of the conformed star schema.

Raw tables are the exports of the two companies' systems.  The acquirer writes its
own column names and keeps times as text; the acquired company uses other column
names, numeric ids and typed times.  Each entity is conformed to one canonical
``StructType`` before the two sources are unioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DATE = T.DateType()
TS_NTZ = T.TimestampNTZType()
TS = T.TimestampType()
MONEY = T.DecimalType(18, 2)
BOOL = T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACQUIRER = "acquirer"
ACQUIRED = "acquired"
SOURCES = (ACQUIRER, ACQUIRED)

# Declared raw schemas, column order as exported.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "acquirer_customers": struct(
        ("customer_id", STRING), ("first_name", STRING), ("last_name", STRING),
        ("city", STRING), ("state", STRING), ("signup_date", STRING),
        ("loyalty_segment", STRING)),
    "acquired_customers": struct(
        ("cust_no", LONG), ("loyalty_tier", STRING), ("family_name", STRING),
        ("given_name", STRING), ("town", STRING), ("state_name", STRING),
        ("joined_on", DATE)),
    "acquirer_products": struct(
        ("product_id", STRING), ("product_name", STRING), ("category", STRING),
        ("brand", STRING), ("unit_price", MONEY), ("unit_of_measure", STRING)),
    "acquired_products": struct(
        ("sku", LONG), ("item_desc", STRING), ("brand_name", STRING),
        ("item_category", STRING), ("mrp", MONEY), ("uom", STRING)),
    "acquirer_stores": struct(
        ("store_id", STRING), ("store_name", STRING), ("city", STRING),
        ("state", STRING), ("store_type", STRING), ("opened_date", STRING)),
    "acquired_outlets": struct(
        ("outlet_no", LONG), ("outlet_name", STRING), ("outlet_format", STRING),
        ("town", STRING), ("state_name", STRING), ("opened_on", DATE)),
}
_ACQUIRER_TXN = struct(
    ("transaction_id", STRING), ("customer_id", STRING), ("product_id", STRING),
    ("store_id", STRING), ("quantity", INT), ("unit_price", MONEY),
    ("total_amount", MONEY), ("transaction_ts", STRING), ("payment_mode", STRING),
    ("last_updated_ts", STRING))
_ACQUIRED_TXN = struct(
    ("txn_no", LONG), ("txn_time", TS_NTZ), ("outlet_no", LONG), ("cust_no", LONG),
    ("sku", LONG), ("qty", INT), ("price", MONEY), ("amount", MONEY),
    ("pay_type", STRING), ("modified_at", TS_NTZ))
RAW_SCHEMAS.update({
    "acquirer_txn_history": _ACQUIRER_TXN,
    "acquirer_txn_daily": _ACQUIRER_TXN,
    "acquired_txn_history": _ACQUIRED_TXN,
    "acquired_txn_daily": _ACQUIRED_TXN,
})


@dataclass(frozen=True)
class SourceTable:
    """One raw table of the source manifest: which company and entity it holds."""

    table: str
    source_system: str
    entity: str

    @property
    def bronze_table(self) -> str:
        return f"{self.source_system}_{self.entity}"

    @property
    def file_name(self) -> str:
        return f"{self.table}.parquet"


# The source manifest: raw table -> (company, entity).  Bronze names follow the entity.
MANIFEST: tuple[SourceTable, ...] = (
    SourceTable("acquirer_customers", ACQUIRER, "customers"),
    SourceTable("acquired_customers", ACQUIRED, "customers"),
    SourceTable("acquirer_products", ACQUIRER, "products"),
    SourceTable("acquired_products", ACQUIRED, "products"),
    SourceTable("acquirer_stores", ACQUIRER, "stores"),
    SourceTable("acquired_outlets", ACQUIRED, "stores"),
    SourceTable("acquirer_txn_history", ACQUIRER, "sales_historical"),
    SourceTable("acquired_txn_history", ACQUIRED, "sales_historical"),
    SourceTable("acquirer_txn_daily", ACQUIRER, "sales_incremental"),
    SourceTable("acquired_txn_daily", ACQUIRED, "sales_incremental"),
)


def manifest_entry(source_system: str, entity: str) -> SourceTable:
    for entry in MANIFEST:
        if entry.source_system == source_system and entry.entity == entity:
            return entry
    raise KeyError((source_system, entity))


# Conformed (silver) schemas, column order as published.
CUSTOMER = struct(
    ("customer_id", STRING), ("full_name", STRING), ("first_name", STRING),
    ("last_name", STRING), ("city", STRING), ("state", STRING),
    ("signup_date", DATE), ("loyalty_segment", STRING), ("source_system", STRING),
    ("updated_at", TS))
PRODUCT = struct(
    ("product_id", STRING), ("product_name", STRING), ("category", STRING),
    ("brand", STRING), ("unit_price", MONEY), ("unit_of_measure", STRING),
    ("source_system", STRING), ("updated_at", TS))
STORE = struct(
    ("store_id", STRING), ("store_name", STRING), ("city", STRING), ("state", STRING),
    ("store_type", STRING), ("opened_date", DATE), ("source_system", STRING),
    ("updated_at", TS))
SALES = struct(
    ("transaction_id", STRING), ("customer_id", STRING), ("product_id", STRING),
    ("store_id", STRING), ("quantity", INT), ("unit_price", MONEY),
    ("total_amount", MONEY), ("transaction_ts", TS_NTZ), ("payment_mode", STRING),
    ("last_updated_ts", TS_NTZ), ("source_system", STRING), ("transaction_date", DATE))
CALENDAR = struct(
    ("date_key", DATE), ("year", INT), ("quarter", INT), ("month", INT),
    ("month_name", STRING), ("week_of_year", INT), ("day_of_month", INT),
    ("day_name", STRING), ("is_weekend", BOOL), ("fiscal_year", INT))
QUARANTINE = struct(
    ("transaction_id", STRING), ("batch", STRING), ("source_system", STRING),
    ("reason", STRING), ("last_updated_ts", TS_NTZ))

SALES_COLUMNS = tuple(SALES.fieldNames())

# Column order of the wide sales table.
WIDE_COLUMNS = (
    "transaction_id", "transaction_ts", "transaction_date", "year", "quarter", "month",
    "month_name", "day_name", "is_weekend", "fiscal_year", "customer_id",
    "customer_name", "customer_city", "customer_state", "loyalty_segment",
    "product_id", "product_name", "product_category", "product_brand",
    "unit_of_measure", "store_id", "store_name", "store_city", "store_state",
    "store_type", "quantity", "unit_price", "total_amount", "payment_mode",
    "source_system")
