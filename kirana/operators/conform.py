"""Conforming source rows to one schema, unioning sources and deduplicating.

Each company exports the same entities under its own column names and types.  A
conform spec maps every canonical column to its source column and, where the source
holds text, to a strict parser; the result has exactly the canonical columns in order,
so ``unionByName`` of the sources is well-typed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana import schemas as S
from kirana.functions.temporal import parse_date, parse_timestamp

Parser = Callable[[Column], Column]


def conform_columns(df: DataFrame, schema: T.StructType,
                    renames: Mapping[str, str] | None = None,
                    parsers: Mapping[str, Parser] | None = None,
                    constants: Mapping[str, object] | None = None) -> DataFrame:
    """One ``select`` producing exactly ``schema``'s columns, in order.

    ``renames`` maps a canonical column to its source column, ``parsers`` turns a
    source column into the canonical value (default: a cast to the declared type) and
    ``constants`` fills columns such as ``source_system``.  A missing source column is
    an analysis error.
    """
    renames = renames or {}
    parsers = parsers or {}
    constants = constants or {}
    cols = []
    for f in schema.fields:
        if f.name in constants:
            expr = F.lit(constants[f.name])
        else:
            src = F.col(renames.get(f.name, f.name))
            expr = parsers[f.name](src) if f.name in parsers else src
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from one side is an error."""
    if not dfs:
        raise ValueError("union_sources needs at least one DataFrame")
    return reduce(DataFrame.unionByName, dfs)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one whole row per key: the first in ``order_by``.

    Planned as ``row_number() = 1``, which Spark turns into a per-partition group
    limit before the shuffle, so repeated keys are reduced map-side.  ``order_by``
    should be total (end with every other column) so the survivor is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("__rank", F.row_number().over(w))
              .filter(F.col("__rank") == 1).drop("__rank"))


def total_order(df: DataFrame, first: Sequence[Column] = (), exclude: Sequence[str] = ()) -> list[Column]:
    """``first`` followed by every other column ascending, nulls last: a total order."""
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in exclude]
    return list(first) + rest


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples; nulls compare equal."""
    return df.select(*keys).distinct()


def as_text(col: Column) -> Column:
    """A numeric id as its decimal text."""
    return col.cast("string")


@dataclass(frozen=True)
class ConformSpec:
    """How one source's table maps onto a canonical entity schema."""

    schema: T.StructType
    renames: Mapping[str, str] = field(default_factory=dict)
    parsers: Mapping[str, Parser] = field(default_factory=dict)

    def apply(self, df: DataFrame, source_system: str) -> DataFrame:
        return conform_columns(df, self.schema, self.renames, self.parsers,
                               {"source_system": source_system})


# Conformed source rows (before dimension-only columns such as full_name).
CUSTOMER_ROW = S.struct(
    ("customer_id", S.STRING), ("first_name", S.STRING), ("last_name", S.STRING),
    ("city", S.STRING), ("state", S.STRING), ("signup_date", S.DATE),
    ("loyalty_segment", S.STRING), ("source_system", S.STRING))
PRODUCT_ROW = S.struct(
    ("product_id", S.STRING), ("product_name", S.STRING), ("category", S.STRING),
    ("brand", S.STRING), ("unit_price", S.MONEY), ("unit_of_measure", S.STRING),
    ("source_system", S.STRING))
STORE_ROW = S.struct(
    ("store_id", S.STRING), ("store_name", S.STRING), ("city", S.STRING),
    ("state", S.STRING), ("store_type", S.STRING), ("opened_date", S.DATE),
    ("source_system", S.STRING))
SALES_ROW = S.struct(*[(f.name, f.dataType) for f in S.SALES.fields
                       if f.name != "transaction_date"])

CONFORM_SPECS: dict[tuple[str, str], ConformSpec] = {
    (S.ACQUIRER, "customers"): ConformSpec(CUSTOMER_ROW, parsers={"signup_date": parse_date}),
    (S.ACQUIRED, "customers"): ConformSpec(
        CUSTOMER_ROW,
        renames={"customer_id": "cust_no", "first_name": "given_name",
                 "last_name": "family_name", "city": "town", "state": "state_name",
                 "signup_date": "joined_on", "loyalty_segment": "loyalty_tier"},
        parsers={"customer_id": as_text}),
    (S.ACQUIRER, "products"): ConformSpec(PRODUCT_ROW),
    (S.ACQUIRED, "products"): ConformSpec(
        PRODUCT_ROW,
        renames={"product_id": "sku", "product_name": "item_desc",
                 "category": "item_category", "brand": "brand_name",
                 "unit_price": "mrp", "unit_of_measure": "uom"},
        parsers={"product_id": as_text}),
    (S.ACQUIRER, "stores"): ConformSpec(STORE_ROW, parsers={"opened_date": parse_date}),
    (S.ACQUIRED, "stores"): ConformSpec(
        STORE_ROW,
        renames={"store_id": "outlet_no", "store_name": "outlet_name", "city": "town",
                 "state": "state_name", "store_type": "outlet_format",
                 "opened_date": "opened_on"},
        parsers={"store_id": as_text}),
    (S.ACQUIRER, "sales"): ConformSpec(
        SALES_ROW,
        parsers={"transaction_ts": parse_timestamp, "last_updated_ts": parse_timestamp}),
    (S.ACQUIRED, "sales"): ConformSpec(
        SALES_ROW,
        renames={"transaction_id": "txn_no", "customer_id": "cust_no",
                 "product_id": "sku", "store_id": "outlet_no", "quantity": "qty",
                 "unit_price": "price", "total_amount": "amount",
                 "transaction_ts": "txn_time", "payment_mode": "pay_type",
                 "last_updated_ts": "modified_at"},
        parsers={"transaction_id": as_text, "customer_id": as_text,
                 "product_id": as_text, "store_id": as_text}),
}


def conform_source(df: DataFrame, source_system: str, entity: str) -> DataFrame:
    """Conform one company's raw table of ``entity`` (customers, products, stores or
    sales) to the canonical row schema, tagging it with ``source_system``."""
    return CONFORM_SPECS[(source_system, entity)].apply(df, source_system)


def conform_transactions(df: DataFrame, source_system: str) -> DataFrame:
    """Conformed sales rows plus ``transaction_date``, the date of ``transaction_ts``."""
    rows = conform_source(df, source_system, "sales")
    return rows.withColumn("transaction_date", F.to_date("transaction_ts"))
