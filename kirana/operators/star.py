"""The star join: the sales fact flattened with its four dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.schemas import WIDE_COLUMNS


#: Attributes of each dimension, key first, and their names in the wide table.
CUSTOMER_ATTRIBUTES = {"customer_id": "customer_id", "full_name": "customer_name", "city": "customer_city",
                       "state": "customer_state", "loyalty_segment": "loyalty_segment"}
PRODUCT_ATTRIBUTES = {"product_id": "product_id", "product_name": "product_name", "category": "product_category",
                      "brand": "product_brand", "unit_of_measure": "unit_of_measure"}
STORE_ATTRIBUTES = {"store_id": "store_id", "store_name": "store_name", "city": "store_city",
                    "state": "store_state", "store_type": "store_type"}


def _renamed(dimension: DataFrame, attributes: dict[str, str]) -> DataFrame:
    return dimension.select(*[F.col(c).alias(name) for c, name in attributes.items() if c in dimension.columns])


def denormalize_sales(fact: DataFrame, customer: DataFrame, product: DataFrame,
                      store: DataFrame, calendar: DataFrame, keys_checked: bool = False) -> DataFrame:
    """Inner-join each fact row to its customer, product, store and calendar day.

    A fact row lacking any match is left out.  ``unit_price`` and ``source_system``
    come from the fact; dimension attributes are their current values.  The calendar
    has one row per day of a fixed range, so it is always broadcast; the other joins
    are left to adaptive execution, which broadcasts a dimension only when its
    measured size is under the threshold.  Columns that the inputs lack are missing from
    the result, so narrow inputs give a narrow table.  With ``keys_checked``, every key of the fact
    is known to be in these dimensions; one that has nothing but its key to add is then not joined.
    """
    c = _renamed(customer, CUSTOMER_ATTRIBUTES)
    p = _renamed(product, PRODUCT_ATTRIBUTES)
    s = _renamed(store, STORE_ATTRIBUTES)
    d = calendar.select(
        F.col("date_key").alias("transaction_date"), "year", "quarter", "month",
        "month_name", "day_name", "is_weekend", "fiscal_year")
    wide = fact
    for key, dimension in (("customer_id", c), ("product_id", p), ("store_id", s)):
        if not keys_checked or dimension.columns != [key]:
            wide = wide.join(dimension, key, "inner")
    wide = wide.join(F.broadcast(d), "transaction_date", "inner")
    return wide.select(*[c for c in WIDE_COLUMNS if c in wide.columns])
