"""Sales fact loading: newest version per transaction and the quarantine rules.

A sale is set aside (quarantined) rather than loaded when it cannot join the star
schema.  The first reason that applies is recorded:

``null_key``        customer_id, product_id or store_id is null
``bad_date``        transaction_ts null or unreadable, or its date outside the calendar
``orphan_customer`` / ``orphan_product`` / ``orphan_store``
                    the key is absent from its dimension
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.conform import dedup_by_key
from kirana.operators.dimensions import CALENDAR_END, CALENDAR_START
from kirana.operators.lookup import split_by_repeats
from kirana.operators.quality import GateSpec

REASONS = ("null_key", "bad_date", "orphan_customer", "orphan_product", "orphan_store")
FOREIGN_KEYS = ("customer_id", "product_id", "store_id")


def newest_per_transaction(rows: DataFrame) -> DataFrame:
    """Per ``transaction_id`` the row with the greatest ``last_updated_ts``, null lowest.

    The exports promise that rows tied on both are copies, so no other column is needed to
    choose, and columns that a report doesn't read are pruned before the shuffle.
    """
    return dedup_by_key(rows, ["transaction_id"], [F.col("last_updated_ts").desc_nulls_last()])


def newest_of_history(rows: DataFrame) -> DataFrame:
    """As ``newest_per_transaction``, for a large export in which few sales come more than once.

    Only these are shuffled.  ``rows`` are read three times, so they should come from stored files.
    """
    single, repeated = split_by_repeats(rows, "transaction_id")
    return single.unionByName(newest_per_transaction(repeated))


def classify_sales(rows: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                   dim_store: DataFrame, first_date: dt.date = CALENDAR_START,
                   last_date: dt.date = CALENDAR_END, unknown_customers: DataFrame | None = None) -> DataFrame:
    """``rows`` plus ``reason``: the first quarantine rule broken, null when clean.

    ``rows`` are read once.  In the joins a null key (walk-in sales) is stood in for by a value of
    its own for each sale, so null keys never pile up in one shuffle partition; whether such a value
    is found doesn't matter, as the null decides.  Dimensions must be unique on their keys.

    ``unknown_customers`` are the ids in ``rows`` that ``dim_customer`` lacks, if they have been found
    already.  These are few, so sales needn't be shuffled to be joined with all customers.
    """
    has_keys = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() \
        & F.col("store_id").isNotNull()
    keyed = rows
    flags = {}
    customers = dim_customer if unknown_customers is None else unknown_customers
    for key, dim in (("customer_id", customers), ("product_id", dim_product),
                     ("store_id", dim_store)):
        flag = f"__has_{key}"
        known = dim.select(F.col(key).alias(f"__{key}"), F.lit(True).alias(flag))
        keyed = keyed.join(known, F.coalesce(F.col(key), F.col("transaction_id")) == F.col(f"__{key}"), "left")
        flags[key] = F.coalesce(F.col(flag), F.lit(False))
        if key == "customer_id" and unknown_customers is not None:
            flags[key] = ~flags[key]
    bad_date = F.col("transaction_date").isNull() \
        | (F.col("transaction_date") < F.lit(first_date)) \
        | (F.col("transaction_date") > F.lit(last_date))
    reason = (F.when(~has_keys, "null_key")
              .when(bad_date, "bad_date")
              .when(~flags["customer_id"], "orphan_customer")
              .when(~flags["product_id"], "orphan_product")
              .when(~flags["store_id"], "orphan_store"))
    return keyed.select(*rows.columns, reason.alias("reason"))


def clean_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).drop("reason")


def quarantined_rows(classified: DataFrame, batch: str, *more: str) -> DataFrame:
    """Quarantine records: transaction_id, batch, source_system, reason, last_updated_ts, and ``more`` columns."""
    return (classified.filter(F.col("reason").isNotNull())
            .select("transaction_id", F.lit(batch).alias("batch"), "source_system",
                    "reason", "last_updated_ts", *more))


def fact_gates(min_rows: int | None = None, dims: dict[str, DataFrame] | None = None,
               table: str = "fact_sales", deduplicated: bool = False) -> GateSpec:
    """The fact's gates: ids not null, transaction_id unique, a minimum row count and
    the three foreign keys present in their dimensions.

    Rows just ``deduplicated`` by transaction_id can't break the unique gate, so it is left
    out for them, which spares a shuffle of every id."""
    refs = []
    for key, dim in (dims or {}).items():
        refs.append((key, dim, key))
    return GateSpec(table, not_null=["transaction_id", *FOREIGN_KEYS],
                    unique=[] if deduplicated else ["transaction_id"], min_rows=min_rows, references=refs)
