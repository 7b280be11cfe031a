"""Attributes over time: periods of validity, and the value that held at a given time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def update_history(history: DataFrame | None, export: DataFrame, key: str, attribute: str, as_of: dt.date) -> DataFrame:
    """Bring periods (key, valid_from, valid_to, attribute) up to date with an export of ``as_of``.

    ``export`` has one row for each key.  Where its value differs from the open period's, that
    period ends at ``as_of``, exclusive, and a new one begins.  New keys get their first period;
    keys that the export lacks keep theirs.  Loading an export again changes nothing, and a
    corrected one of the same day replaces the value.  Periods that began later stay as they are.
    """
    day = F.lit(as_of)
    opened = export.select(key, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), attribute)
    if history is None:
        return opened
    joined = history.join(export.select(key, F.col(attribute).alias("__value"), F.lit(True).alias("__seen")), key, "left")
    changed = (F.col("valid_to").isNull() & F.col("__seen").isNotNull() & (F.col("valid_from") <= day)
               & ~F.col(attribute).eqNullSafe(F.col("__value")))
    period = lambda start, end, value: F.struct(
        F.col(key).alias(key), start.alias("valid_from"), end.cast("date").alias("valid_to"), value.alias(attribute))
    fresh = period(day, F.lit(None), F.col("__value"))
    periods = (F.when(changed & (F.col("valid_from") < day), F.array(period(F.col("valid_from"), day, F.col(attribute)), fresh))
               .when(changed, F.array(fresh))
               .otherwise(F.array(period(F.col("valid_from"), F.col("valid_to"), F.col(attribute)))))
    return joined.select(F.inline(periods)).unionByName(opened.join(history.select(key), key, "left_anti"))


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, time: str, since: str) -> DataFrame:
    """Add to each row the columns of its key's latest version that begins at or before ``time``.

    They are null where there is none.  Rows and versions are sorted together by key and time, and
    each row takes the last version before it, so a key with many of either costs no more than
    its rows; there is no join on a range.  A key's versions must begin at different times.
    """
    added = [c for c in versions.columns if c not in (key, since)]
    begun = versions.select(key, F.col(since).alias(time), F.struct(*added).alias("__version"), F.lit(0).alias("__row"))
    both = rows.withColumn("__row", F.lit(1)).unionByName(begun, allowMissingColumns=True)
    line = Window.partitionBy(key).orderBy(time, "__row").rowsBetween(Window.unboundedPreceding, 0)
    held = both.withColumn("__held", F.last("__version", ignorenulls=True).over(line)).filter("__row = 1")
    return held.select(*rows.columns, *[F.col("__held")[c].alias(c) for c in added])


def revenue_by_tier_at_sale(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Orders and revenue by company, the customer's loyalty tier on the day of sale, and the tier now.

    Sales are first added up by customer and day, so one customer with very many sales is few rows.
    """
    daily = sales.groupBy("source_system", "customer_id", "transaction_date").agg(
        F.count("transaction_id").alias("orders"), F.sum("total_amount").alias("revenue"))
    then = as_of_join(daily, history.select("customer_id", "valid_from", F.col("loyalty_segment").alias("tier_at_sale")),
                      "customer_id", "transaction_date", "valid_from")
    now = history.filter("valid_to is null").select("customer_id", F.col("loyalty_segment").alias("tier_now"))
    return (then.join(now, "customer_id", "left").groupBy("source_system", "tier_at_sale", "tier_now")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
