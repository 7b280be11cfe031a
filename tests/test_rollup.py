"""Subtotals of sales with buyers counted once at each level."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from kirana.operators.reports import sales_rollup
from tests.test_lookup import _shuffled

SCHEMA = "source_system string, store_city string, store_id string, transaction_id string, customer_id string, amount int"


def test_buyers_count_once_at_each_level(spark):
    rnd = random.Random(5)
    stores = [("a", "X", "S1"), ("a", "X", "S2"), ("a", None, "S3"), ("a", "Y", "S4"), ("b", "X", "S5"), ("b", "Y", "S6")]
    rows = [(*rnd.choice(stores), f"T{i}", rnd.choice([None, *"ABCDEFGH"]), rnd.choice([None, 1, 5])) for i in range(60)]
    wanted = defaultdict(lambda: [None, 0, set()])
    for source, city, store, _, customer, amount in rows:
        for key in (("store", source, city, store), ("city", source, city, None), ("company", source, None, None),
                    ("total", None, None, None)):
            group = wanted[key]
            group[0] = group[0] if amount is None else (group[0] or 0) + amount
            group[1] += 1
            group[2] |= {customer} - {None}
    sales = spark.createDataFrame(rows, SCHEMA).withColumn("total_amount", F.col("amount").cast("decimal(18,2)"))
    got = {tuple(r)[:4]: (r.revenue, r.orders, r.customers) for r in sales_rollup(sales).collect()}
    assert got == {key: (revenue, orders, len(buyers)) for key, (revenue, orders, buyers) in wanted.items()}


def test_levels_do_not_multiply_the_rows_moved(spark):
    sales = spark.range(8_000).selectExpr("'a' source_system", "concat('C', id % 3) store_city", "concat('S', id % 9) store_id",
                                          "string(id) transaction_id", "string(id) customer_id", "decimal(1) total_amount")
    assert _shuffled(sales_rollup(sales)) <= 8_000
