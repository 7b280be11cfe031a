"""Reports over a few made-up sales, with the expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from kirana.operators import reports as R


def sales(spark, rows):
    return spark.createDataFrame([(c, p, dt.date.fromisoformat(day), q, D(amount)) for c, p, day, q, amount in rows],
                                 "customer_id string, product_id string, transaction_date date, quantity int, "
                                 "total_amount decimal(18,2)")


def test_product_affinity(spark):
    s = sales(spark, [("A", "p1", "2024-01-01", 1, "1"), ("A", "p1", "2024-02-01", 1, "1"), ("A", "p2", "2024-03-01", 1, "1"),
                      ("B", "p2", "2024-01-01", -1, "-1"), ("B", "p1", "2024-01-01", 1, "1"), ("C", "p2", "2024-01-01", 1, "1"),
                      ("C", "p3", "2024-01-01", 1, "1")])
    got = R.product_affinity(s).orderBy("product_a", "product_b")
    assert [tuple(r) for r in got.collect()] == [("p1", "p2", 2, 2, 3, D("66.67")), ("p2", "p3", 1, 3, 1, D("33.33"))]
    assert dict(got.dtypes)["overlap_pct"] == "decimal(38,2)"


def test_customer_cohort_retention(spark):
    s = sales(spark, [("A", "p", "2023-11-30", 1, "1"), ("A", "p", "2024-01-01", 1, "1"), ("A", "p", "2024-01-09", 1, "1"),
                      ("B", "p", "2023-11-01", 1, "1"), ("C", "p", "2023-11-02", 1, "1"), ("D", "p", "2024-01-02", 1, "1")])
    people = spark.createDataFrame([("A", "acquirer"), ("B", "acquirer"), ("C", "acquirer"), ("D", "acquired")],
                                   "customer_id string, source_system string")
    got = R.customer_cohort_retention(s, people).orderBy("source_system", "cohort_month", "months_since")
    november, january = dt.date(2023, 11, 1), dt.date(2024, 1, 1)
    assert [tuple(r) for r in got.collect()] == [
        ("acquired", january, 0, 1, 1, D("100.00")), ("acquirer", november, 0, 3, 3, D("100.00")),
        ("acquirer", november, 2, 3, 1, D("33.33"))]


def test_shared_product_comparison(spark):
    products = spark.createDataFrame(
        [("p1", "acquirer", " Green  Tea"), ("p2", "acquirer", "green tea"), ("7", "acquired", "GREEN\tTEA\n"),
         ("p3", "acquirer", "Soap"), ("8", "acquired", "soap"), ("p4", "acquirer", "Only here"), ("9", "acquired", None)],
        "product_id string, source_system string, product_name string")
    s = sales(spark, [("A", "p1", "2024-01-01", 2, "10.00"), ("A", "p2", "2024-01-01", 1, "5.01"),
                      ("A", "7", "2024-01-01", 1, "4.00"), ("A", "7", "2024-01-02", -1, "-4.00")])
    got = R.shared_product_comparison(s, products).orderBy("shared_name")
    assert [tuple(r) for r in got.collect()] == [
        ("green tea", 2, 3, D("15.01"), D("5.00"), 1, 0, D("0.00"), None),
        ("soap", 1, 0, D("0.00"), None, 1, 0, D("0.00"), None)]
