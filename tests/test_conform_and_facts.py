"""Conforming sources, dimension survivors and the quarantine rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kirana import schemas as S
from kirana.operators.conform import conform_source, conform_transactions, union_sources
from kirana.operators.dimensions import customer_dimension, product_dimension
from kirana.operators.facts import classify_sales, newest_per_transaction
from kirana.sources.raw import SchemaMismatchError, check_schema, read_csv_typed, schema_drift

RUN_TIME = dt.datetime(2025, 1, 8, 3, 0)


def test_acquired_customers_are_renamed_and_ids_become_text(spark):
    # made-up customer rows in the acquired company's layout
    raw = spark.createDataFrame(
        [(1234567890123, "Gold", "Rao", None, "  PUNE", "MH", dt.date(2020, 1, 2))],
        S.RAW_SCHEMAS["acquired_customers"])
    row = conform_source(raw, S.ACQUIRED, "customers").first().asDict()
    assert row == {"customer_id": "1234567890123", "first_name": None, "last_name": "Rao",
                   "city": "  PUNE", "state": "MH", "signup_date": dt.date(2020, 1, 2),
                   "loyalty_segment": "Gold", "source_system": "acquired"}


def test_customer_dimension_one_whole_row_per_key(spark):
    raw = spark.createDataFrame(
        [("CUS-1", None, None, "B", "S", "2020-01-01", "Gold"),
         ("CUS-1", None, None, "A", "S", "31/12/2020", "Silver"),
         ("CUS-2", "Ann", None, "C", None, "unknown", None)],
        S.RAW_SCHEMAS["acquirer_customers"])
    dim = customer_dimension(conform_source(raw, S.ACQUIRER, "customers"), F.lit(RUN_TIME))
    rows = {r.customer_id: r for r in dim.collect()}
    assert len(rows) == 2
    assert (rows["CUS-1"].city, rows["CUS-1"].loyalty_segment) in {("A", "Silver"), ("B", "Gold")}
    assert rows["CUS-1"].full_name == "" and rows["CUS-2"].full_name == "Ann"
    assert rows["CUS-2"].signup_date is None


def test_product_dimension_title_cases_and_keeps_other_text(spark):
    raw = spark.createDataFrame([("PRD-1", "“Combo” pack – x", "SNACKS", "SunvaleCo", Decimal("10.00"), "EA")],
                                S.RAW_SCHEMAS["acquirer_products"])
    row = product_dimension(conform_source(raw, S.ACQUIRER, "products"), F.lit(RUN_TIME)).first()
    assert (row.product_name, row.category, row.brand) == ("“Combo” pack – x", "Snacks", "Sunvaleco")


def _sales(spark, rows):
    raw = spark.createDataFrame(rows, S.RAW_SCHEMAS["acquirer_txn_history"])
    return conform_transactions(raw, S.ACQUIRER)


def test_newest_version_wins_null_lowest(spark):
    m = Decimal("1.00")
    rows = [("TX-1", "C", "P", "S", 1, m, m, "2024-01-01 10:00:00", "Card", "2024-01-01 10:00:00"),
            ("TX-1", "C", "P", "S", 2, m, m, "2024-01-01 10:00:00", "Card", "2024-01-02 10:00:00"),
            ("TX-1", "C", "P", "S", 3, m, m, "2024-01-01 10:00:00", "Card", "N/A"),
            ("TX-2", "C", "P", "S", 4, m, m, "2024-01-01 10:00:00", "Card", None)]
    got = {r.transaction_id: r.quantity for r in newest_per_transaction(_sales(spark, rows)).collect()}
    assert got == {"TX-1": 2, "TX-2": 4}


def test_quarantine_reasons_in_order(spark):
    m = Decimal("1.00")
    ts = "2024-01-01 10:00:00"
    rows = [("ok", "C", "P", "S", 1, m, m, ts, "Card", ts),
            ("nullkey_baddate", None, "P", "S", 1, m, m, "junk", "Card", ts),
            ("baddate", "C", "P", "S", 1, m, m, "1970-01-01 00:00:00", "Card", ts),
            ("orphan_c", "X", "X", "X", 1, m, m, ts, "Card", ts),
            ("orphan_p", "C", "X", "X", 1, m, m, ts, "Card", ts),
            ("orphan_s", "C", "P", "X", 1, m, m, ts, "Card", ts)]
    def keys(k, v):
        return spark.createDataFrame([(v,)], f"{k} string")
    got = {r.transaction_id: r.reason for r in classify_sales(
        _sales(spark, rows), keys("customer_id", "C"), keys("product_id", "P"),
        keys("store_id", "S")).collect()}
    assert got == {"ok": None, "nullkey_baddate": "null_key", "baddate": "bad_date",
                   "orphan_c": "orphan_customer", "orphan_p": "orphan_product",
                   "orphan_s": "orphan_store"}


def test_union_requires_same_columns(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,)], "y int")
    with pytest.raises(Exception):
        union_sources(a, b).collect()


def test_schema_drift_and_check(spark):
    declared = S.RAW_SCHEMAS["acquirer_stores"]
    df = spark.createDataFrame([("S", "n", "c", 1)], "store_id string, store_name string, city string, state int")
    drift = schema_drift(df.schema, declared)
    assert drift.missing == ["opened_date", "store_type"] and drift.mismatched == ["state"]
    with pytest.raises(SchemaMismatchError):
        check_schema(df, declared, "acquirer_stores")


def test_typed_csv_reader(spark, tmp_path):
    ok = tmp_path / "ok.csv"
    ok.write_text("a,b\n1,x\n")
    header_only = tmp_path / "empty.csv"
    header_only.write_text("a,b\n")
    swapped = tmp_path / "swapped.csv"
    swapped.write_text("b,a\nx,1\n")
    schema = "a int, b string"
    from pyspark.sql.types import _parse_datatype_string
    st = _parse_datatype_string(schema)
    assert read_csv_typed(spark, str(ok), st).collect()[0] == (1, "x")
    empty = read_csv_typed(spark, str(header_only), st)
    assert empty.count() == 0 and empty.schema == st
    with pytest.raises(Exception):
        read_csv_typed(spark, str(swapped), st).collect()
