"""Each query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from kirana.plans import queries as Q
from kirana.plans.reference_sql import reference_queries
from tests.compare import assert_same_rows, duck_connection
from tests.conftest import data_dir

# Queries that write whole warehouses; checked at the smallest scale.
STORED = {"build_monthly_revenue_by_category", "build_store_performance",
          "build_customer_segment_summary", "build_denormalized_sales",
          "load_fact_increment", "load_fact_history", "fact_change_feed"}
REFERENCE = reference_queries()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference(spark, name):
    scale = "sf0.001" if name in STORED else "sf0.01"
    raw = data_dir(scale)
    con = duck_connection(raw)
    want = con.execute(REFERENCE[name]).fetchall()
    got = getattr(Q, name)(spark, raw)
    assert_same_rows(got, want)
