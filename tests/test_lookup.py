"""Rows of a large table are found by key while the others stay where they are."""

from pyspark.sql import functions as F

from kirana.operators import kpis
from kirana.operators.facts import newest_of_history, newest_per_transaction
from kirana.operators.lookup import matching, not_matching, split_by_repeats
from kirana.operators.merge import merge_changes


def _shuffled(df) -> int:
    """Rows that the plan's largest shuffle wrote."""
    df.collect()
    pending, most = [df._jdf.queryExecution().executedPlan()], 0
    while pending:
        node = pending.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            pending.append(node.executedPlan())
            continue
        if name.endswith("QueryStageExec"):
            pending.append(node.plan())
            continue
        if name == "ShuffleExchangeExec":
            most = max(most, node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        pending += [children.apply(i) for i in range(children.size())]
    return most


def test_rows_are_looked_up_like_in_a_join(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.concat(F.lit("T"), F.col("id"))).alias("k"), "id")
    keys = spark.range(0, 40_000, 50).select(F.concat(F.lit("T"), F.col("id")).alias("k")).unionByName(
        spark.createDataFrame([(None,)], "k string"))
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(matching(rows, "k", keys)) == ids(rows.join(keys, "k", "left_semi")) == [*range(50, 20_000, 50)]
    assert ids(not_matching(rows, "k", keys)) == ids(rows.join(keys, "k", "left_anti"))
    assert ids(matching(rows, "k", keys.limit(0))) == [] and not_matching(rows, "k", keys.limit(0)).count() == 20_000


def test_a_merge_shuffles_only_rows_that_may_change(spark, tmp_path):
    spark.range(20_000).selectExpr("concat('T', id) k", "1 version").write.parquet(str(tmp_path / "t"))
    batch = spark.createDataFrame([("T7", 2), ("T8", 1), ("new", 1)], "k string, version int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = merge_changes(spark.read.parquet(str(tmp_path / "t")), batch, "k", "version")
        assert 0 < _shuffled(changes) < 1_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r.k, r.version, r.change_type) for r in changes.collect()) == [
        ("T7", 1, "update_preimage"), ("T7", 2, "update_postimage"), ("new", 1, "insert")]


def test_sales_that_come_once_are_not_sorted_out(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 3), ("a", None), ("b", None), ("c", 2), ("c", 2), (None, 1), (None, 2)],
                                 "transaction_id string, last_updated_ts int")
    as_set = lambda df: sorted(map(str, df.collect()))
    assert as_set(newest_of_history(rows)) == as_set(newest_per_transaction(rows)) and newest_of_history(rows).count() == 4
    once, repeated = split_by_repeats(rows, "transaction_id")
    assert (once.count(), repeated.count()) == (1, 7)


def test_buyers_of_a_month_are_counted_once(spark):
    sales = spark.createDataFrame(
        [(f"T{i}", 2024, 5, "May", 2024, source, category, customer, 1, amount) for i, (source, category, customer, amount)
         in enumerate([("a", "x", "C1", 1), ("a", "x", "C1", 2), ("a", "x", "C2", None), ("a", None, "C1", None), ("b", "x", "C1", 5)])],
        "transaction_id string, year int, month int, month_name string, fiscal_year int, source_system string, "
        "product_category string, customer_id string, quantity int, amount int",
    ).withColumn("total_amount", F.col("amount").cast("decimal(18,2)"))
    fast, plain = kpis.monthly_from_stored(sales), kpis.monthly_revenue_by_category(sales)
    assert fast.dtypes == plain.dtypes
    assert sorted(map(str, fast.collect())) == sorted(map(str, plain.collect()))
    assert {r.unique_customers for r in fast.filter("source_system = 'a' and product_category = 'x'").collect()} == {2}
