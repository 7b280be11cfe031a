"""Analyses of the loads themselves: what the raw data holds and what each step did.

These explain the numbers of the star schema -- repeated and conflicting records,
orphans, prices, what became of each daily row, late sales, corrections -- and check
that the layers reconcile.  Lookups of a small batch's keys in the large fact are
written as a semi join against the batch keys first, so the fact is scanned but not
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.operators.merge import merge_decisions
from kirana.operators.quality import GateSpec, gate_report
from kirana.sources.raw import schema_drift


def keys_present(big: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values of ``small`` that also occur in ``big``."""
    return (big.select(key).join(small.select(key).distinct(), key, "left_semi")
               .distinct())


def fact_gate_report(newest: DataFrame, dims: Mapping[str, DataFrame],
                     min_rows: int, table: str = "fact_sales") -> DataFrame:
    """The fact's gates evaluated, not enforced: ids not null, transaction_id unique,
    a minimum row count, and each foreign key present in its dimension."""
    spec = GateSpec(table, not_null=["transaction_id", "customer_id", "product_id", "store_id"],
                    unique=["transaction_id"], min_rows=min_rows,
                    references=[(k, d, k) for k, d in dims.items()])
    return gate_report(newest, spec)


def orphan_key_report(rows: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign-key values absent from their dimension, with the raw rows carrying each,
    per source.  Null is reported as one such value."""
    parts = []
    for key, dim in dims.items():
        counts = rows.groupBy(F.col(key).alias("key_value"), "source_system").agg(
            F.count(F.lit(1)).alias("rows"))
        known = dim.select(F.col(key).alias("__k")).filter(F.col("__k").isNotNull())
        orphans = counts.join(known, counts["key_value"] == known["__k"], "left_anti")
        parts.append(orphans.select(F.lit(key).alias("key_column"), "key_value",
                                    "source_system", "rows"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_ids(raw: DataFrame, id_col: str, source_system: str, batch: str) -> DataFrame:
    """Raw rows, distinct ids, repeated ids and ids whose repeats differ, for one table.

    Equal rows are counted first, nulls being equal, so each id then has one row per version.
    """
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = versions.groupBy(id_col).agg(F.sum("__n").alias("n"), F.count(F.lit(1)).alias("versions"))
    return per_id.agg(
        F.sum("n").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("n") >= 2).alias("repeated_ids"),
        F.count_if(F.col("versions") >= 2).alias("conflicting_ids"),
    ).select(F.lit(source_system).alias("source_system"), F.lit(batch).alias("batch"),
             "raw_rows", "distinct_ids", "repeated_ids", "conflicting_ids")


def record_conflicts(raw: DataFrame, id_expr: Column, source_system: str) -> DataFrame:
    """Keys whose raw records differ in some column: raw rows and distinct versions."""
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(id_expr.alias("customer_id")).agg(
        F.sum("n").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_versions"))
    return (per_key.filter(F.col("distinct_versions") >= 2)
            .select("customer_id", F.lit(source_system).alias("source_system"), "raw_rows",
                    "distinct_versions"))


def price_consistency(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales priced off the current catalogue, and amounts that are not quantity x
    price, per company; gap sums the difference."""
    cat = dim_product.select("product_id", F.col("unit_price").alias("__catalog"))
    rows = fact.join(cat, "product_id", "inner")
    price_off = (F.col("unit_price").isNotNull() & F.col("__catalog").isNotNull()
                 & (F.col("unit_price") != F.col("__catalog")))
    expected = F.col("quantity") * F.col("unit_price")
    amount_off = (F.col("total_amount").isNotNull() & F.col("quantity").isNotNull()
                  & F.col("unit_price").isNotNull() & (F.col("total_amount") != expected))
    agg = rows.groupBy("source_system").agg(
        F.count_if(price_off).alias("p_rows"),
        F.sum(F.when(price_off, F.col("unit_price") - F.col("__catalog"))).alias("p_gap"),
        F.count_if(amount_off).alias("a_rows"),
        F.sum(F.when(amount_off, F.col("total_amount") - expected)).alias("a_gap"))
    issues = F.array(
        F.struct(F.lit("catalog_price_differs").alias("issue"), F.col("p_rows").alias("rows"),
                 F.col("p_gap").cast("decimal(38,2)").alias("gap")),
        F.struct(F.lit("amount_mismatch").alias("issue"), F.col("a_rows").alias("rows"),
                 F.col("a_gap").cast("decimal(38,2)").alias("gap")))
    return (agg.select("source_system", F.inline(issues)).filter(F.col("rows") > 0)
            .select("source_system", "issue", "rows", "gap"))


def increment_accounting(daily_rows: DataFrame, after_watermark: DataFrame,
                         newest: DataFrame, classified: DataFrame,
                         stored_fact: DataFrame) -> DataFrame:
    """What became of every raw daily row, per company.

    Outcomes: ``not_after_watermark``, ``superseded_in_batch`` (another row of the
    id is kept), ``quarantined``, ``inserted`` (new key) and ``replaced`` (stored key,
    newer version); a kept clean row that meets a stored row with a null version
    leaves it in place and counts as ``not_newer``.  Outcomes add up to the raw rows.
    """
    def count_by_source(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("source_system").agg(F.count(F.lit(1)).alias(name))

    clean = classified.filter(F.col("reason").isNull()).drop("reason")
    decided = merge_decisions(stored_fact, clean, "transaction_id", "last_updated_ts")
    outcome = (F.when(~F.col("__stored"), "inserted").when(F.col("__wins"), "replaced")
               .otherwise("not_newer"))
    merged = decided.groupBy("source_system", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"))
    counts = (count_by_source(daily_rows, "raw")
              .join(count_by_source(after_watermark, "after"), "source_system", "left")
              .join(count_by_source(newest, "kept"), "source_system", "left")
              .join(count_by_source(classified.filter(F.col("reason").isNotNull()), "quar"),
                    "source_system", "left")
              .fillna(0, ["after", "kept", "quar"]))
    steps = counts.select("source_system", F.inline(F.array(
        F.struct(F.lit("not_after_watermark").alias("outcome"),
                 (F.col("raw") - F.col("after")).alias("rows")),
        F.struct(F.lit("superseded_in_batch").alias("outcome"),
                 (F.col("after") - F.col("kept")).alias("rows")),
        F.struct(F.lit("quarantined").alias("outcome"), F.col("quar").alias("rows")))))
    return (steps.unionByName(merged).filter(F.col("rows") > 0)
            .select("source_system", "outcome", F.col("rows").cast("long").alias("rows")))


def late_arrivals(daily_rows: DataFrame, history_fact: DataFrame, watermark: Column) -> DataFrame:
    """Daily rows of sales the history never had, dated on or before the watermark's
    day, and how many the watermark keeps or drops, per company and day."""
    seen = keys_present(history_fact, daily_rows, "transaction_id")
    late = (daily_rows.join(seen, "transaction_id", "left_anti")
            .filter(F.col("transaction_date").isNotNull()
                    & (F.col("transaction_date") <= F.to_date(watermark))))
    kept = F.coalesce(F.col("last_updated_ts") > watermark, F.lit(False))
    return (late.groupBy("source_system", "transaction_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(kept).alias("kept_rows"))
            .withColumn("dropped_rows", F.col("rows") - F.col("kept_rows")))


def correction_impact(stored_fact: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored sales replaced by a newer daily version, per month of the stored sale:
    how many, how many moved to another date, revenue before and after."""
    decided = merge_decisions(stored_fact, clean, "transaction_id", "last_updated_ts")
    replacing = decided.filter(F.col("__stored") & F.col("__wins")).select(
        "transaction_id", F.col("transaction_date").alias("__new_date"),
        F.col("total_amount").alias("__new_amount"))
    old = stored_fact.join(replacing, "transaction_id", "inner")
    moved = ~F.col("transaction_date").eqNullSafe(F.col("__new_date"))
    return (old.groupBy("source_system", F.year("transaction_date").cast("int").alias("year"),
                        F.month("transaction_date").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("corrected_rows"), F.count_if(moved).alias("moved_rows"),
                 F.sum("total_amount").alias("revenue_before"),
                 F.sum("__new_amount").alias("revenue_after")))


def revenue_reconciliation(fact: DataFrame, sales: DataFrame, monthly: DataFrame,
                           stores: DataFrame, segments: DataFrame) -> DataFrame:
    """Rows and revenue per company in the fact, the wide table and each KPI table."""
    def agg(df: DataFrame, col: str, rows: str | None, rev: str) -> DataFrame:
        cols = [F.sum(col).alias(rev)]
        if rows:
            cols.insert(0, F.count(F.lit(1)).alias(rows))
        return df.groupBy("source_system").agg(*cols)

    parts = [agg(fact, "total_amount", "fact_rows", "fact_revenue"),
             agg(sales, "total_amount", "wide_rows", "wide_revenue"),
             agg(monthly, "revenue", None, "monthly_revenue"),
             agg(stores, "revenue", None, "store_revenue"),
             agg(segments, "revenue", None, "segment_revenue")]
    joined = reduce(lambda a, b: a.join(b, "source_system", "full_outer"), parts)
    return joined.select(
        "source_system", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), "fact_revenue",
        F.coalesce("wide_rows", F.lit(0)).alias("wide_rows"), "wide_revenue",
        F.col("monthly_revenue").cast("decimal(38,2)").alias("monthly_revenue"),
        F.col("store_revenue").cast("decimal(38,2)").alias("store_revenue"),
        F.col("segment_revenue").cast("decimal(38,2)").alias("segment_revenue"))


DRIFT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("missing_columns", T.ArrayType(T.StringType())),
    T.StructField("extra_columns", T.ArrayType(T.StringType())),
    T.StructField("type_mismatches", T.ArrayType(T.StringType())),
    T.StructField("matches", T.BooleanType()),
])


def schema_drift_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                        declared: Mapping[str, T.StructType]) -> DataFrame:
    """Per table, declared columns missing, undeclared columns and type mismatches.

    Only schemas are compared (read from file footers), so this never scans data.
    """
    rows = []
    for name, df in tables.items():
        d = schema_drift(df.schema, declared[name])
        rows.append((name, d.missing, d.extra, d.mismatched, d.matches))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)
