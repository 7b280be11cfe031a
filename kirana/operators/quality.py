"""Data-quality gates.

Every check produces rows of a metrics table ``(table_name, check, column, observed,
passed)`` instead of raising, so the results can be stored, compared and reported;
``enforce`` turns a failed metric into a ``DataQualityError``.  The not-null,
uniqueness and row-count checks of one table are fused into a single aggregate so the
input is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ("table_name", "check", "column", "observed", "passed")


class DataQualityError(Exception):
    """A quality gate failed; nothing downstream may be written."""


def _metric(table: str, check: str, column: str | None, observed: Column,
            passed: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                    F.lit(column).cast("string").alias("column"),
                    observed.cast("long").alias("observed"), passed.alias("passed"))


def orphan_keys(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Distinct values of ``fact_key`` absent from ``dim.dim_key``; null is one orphan.

    Distinct first, so the anti join sees each value once.
    """
    keys = fact.select(F.col(fact_key).alias("__k")).distinct()
    dim_keys = dim.select(F.col(dim_key).alias("__d")).filter(F.col("__d").isNotNull())
    return (keys.join(dim_keys, keys["__k"] == dim_keys["__d"], "left_anti")
                .select(F.col("__k").alias(fact_key)))


@dataclass
class GateSpec:
    """The checks a table must pass before it is written."""

    table: str
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    min_rows: int | None = None
    references: Sequence[tuple[str, DataFrame, str]] = field(default_factory=list)


def gate_report(df: DataFrame, spec: GateSpec) -> DataFrame:
    """Metrics of every check in ``spec`` over ``df``.

    not_null: observed = rows with a null in the column.  unique: observed = rows
    minus distinct key tuples (a null key counts as a value).  min_rows: observed =
    rows, passed when observed >= minimum.  references: observed = distinct values
    absent from the referenced table, a null counting as one.
    """
    t = spec.table
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__null_{i}")
             for i, c in enumerate(spec.not_null)]
    if spec.unique:
        aggs.append(F.count_distinct(F.struct(*spec.unique)).alias("__distinct"))
    totals = df.agg(*aggs)
    metrics = []
    for i, c in enumerate(spec.not_null):
        obs = F.col(f"__null_{i}")
        metrics.append(_metric(t, "not_null", c, obs, obs == 0))
    if spec.unique:
        obs = F.col("__rows") - F.coalesce(F.col("__distinct"), F.lit(0))
        metrics.append(_metric(t, "unique", ",".join(spec.unique), obs, obs == 0))
    if spec.min_rows is not None:
        metrics.append(_metric(t, "min_rows", None, F.col("__rows"),
                               F.col("__rows") >= F.lit(spec.min_rows)))
    parts = []
    if metrics:
        parts.append(totals.select(F.inline(F.array(*metrics))))
    for col, dim, dim_key in spec.references:
        missing = orphan_keys(df, dim, col, dim_key).agg(F.count(F.lit(1)).alias("__o"))
        parts.append(missing.select(F.inline(F.array(
            _metric(t, "references", col, F.col("__o"), F.col("__o") == 0)))))
    if not parts:
        raise ValueError("gate spec has no checks")
    return reduce(DataFrame.unionByName, parts)


def check_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    return gate_report(df, GateSpec(table, not_null=columns))


def check_unique(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    return gate_report(df, GateSpec(table, unique=keys))


def check_min_rows(df: DataFrame, min_rows: int, table: str) -> DataFrame:
    return gate_report(df, GateSpec(table, min_rows=min_rows))


def check_references(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                     table: str) -> DataFrame:
    return gate_report(fact, GateSpec(table, references=[(fact_key, dim, dim_key)]))


def enforce(report: DataFrame) -> None:
    """Raise ``DataQualityError`` naming every failed check of a metrics table.

    Only the failed metric rows (a handful) reach the driver.
    """
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        details = "; ".join(f"{r['table_name']}.{r['column'] or '*'} {r['check']}: "
                            f"observed {r['observed']}" for r in failed)
        raise DataQualityError(details)
