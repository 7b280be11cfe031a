"""Upserts and the incremental cursor, as joins over plain DataFrames.

Three merge rules, all keyed on a natural key whose source values are unique:

* ``upsert_dimension``: matched keys are overwritten whole, new keys inserted,
  stored keys absent from the source kept.  Nothing is deleted.
* ``upsert_dimension_protected``: as above, but protected columns keep the stored
  value on a match; inserts take every column.
* ``upsert_newer_wins``: a matched key is replaced only when the incoming version is
  strictly newer; a null version on either side keeps the stored row.

A null source key never matches and is inserted.  Sales are looked up by ``operators.lookup``:
the large target is scanned, but only rows that may match the source are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.temporal import ntz_literal
from kirana.operators.lookup import matching, not_matching


def _keys_of(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys)


def upsert_dimension(target: DataFrame | None, source: DataFrame,
                     keys: Sequence[str]) -> DataFrame:
    """Overwrite matches, insert new keys, keep the rest; the source if no target."""
    if target is None:
        return source
    kept = target.join(_keys_of(source, keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_dimension_protected(target: DataFrame | None, source: DataFrame,
                               keys: Sequence[str], protected: Sequence[str]) -> DataFrame:
    """As ``upsert_dimension``, but ``protected`` columns keep the stored value on a
    match.  A null in the source is written unless its column is protected."""
    if target is None:
        return source
    stored = target.select(*keys, F.lit(True).alias("__matched"),
                           *[F.col(c).alias(f"__stored_{c}") for c in protected])
    decided = source.join(stored, list(keys), "left")
    cols = []
    for c in target.columns:
        if c in protected:
            cols.append(F.when(F.col("__matched"), F.col(f"__stored_{c}"))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    kept = target.join(_keys_of(source, keys), list(keys), "left_anti")
    return kept.unionByName(decided.select(*cols))


def merge_decisions(target: DataFrame | None, source: DataFrame, key: str,
                    version: str, null_version_lowest: bool = False) -> DataFrame:
    """The source rows with ``__stored`` (key present in the target),
    ``__stored_version`` and ``__wins`` (the row enters the merged table).

    By default a null version on either side keeps the stored row.  With
    ``null_version_lowest`` a null stored version loses to any non-null incoming one
    (a null incoming version still never replaces)."""
    if target is None:
        return source.withColumns({"__stored": F.lit(False),
                                   "__stored_version": F.lit(None).cast(
                                       source.schema[version].dataType),
                                   "__wins": F.lit(True)})
    stored = matching(target.select(F.col(key), F.col(version).alias("__stored_version"), F.lit(True).alias("__stored")),
                      key, source.select(key))
    decided = source.join(stored, key, "left")
    present = F.coalesce(F.col("__stored"), F.lit(False))
    newer = F.coalesce(F.col(version) > F.col("__stored_version"), F.lit(False))
    if null_version_lowest:
        newer = newer | (F.col("__stored_version").isNull() & F.col(version).isNotNull())
    return decided.withColumns({"__stored": present, "__wins": ~present | newer})


def upsert_newer_wins(target: DataFrame | None, source: DataFrame, key: str,
                      version: str, null_version_lowest: bool = False) -> DataFrame:
    """Insert new keys; replace a stored row only when the source version is strictly
    greater; keep stored keys absent from the source.  Source keys must be unique."""
    if target is None:
        return source
    winners = (merge_decisions(target, source, key, version, null_version_lowest)
               .filter(F.col("__wins")).select(*target.columns))
    return not_matching(target, key, winners.select(key)).unionByName(winners)


def merge_changes(target: DataFrame | None, source: DataFrame, key: str, version: str,
                  null_version_lowest: bool = False) -> DataFrame:
    """What ``upsert_newer_wins`` changes: ``source``'s columns and ``change_type``.

    A new key gives an ``insert``.  A replaced row gives an ``update_preimage`` with all its
    stored values and an ``update_postimage`` with the new ones.  Taking the preimages out of the
    target and adding the others gives the merged table.
    """
    if target is None:
        return source.withColumn("change_type", F.lit("insert"))
    columns = source.columns
    old = matching(target, key, source.select(key)).select(key, F.struct(*columns).alias("__old"))
    pairs = source.select(key, F.struct(*columns).alias("__new")).join(old, key, "left")
    was, now = F.col("__old")[version], F.col("__new")[version]
    newer = now > was
    if null_version_lowest:
        newer = newer | (was.isNull() & now.isNotNull())
    row = lambda side, kind: F.struct(*[F.col(side)[c].alias(c) for c in columns], F.lit(kind).alias("change_type"))
    changes = F.when(F.col("__old").isNull(), F.array(row("__new", "insert"))).when(
        newer, F.array(row("__old", "update_preimage"), row("__new", "update_postimage")))
    return pairs.select(F.inline(changes))


def taken_back(changes: DataFrame, key: str, version: str) -> DataFrame:
    """The changes that undo ``changes`` of one load, or of several in a row.

    An inserted row goes.  A replaced one gets back the values it had before the first of the loads.
    These are the ones with the least version, as a load replaces older versions only.
    """
    is_old = F.col("change_type") == "update_preimage"
    inserted = changes.filter(F.col("change_type") == "insert").select(key).distinct()
    by_age = Window.partitionBy(key).orderBy(F.col(version).asc_nulls_first())
    back = (changes.filter(is_old).join(inserted, key, "left_anti").withColumn("__age", F.row_number().over(by_age))
            .filter("__age = 1").drop("__age").withColumn("change_type", F.lit("update_postimage")))
    return changes.filter(~is_old).withColumn("change_type", F.lit("update_preimage")).unionByName(back)


def high_watermark(df: DataFrame, col: str) -> Column:
    """The greatest ``col`` of ``df`` as a scalar-subquery column (null if empty)."""
    return df.agg(F.max(col)).scalar()


def high_watermark_value(df: DataFrame | None, col: str):
    """The greatest ``col`` as a Python value; None for a missing or empty table."""
    if df is None:
        return None
    return df.agg(F.max(col).alias("wm")).first()["wm"]


def filter_after_watermark(df: DataFrame, col: str, watermark) -> DataFrame:
    """Rows with ``col`` strictly after the watermark (nulls dropped).

    ``watermark`` is a literal (pushed down to the scan), a Column, or None, which
    keeps every row.
    """
    if watermark is None:
        return df
    if isinstance(watermark, Column):
        # a scalar subquery may evaluate to null (empty target): keep everything then
        return df.filter(F.when(watermark.isNull(), F.lit(True))
                         .otherwise(F.coalesce(F.col(col) > watermark, F.lit(False))))
    if isinstance(watermark, dt.datetime):
        return df.filter(F.col(col) > ntz_literal(watermark))
    return df.filter(F.col(col) > F.lit(watermark))
