"""Exact percentiles of amounts of money, found without sorting the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a range of values is cut into in each pass.
PARTS = 4096


def exact_percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int] = (50, 90, 99),
                      parts: int = PARTS) -> DataFrame:
    """Percentiles of a decimal column by group, as columns ``p50`` and so on; nulls are ignored.

    The p-th percentile of n values is the one at place ceil(n * p / 100) in ascending order, so it is
    always a value of the data.  The values' range is cut into ``parts``.  Counting the values in each
    shows which part holds the place looked for, and the next pass cuts up that part alone, until it is
    a single value.  Each pass shuffles at most ``parts`` counts for each percentile, group and task,
    however many rows there are or share a value.  The driver holds one row for each group and
    percentile, so groups should be few, such as companies or stores.  A null group is a group.
    """
    kind = df.schema[value].dataType
    unit = 10 ** kind.scale
    values = df.select(F.col(group).alias("g"), (F.col(value) * unit).cast("long").alias("v")).filter("v is not null")
    spans = values.groupBy("g").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count("v").alias("n")).collect()
    # (group, percent, least and greatest value that it can still be, its place among the values between)
    open_ranges = [(r.g, p, r.low, r.high, max(1, -(-r.n * p // 100))) for r in spans for p in percents]
    found = []
    while True:
        found += [(g, p, low) for g, p, low, high, _ in open_ranges if low == high]
        open_ranges = [r for r in open_ranges if r[2] < r[3]]
        if not open_ranges:
            break
        open_ranges = _narrowed(values, open_ranges, parts)
    names = [f"p{p}" for p in percents]
    schema = f"g {df.schema[group].dataType.simpleString()}, percent int, v long"
    table = df.sparkSession.createDataFrame(found, schema)
    exact = (F.col("v").cast("decimal(38,0)") / unit).cast(kind)
    return table.groupBy(F.col("g").alias(group)).agg(
        *[F.max(F.when(F.col("percent") == p, exact)).alias(name) for p, name in zip(percents, names)])


def _narrowed(values: DataFrame, ranges: list[tuple], parts: int) -> list[tuple]:
    """The part of each range that holds the place looked for, and the place within that part."""
    schema = f"g {values.schema['g'].dataType.simpleString()}, percent int, low long, high long, place long"
    wanted = values.sparkSession.createDataFrame(ranges, schema).withColumn(
        "width", F.expr(f"(high - low) div {parts} + 1"))
    inside = values.withColumnRenamed("g", "_g").join(
        F.broadcast(wanted), F.col("_g").eqNullSafe(F.col("g")) & F.col("v").between(F.col("low"), F.col("high")))
    counts = inside.groupBy(*wanted.columns, F.expr("(v - low) div width").alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("least"), F.max("v").alias("greatest"))
    upto = F.sum("n").over(Window.partitionBy("g", "percent").orderBy("part"))
    hit = counts.withColumn("upto", upto).filter("upto >= place and upto - n < place")
    return [(r.g, r.percent, r.least, r.greatest, r.place - (r.upto - r.n)) for r in hit.collect()]
