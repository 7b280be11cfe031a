"""Groups of linked documents, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.lookups import looked_up
from kirana.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each round points every node at the smallest id among itself and its neighbours, and
    every neighbour at that id too (large star, then small star), which halves the depth
    of long chains.  Rounds end when the links no longer change.  Links from a node to
    itself and repeated links do no harm; no links give no rows.
    """
    edges = stored(_ordered(links.select("a", "b")), "links")
    state = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return members.unionByName(roots).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a <> b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at the smallest id it knows."""
    smaller = edges.groupBy("a").agg(F.min("b").alias("m"))
    larger = stored(edges.groupBy(F.col("b").alias("a")).agg(F.count("*").alias("n")).join(smaller, "a", "left").select(
        "a", F.coalesce("m", "a").alias("m"), "n"), "stars")
    pointed = looked_up(edges.select(F.col("b").alias("a"), F.col("a").alias("c")), larger, ["a"], "n")
    return _ordered(pointed.select(F.col("c").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    edges = stored(edges, "links")
    least = stored(edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "stars")
    moved = looked_up(edges, least, ["a"], "n").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.unionByName(least.select("a", F.col("m").alias("b"))))
