"""Count what conversations have in common: a trie of their first turns.

Every sequence of first turns is a node.  The conversations that begin with it are its
members; its subtree tells how many ways they go on and how many words need not be read
again when equal beginnings are processed once.

* A beginning is known by two 64-bit hashes, each the exclusive-or of a hash of every turn
  with its place.  Running hashes come from one window per conversation, and no list of
  turns is built.
* Sums over subtrees go up by bands.  Each node hands its values to itself and its ancestors
  within its band of ``height`` levels, so it is copied ``height`` times at most.  The top
  nodes of the bands then form a trie of their own, ``height`` times lower, which is summed
  in the same way; its totals go back to the ancestors in the band above.  A trie of depth d
  needs log(d) / log(height) such steps.

Turns are ordered by ``turn``, null first, then by role and text.  Null roles and texts count
as empty; repeated rows are turns of their own.  Rows without a conv_id belong to no
conversation.  An empty table has no nodes.  Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.llm.lookups import looked_up
from kirana.llm.storage import stored
from kirana.llm.text import word_count

HEIGHT = 8
KEY = ["high", "low"]

#: Ids that are written out together: those that agree in all but the last 12 bits.
ID_BITS = 12


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """Return one row for each node of the trie of (conv_id, turn, role, text).

    ``conversations`` may name further conv_ids that have no turn; they end at the root.
    ``conv_id`` is the smallest member, and with ``depth`` tells a node from all others.
    ``ends_sha256`` is the digest of the ids that end at the node, ascending and joined by commas.
    """
    paths = stored(beginnings(turns, conversations, height), "paths")
    nodes = stored(paths.groupBy(*KEY, "depth").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("words").alias("words"),
        F.any_value("above").alias("above")), "nodes")
    parent = F.try_element_at("above", F.lit(-1))
    children = nodes.filter("depth > 0").groupBy(parent["high"].alias("high"), parent["low"].alias("low")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie")

    own = nodes.select(*KEY, "depth", "above", F.when(F.col("n_children") == 0, 1).otherwise(0).alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = subtree_sums(own, paths, ["n_leaves", "saved_tokens"], height)
    parents = nodes.filter("n_children > 0").select(
        F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"),
        "n_children")
    named = nodes.withColumns({"parent_high": parent["high"], "parent_low": parent["low"]}).select(
        *KEY, "parent_high", "parent_low")
    named = looked_up(named.filter("parent_high is not null"), parents, ["parent_high", "parent_low"], "n_children")
    return (nodes.join(sums, KEY).join(named.select(*KEY, "parent_conv_id"), KEY, "left")
            .join(end_digests(paths), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def beginnings(turns: DataFrame, conversations: DataFrame | None, height: int) -> DataFrame:
    """For each conversation and number of first turns its key, last turn's words, and keys above."""
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    said = turns.filter("conv_id is not null").select("conv_id", "turn", text("role"), text("text"), F.lit(1).alias("said"))
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").filter("conv_id is not null"))
    roots = ids.distinct().select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                  F.lit("").alias("role"), F.lit("").alias("text"), F.lit(0).alias("said"))
    each = Window.partitionBy("conv_id")
    numbered = roots.unionByName(said).withColumn("depth", (F.row_number().over(
        each.orderBy("said", F.asc_nulls_first("turn"), "role", "text")) - 1).cast("long"))
    line = each.orderBy("depth")
    key = lambda seed: F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "role", "text")).otherwise(
        F.lit(0).cast("long"))).over(line.rowsBetween(Window.unboundedPreceding, 0))
    keyed = numbered.select("conv_id", "depth", key(1).alias("high"), key(2).alias("low"), word_count("text").alias("words"),
                            F.lead("depth").over(line).isNull().alias("ends"))
    return keyed.withColumn("above", keys_above(line, height))


def keys_above(line: Window, height: int) -> Column:
    return F.collect_list(F.struct(*KEY)).over(line.rowsBetween(-height, -1))


def subtree_sums(own: DataFrame, paths: DataFrame, values: list[str], height: int) -> DataFrame:
    """Sum ``values`` over every node's subtree, itself included; returns them by key."""
    deepest = own.agg(F.max("depth")).first()[0] or 0
    total = lambda rows: rows.groupBy(*KEY).agg(*[F.sum(v).alias(v) for v in values])
    levels, step = [], 1
    nodes = own
    while True:
        place = (F.floor(F.col("depth") / step) % height).cast("int")
        above = F.slice("above", F.size("above") - place + 1, place)
        within = nodes.select(F.explode(F.array_append(above, F.struct(*KEY))).alias("to"), *values)
        levels.append((nodes, stored(total(within.select("to.*", *values)), "bands")))
        if step * height > deepest:
            break
        step *= height
        line = Window.partitionBy("conv_id").orderBy("depth")
        tops = paths.filter(F.col("depth") % step == 0).select(*KEY, "depth", keys_above(line, height).alias("above"))
        tops = tops.groupBy(*KEY).agg(F.any_value("depth").alias("depth"), F.any_value("above").alias("above"))
        nodes = stored(tops.join(levels[-1][1], KEY), "tops")
    _, sums = levels.pop()
    while levels:
        nodes, within = levels.pop()
        below = nodes.select(*KEY, "above").join(sums, KEY).select(F.explode("above").alias("to"), *values)
        sums = stored(total(within.unionByName(below.select("to.*", *values))), "sums")
    return sums


def end_digests(paths: DataFrame) -> DataFrame:
    """Digest of the ids that end at each node.

    Ids are first written out in runs.  A digest needs them in order, but only its running state
    is kept, so a node where a third of all conversations end needs no more memory than another.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    runs = paths.filter("ends").groupBy(*KEY, F.shiftright("conv_id", ID_BITS).alias("run")).agg(
        F.array_join(ids, ",").alias("ids"))
    return (runs.repartition(*KEY).sortWithinPartitions(*KEY, "run")
            .mapInArrow(digest_runs, "high long, low long, ends_sha256 string"))


def digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest runs of ids that come sorted by node."""
    node, state = None, None

    def rows(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(
            (pa.int64(), pa.int64(), pa.string()))], [*KEY, "ends_sha256"])

    for batch in batches:
        found = []
        for high, low, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
            if (high, low) == node:
                state.update(b",")
            else:
                if node:
                    found.append((*node, state.hexdigest()))
                node, state = (high, low), hashlib.sha256()
            state.update(ids.encode())
        yield rows(found)
    if node:
        yield rows([(*node, state.hexdigest())])
