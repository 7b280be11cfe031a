"""Find near-duplicate documents: MinHash with tensored tables, then exact checks.

A document is the set of its distinct word shingles.  Two documents are linked when
``100 * common >= percent * union``.  Components of links are the duplicate groups.

* Equal sets are merged first, so thousands of copies cost as much as one document.
* Tensored banding: two collections of ``side`` short minhash keys are drawn, and each
  pair of one key from either forms a table key.  ``side * side`` tables then need only
  ``2 * side`` keys of ``rows`` minhashes.  With 10 keys of 2 minhashes, a pair at 85 %
  likeness shares no table with a chance of about 5 in a million.
* In each table bucket every document is paired with the bucket's smallest id, the
  centre, so the pairs grow with the documents and not with the square of a group.
* Every pair is measured on full shingle sets.  Members too far from their centre get a
  new one: those whose differences from the old centre have a common minhash are measured
  against the smallest id among them.  This links a family of near copies that only share
  some text with a smaller document, with one link for each copy.
* A centre's members that are in different groups by then may still be linked.  Only
  members of different groups are compared, in blocks of bounded size, and each gives at
  most one link to another group.

A text with fewer words than a shingle is one shingle; a null, empty or blank text has
no shingle and is linked with nothing.  Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.components import connected_components
from kirana.llm.lookups import looked_up
from kirana.llm.storage import MOST_IDS, chosen, stored
from kirana.llm.words import LOWER, WORD_BASE, chunks, mix, spans, split_words, text_buffer

SIDE, ROWS = 10, 2

#: Bytes of differing shingles in one part of a centre's members; two parts are compared in about 200 MB.
BLOCK_BYTES = 16 << 20

#: Minhashes of a far member's differences; near copies among them miss all with a chance of 1 in 100.
MARKS = 4

#: Most old centres whose new centres' differences are broadcast.
HEAVY_FAMILIES = 500

SIGNATURE = "doc_id long, n_shingles long, set_high long, set_low long, left array<long>, right array<long>"


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                    side: int = SIDE, rows: int = ROWS) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), one row per document.

    ``component_id`` is the smallest doc_id of the group; that document is kept.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(partial(signatures, shingle=shingle, side=side, rows=rows), SIGNATURE),
                    "signatures")
    key = ["set_high", "set_low"]
    full = signed.filter("n_shingles > 0").select("doc_id", "n_shingles", *key)
    classes = stored(full.groupBy(*key).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")), "classes")
    first = signed.join(classes, (signed.doc_id == classes.class_id), "left_semi")
    links = similar_sets(docs, candidate_pairs(first), shingle, percent)
    groups = connected_components(links)
    grouped = stored(classes.join(groups, classes.class_id == groups.id, "left").select(
        *key, "n", F.coalesce("component", "class_id").alias("component_id")), "groups")
    alone = signed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (looked_up(full, grouped, key, "n").select("doc_id", "n_shingles", "component_id").unionByName(alone)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=3, percent=85)


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Distinct (centre, member) pairs of documents that share a table bucket.

    One bucket is enough: two near copies that share many may find another centre in each.
    """
    keys = signed.select("doc_id", F.explode(F.flatten(F.transform("left", lambda x, i: F.transform(
        "right", lambda y, j: F.xxhash64(x, y, i, j))))).alias("bucket"))
    centres = stored(keys.groupBy("bucket").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n"))
                     .filter("n > 1").select("bucket", "centre"), "centres")
    return (keys.join(centres, "bucket").filter("doc_id <> centre")
            .select("centre", F.col("doc_id").alias("member")).distinct())


def similar_sets(docs: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between documents that are close enough, given pairs with common centres."""
    pairs = stored(pairs, "pairs")
    named = pairs.select(F.explode(F.array("centre", "member")).alias("doc_id"))
    texts = stored(chosen(docs, named), "candidates")
    members = pairs.join(texts.withColumnRenamed("doc_id", "member"), "member")
    centres = texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("base"))
    apart = stored(members.join(centres, "centre").mapInArrow(
        partial(differences, shingle=shingle), "centre long, member long, size int, common int, differ int, "
        "apart binary, marks array<long>"), "differences")
    close = apart.filter(is_near(percent)).select(F.col("centre").alias("a"), F.col("member").alias("b"))
    links = stored(close.unionByName(new_centre_links(apart, percent)).distinct(), "close")
    groups = connected_components(links)

    def family(rows: pa.Table) -> pa.Table:
        return family_links(rows, percent)

    known = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return known.unionByName(family_blocks(apart, groups, percent).groupBy("centre", "block").applyInArrow(
        family, "a long, b long"))


def is_near(percent: int) -> Column:
    """Whether a member is close enough to its centre to be linked with it."""
    return F.col("common").cast("long") * 100 >= (F.col("common").cast("long") + F.col("differ")) * percent


def new_centre_links(apart: DataFrame, percent: int) -> DataFrame:
    """Links of members far from their centre to the smallest id among those with a common mark."""
    far = apart.filter(~is_near(percent))
    marked = stored(far.select("centre", "member", F.posexplode("marks").alias("k", "mark")), "marks")
    chosen_ids = marked.groupBy("centre", "k", "mark").agg(F.min("member").alias("new_centre"), F.count("*").alias("n"))
    chosen_ids = stored(chosen_ids.filter("n > 1"), "new-centres")
    pairs = looked_up(marked, chosen_ids, ["centre", "k", "mark"], "n").filter("member <> new_centre").select(
        "centre", "member", "new_centre").distinct()
    pairs = stored(pairs.join(far.select("centre", "member", "size", "apart"), ["centre", "member"]), "far")
    counts = pairs.groupBy("centre", "new_centre").agg(F.count("*").alias("n"))
    bases = stored(far.select("centre", F.col("member").alias("new_centre"), F.col("size").alias("base_size"),
                              F.col("apart").alias("base")).join(counts, ["centre", "new_centre"]), "bases")
    return looked_up(pairs, bases, ["centre", "new_centre"], "n", HEAVY_FAMILIES).select(
        "member", "new_centre", "size", "apart", "base_size", "base").mapInArrow(
        partial(close_by_differences, percent=percent), "a long, b long")


def family_blocks(apart: DataFrame, groups: DataFrame, percent: int, most: int = BLOCK_BYTES) -> DataFrame:
    """Members of one centre that may link different groups, dealt into blocks of bounded size.

    Members close to the centre are in its group, so an open link has a far member.  The share of
    shingles in which two sets differ obeys the triangle inequality, so a far member can't be linked
    with one that is much closer to the centre.  A centre's members outside its largest group are cut
    into parts and so are all its open members; each pair of parts is a block, so every open pair meets
    in one.  A centre whose open members are all in one group needs none.
    """
    gap = F.col("differ") / (F.col("differ") + F.col("common"))
    sizes = apart.select("centre", "member", gap.alias("gap"), (F.col("differ") * F.lit(8)).cast("long").alias("bytes"),
                         is_near(percent).alias("near"))
    far = sent(sizes.filter("not near").groupBy("centre").agg(
        (F.min("gap") - (1 - percent / 100) - 1e-9).alias("least_gap")), "far")
    named = groups.select(F.col("id").alias("member"), "component")
    held = stored(sizes.join(far, "centre").filter("gap >= least_gap").join(named, "member", "left").select(
        "centre", "member", "bytes", F.coalesce("component", "member").alias("component")), "open")
    by_group = held.groupBy("centre", "component").agg(F.sum("bytes").alias("bytes"))
    plan = sent(by_group.groupBy("centre").agg(
        F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"), F.max_by("component", "bytes").alias("major"),
        F.count("*").alias("groups")).filter("groups > 1").select(
        "centre", "major", F.ceil((F.col("bytes") - F.col("largest")) / most).alias("minor_parts"),
        F.ceil(F.col("bytes") / most).alias("parts")), "blocks")
    part = lambda n: F.pmod(F.xxhash64("member"), F.greatest(F.col(n), F.lit(1)))
    among_all = F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("minor_parts"), F.lit(1)) - 1),
                            lambda k: k * F.col("parts") + part("parts"))
    as_minor = F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("parts"), F.lit(1)) - 1),
                           lambda k: part("minor_parts") * F.col("parts") + k)
    minor = F.col("component") != F.col("major")
    blocks = F.when(minor, F.array_union(among_all, as_minor)).otherwise(among_all)
    dealt = held.join(plan, "centre").select("centre", "member", "component", minor.alias("minor"),
                                             F.explode(blocks).alias("block"))
    return apart.drop("marks").join(dealt, ["centre", "member"])


def sent(rows: DataFrame, label: str) -> DataFrame:
    """A stored table that goes to every executor unless it is very long."""
    rows = stored(rows, label)
    return F.broadcast(rows) if rows.count() <= MOST_IDS else rows


def shingle_hashes(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in order, and where each text's begin."""
    data, offsets = text_buffer(column)
    words = split_words(LOWER[data], offsets)
    count = np.diff(words.first)
    each = np.where(count >= shingle, count - shingle + 1, np.minimum(count, 1))
    ends = np.cumsum(each)
    text = np.repeat(np.arange(len(each)), each)
    at = np.arange(len(text)) - np.repeat(ends - each, each) + words.first[text]
    upto = np.minimum(at + shingle, words.first[text + 1])
    found = mix(spans(words.hashes(), at, upto, WORD_BASE))
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.r_[True, (np.diff(found) != 0) | (np.diff(text) != 0)][:len(found)]
    found, text = found[new], text[new]
    return found, np.searchsorted(text, np.arange(len(column) + 1))


def signatures(batches: Iterable[pa.RecordBatch], shingle: int, side: int, rows: int) -> Iterator[pa.RecordBatch]:
    """For each text the size and a digest of its shingle set, and its two collections of keys."""
    seeds = mix(np.arange(1, 2 * side * rows + 1, dtype=np.uint64) * np.uint64(WORD_BASE))
    for batch in (c for b in batches for c in chunks(b, "text", 1 << 19)):
        found, first = shingle_hashes(batch.column("text"), shingle)
        size = np.diff(first)
        full = np.flatnonzero(size)
        low = np.zeros((len(seeds), len(batch)), np.uint64)
        total = np.zeros((2, len(batch)), np.uint64)
        if len(full):
            at = first[:-1][full]
            for k, seed in enumerate(seeds):
                low[k, full] = np.minimum.reduceat((found ^ seed) * (seed | np.uint64(1)), at)
            total[0, full] = np.add.reduceat(mix(found ^ seeds[0]), at)
            total[1, full] = np.add.reduceat(mix(found ^ seeds[1]), at)
        keys = np.zeros((2 * side, len(batch)), np.uint64)
        for k in range(rows):
            keys = mix(keys * np.uint64(3) + low[k::rows])
        signed = lambda x: np.ascontiguousarray(x).view(np.int64)
        lists = [pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * side, signed(part.T).ravel())
                 for part in (keys[:side], keys[side:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(signed(total[0])),
             pa.array(signed(total[1])), *lists],
            ["doc_id", "n_shingles", "set_high", "set_low", "left", "right"])


def differences(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Shingles in which each member and its centre differ, and minhashes of them."""
    seeds = mix(np.arange(1, MARKS + 1, dtype=np.uint64) * np.uint64(WORD_BASE))[:, None]
    for batch in (c for b in batches for c in chunks(b, "text", 1 << 19)):
        own, bases = (shingle_hashes(batch.column(name), shingle) for name in ("text", "base"))
        size, common, differ, apart, marks = [], [], [], [], []
        for k in range(len(batch)):
            mine, base = (found[first[k]:first[k + 1]] for found, first in (own, bases))
            both = np.concatenate([mine, base])
            both.sort()
            twice = both[1:] == both[:-1]
            alone = np.ones(len(both), bool)
            alone[1:] &= ~twice
            alone[:-1] &= ~twice
            size.append(len(mine))
            common.append(int(twice.sum()))
            differ.append(int(alone.sum()))
            apart.append(both[alone].tobytes())
            marks.append(np.min((both[alone] ^ seeds) * (seeds | np.uint64(1)), axis=1, initial=~np.uint64(0)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("centre"), batch.column("member"), pa.array(size, pa.int32()),
             pa.array(common, pa.int32()), pa.array(differ, pa.int32()), pa.array(apart, pa.binary()),
             pa.array(marks, pa.list_(pa.int64()))],
            ["centre", "member", "size", "common", "differ", "apart", "marks"])


def close_enough(both: np.ndarray, gap: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with ``both`` shingles in all, of which ``gap`` are in one only, are linked."""
    return (100 - percent) * both >= (100 + percent) * gap


def close_by_differences(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between members and new centres, told by how each differs from the old centre."""
    for batch in batches:
        sizes = [batch.column(c).to_numpy().astype(np.int64) for c in ("size", "base_size")]
        gap = np.array([len(np.setxor1d(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), assume_unique=True))
                        for pair in zip(batch.column("apart"), batch.column("base"))], np.int64)
        near = pa.array(close_enough(sizes[0] + sizes[1], gap, percent))
        yield pa.RecordBatch.from_arrays([batch.column("new_centre").filter(near), batch.column("member").filter(near)],
                                         ["a", "b"])


def family_links(rows: pa.Table, percent: int) -> pa.Table:
    """Links between members of different groups in a block, one for each pair of groups that meet.

    A pair's distinct shingles on either side are those in which exactly one of the two
    differs from the centre, so ``union - common`` follows from the difference sets.
    Groups that are linked count as one from then on.
    """
    member = rows.column("member").to_numpy()
    size = rows.column("size").to_numpy().astype(np.int64)
    group = np.unique(rows.column("component").to_numpy(), return_inverse=True)[1]
    apart = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("apart").combine_chunks()]
    differ = np.array([len(x) for x in apart])
    value, which = np.unique(np.concatenate(apart), return_inverse=True)
    owner = np.repeat(np.arange(len(apart)), differ)
    begins = np.r_[0, np.cumsum(differ)]
    posting = owner[np.argsort(which, kind="stable")]
    starts = np.r_[0, np.cumsum(np.bincount(which, minlength=len(value)))]
    # The lowest and highest group that hold a value tell whether only one does.
    low, high = (f.reduceat(group[posting], starts[:-1]) if len(value) else group[:0] for f in (np.minimum, np.maximum))
    links = []
    for u in np.flatnonzero(rows.column("minor").to_numpy()):
        mine = which[begins[u]:begins[u + 1]]
        elsewhere = mine[low[mine] != high[mine]]
        # No other group has these differences, so they alone can keep the two apart.
        if (group == group[u]).all() or (differ[u] - len(elsewhere)) * percent > (100 - percent) * size[u]:
            continue
        hits = np.bincount(np.concatenate([posting[starts[s]:starts[s + 1]] for s in elsewhere]),
                           minlength=len(apart)) if len(elsewhere) else np.zeros(len(apart), int)
        close = close_enough(size[u] + size, differ[u] + differ - 2 * hits, percent) & (group != group[u])
        for v in np.flatnonzero(close):
            if group[v] != group[u]:
                links.append((member[u], member[v]))
                group[group == group[v]] = group[u]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})
