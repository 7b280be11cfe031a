"""Rank all documents for each of many short texts by the terms they share.

Scores are sums over terms, so the scores of many items and documents are a product of two
matrices: how often each item holds a term, times what the term adds to each document.

* Only terms of the items matter.  A first pass reduces every text to these terms and their
  counts; a second one turns 512 documents at a time into a dense tile of impacts.
* Items are tiled too, so a tile multiplies only the terms that its items hold.
* The product runs in float64.  All impacts are whole numbers, and an item's terms are cut into
  parts whose sums stay below 2**53, so every score is exact.
* Each task keeps the best documents of every item, equal scores by smaller doc_id, and these
  lists are merged.

Items go to the tasks in blocks of bounded size, one pass over the terms for each.  Null and
empty texts have no terms: such documents are found by no item, and such items find none.
Documents without a doc_id are left out.  Repeated documents are ranked each; repeated items
count once, and different texts under one item_id are ranked apart.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.storage import stored
from kirana.llm.words import LOWER, chunks, split_words, text_buffer

#: Bytes of item texts that go to every task at a time.
BLOCK_BYTES = 4 << 20

#: Items and documents in a tile; with 5,000 terms it takes 20 MB.
TILE_ITEMS, TILE_DOCUMENTS = 64, 512

#: Everything in ASCII but letters and digits parts terms.
APART = np.zeros(256, bool)
APART[[b for b in range(128) if not chr(b).isalnum()]] = True

#: A term's weight times this bounds what it adds to a document.
MOST_IMPACT = 1_000_000
EXACT = 1 << 53


@dataclass(frozen=True)
class Items:
    """A block of items: ``count[k]`` times item ``item[k]`` holds the term ``terms[term[k]]``."""

    terms: np.ndarray
    item: np.ndarray
    term: np.ndarray
    count: np.ndarray
    n: int

    @classmethod
    def of(cls, texts: list[str]) -> Items:
        words = terms_of(pa.array(texts, pa.large_string()))
        terms, term = np.unique(words.hashes(), return_inverse=True)
        pair, count = np.unique(words.text * max(1, len(terms)) + term, return_counts=True)
        return cls(terms, pair // max(1, len(terms)), pair % max(1, len(terms)), count, len(texts))


def terms_of(column: pa.Array):
    data, offsets = text_buffer(column)
    return split_words(LOWER[data], offsets, APART)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return (item_id, rank, doc_id, score): for each item its ``k`` best documents with a score above 0."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    items = stored(items.select("item_id", "text").distinct().withColumn("bytes", F.octet_length("text")), "items")
    blocks = -(-(items.agg(F.sum("bytes")).first()[0] or 0) // block_bytes)
    found = []
    for block in range(max(1, blocks)):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks))) == block)
        found.append(best_of_block(docs, [(r.item_id, r.text or "") for r in rows.collect()], items.schema["item_id"], k))
    return reduce(DataFrame.unionByName, found)


def best_of_block(docs: DataFrame, rows: list[tuple], id_field, k: int) -> DataFrame:
    spark = docs.sparkSession
    items = Items.of([text for _, text in rows])
    held = stored(docs.mapInArrow(partial(item_terms, terms=items.terms),
                                  "doc_id long, n long, terms array<int>, counts array<int>"), "terms")
    whole = held.filter("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    # One row for each term of the block's items, however many documents there are.
    holding = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * whole.documents + 2) / (2 * holding.get(t, 0) + 1)))
                        for t in range(len(items.terms))], np.int64)
    best = held.filter("size(terms) > 0").mapInArrow(
        partial(best_of_partition, items=items, weights=weights, documents=whole.documents, terms=whole.terms, k=k),
        "item int, doc_id long, score long")
    # Lists of all tasks are merged in two steps, so no item's lists meet in one task at once.
    order = [F.desc("score"), "doc_id"]
    some = best.withColumn("part", F.spark_partition_id() % 64)
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order))).filter(
        F.col("rank") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).filter(
        F.col("rank") <= k)
    names = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(rows)],
                                  f"item int, item_id {id_field.dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def item_terms(batches: Iterable[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each text how many terms it has, and which of the given ones how often."""
    for batch in (c for b in batches for c in chunks(b, "text")):
        words = terms_of(batch.column("text"))
        hashes = words.hashes()
        at = np.searchsorted(terms, hashes)
        at[at == len(terms)] = 0
        known = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
        pair, count = np.unique(words.text[known] * max(1, len(terms)) + at[known], return_counts=True)
        ends = np.searchsorted(pair, np.arange(len(batch) + 1) * max(1, len(terms))).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, v.astype(np.int32)) for v in (pair % max(1, len(terms)), count)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.first).astype(np.int64)), *lists],
                                         ["doc_id", "n", "terms", "counts"])


def item_tiles(items: Items, weights: np.ndarray, exact: int = EXACT) -> list[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For each tile its first item, the terms it needs, and its counts in parts whose scores stay exact."""
    most = max(1, exact // (MOST_IMPACT * max(1, int(weights.max(initial=1)))) - 1)
    tiles = []
    for first in range(0, items.n, TILE_ITEMS):
        mine = (items.item >= first) & (items.item < first + TILE_ITEMS)
        terms, place = np.unique(items.term[mine], return_inverse=True)
        counts = np.zeros((min(TILE_ITEMS, items.n - first), len(terms)))
        counts[items.item[mine] - first, place] = items.count[mine]
        upto = np.cumsum(counts, axis=1)
        parts = [np.clip(upto, low, low + most) - np.clip(upto - counts, low, low + most)
                 for low in range(0, int(upto.max(initial=0)), most)]
        tiles.append((first, terms, parts))
    return tiles


def best_of_partition(batches: Iterable[pa.RecordBatch], items: Items, weights: np.ndarray, documents: int, terms: int,
                      k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a partition for every item."""
    tiles = item_tiles(items, weights)
    best = np.zeros((0, 3), np.int64)
    least = np.zeros(items.n, np.int64)
    for batch in batches:
        for at in range(0, len(batch), TILE_DOCUMENTS):
            tile = batch.slice(at, TILE_DOCUMENTS)
            ids, n = (tile.column(c).to_numpy() for c in ("doc_id", "n"))
            held, tf = tile.column("terms").flatten().to_numpy(), tile.column("counts").flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(tile)), tile.column("terms").value_lengths().to_numpy())
            length = 75 + 25 * n * documents // terms
            impact = weights[held] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
            found = [best]
            for first, needed, parts in tiles:
                place = np.full(len(weights), -1)
                place[needed] = np.arange(len(needed))
                rows = place[held]
                dense = np.zeros((len(needed), len(tile)))
                dense[rows[rows >= 0], doc[rows >= 0]] = impact[rows >= 0]
                scores = sum(((part @ dense).astype(np.int64) for part in parts), np.zeros((1, 1), np.int64))
                item, hit = np.nonzero((scores > 0) & (scores >= least[first:first + TILE_ITEMS, None]))
                found.append(np.stack([item + first, ids[hit], scores[item, hit]], 1))
            best = np.concatenate(found)
            best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
            begins = np.searchsorted(best[:, 0], np.arange(items.n + 1))
            best = best[np.arange(len(best)) - begins[best[:, 0]] < k]
            begins = np.searchsorted(best[:, 0], np.arange(items.n + 1))
            full = np.diff(begins) == k
            least[full] = best[begins[1:][full] - 1, 2]
    yield pa.RecordBatch.from_arrays([pa.array(best[:, 0].astype(np.int32)), pa.array(best[:, 1]), pa.array(best[:, 2])],
                                     ["item", "doc_id", "score"])
