"""Find documents that hold test items of a benchmark.

For each item, document windows with the item's number of words are compared with it:

1. Windows are laid where a document has any shingle of the item, so that the shingle
   stands at the same place in both.  A window without one cannot be similar.  Windows
   that would reach past the document's edge are moved to the nearest place inside, and a
   document shorter than the item is one window.
2. A similar window holds at least the share ``least`` of the item's shingles, so of any
   larger rest of them it holds one.  Windows are paired with the items whose rarest
   shingles, just more than that rest, they have one of.  No similar pair is lost.
3. The remaining pairs are compared exactly: shingles weighted by how often they occur,
   common weight over total weight.

A document with a window of similarity ``least`` or more is contaminated.  Items with
fewer words than a shingle, null and empty ones are too short to tell and match nothing.
Null and empty documents are clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.storage import chosen, stored
from kirana.llm.text import words_of

SHINGLE, LEAST = 5, 0.8

#: Shingles of benchmark items up to which their list is sent to every executor (about 100 MB).
MOST_SHINGLES = 4_000_000


def shingles(words: Column, size: int) -> Column:
    """Neighbouring words side by side as an array of structs; the last ones have nulls."""
    return F.arrays_zip(*[F.slice(words, k + 1, 1 << 30).alias(f"w{k}") for k in range(size)])


def shingle_rows(rows: DataFrame, words: str, size: int) -> DataFrame:
    """One row per shingle with its place ``at`` and hash ``shingle``, besides the other columns."""
    placed = rows.select("*", F.posexplode(shingles(F.col(words), size)).alias("at", "_s"))
    fields = [F.col("_s").getField(f"w{k}") for k in range(size)]
    return (placed.filter(fields[-1].isNotNull()).withColumn("shingle", F.xxhash64(*fields)).drop("_s", words))


def telling_shingles(item_shingles: DataFrame, least: float) -> DataFrame:
    """Return (item_id, item_words, shingle): the rarest shingles of each item, one of which any similar window has."""
    held = item_shingles.groupBy("item_id", "n_words", "shingle").agg(F.count("*").alias("n"))
    spread = item_shingles.groupBy("shingle").agg(F.count("*").alias("spread"))
    by_item = Window.partitionBy("item_id")
    rarest = by_item.orderBy("spread", "shingle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (held.join(spread, "shingle")
            .withColumn("before", F.sum("n").over(rarest) - F.col("n")).withColumn("total", F.sum("n").over(by_item))
            .filter(F.col("before") <= (1 - least) * F.col("total") + 1e-6)
            .select("item_id", F.col("n_words").alias("item_words"), "shingle"))


def laid_windows(docs: DataFrame, item_shingles: DataFrame, size: int, least: float) -> DataFrame:
    """Return (doc_id, start, n_words, item_words): windows laid by a shingle shared with an item.

    ``n_words`` is less than the item's number of words only where the document is shorter.
    Documents too short to reach the least similarity get no window.
    """
    known = item_shingles.select("shingle", F.col("at").alias("item_at"), F.col("n_words")).distinct()
    if known.count() <= MOST_SHINGLES:
        known = F.broadcast(known)
    words = docs.select("doc_id", words_of(F.col("text")).alias("words")).withColumn("total", F.size("words"))
    return (shingle_rows(words, "words", size).join(known, "shingle")
            .select("doc_id", (F.col("at") - F.col("item_at")).alias("start"), "total",
                    F.least("n_words", "total").alias("n_words"), F.col("n_words").alias("item_words"))
            .filter((F.col("n_words") - size + 1) / (F.col("item_words") - size + 1) >= least)
            .withColumn("start", F.greatest(F.lit(0), F.least("start", F.col("total") - F.col("n_words"))))
            .drop("total").distinct())


def contaminated_windows(docs: DataFrame, items: DataFrame, size: int = SHINGLE, least: float = LEAST) -> DataFrame:
    """Return (doc_id, start, n_words, item_id, similarity) for windows that hold an item."""
    items = stored(items.select("item_id", words_of(F.col("text")).alias("words"))
                   .withColumn("n_words", F.size("words")).filter(F.col("n_words") >= size), "items")
    item_shingles = stored(shingle_rows(items, "words", size), "item-shingles")
    windows = stored(laid_windows(docs, item_shingles, size, least), "windows")
    held = chosen(docs.select("doc_id", "text"), windows).select("doc_id", words_of(F.col("text")).alias("words"))
    keys = ["doc_id", "start", "n_words", "item_words"]
    texts = stored(windows.join(held, "doc_id").select(
        *keys, F.slice("words", F.col("start") + 1, F.col("n_words")).alias("words")), "window-words")
    telling = stored(telling_shingles(item_shingles, least), "telling-shingles")
    if telling.count() <= MOST_SHINGLES:
        telling = F.broadcast(telling)
    near = (shingle_rows(texts, "words", size).join(telling, ["item_words", "shingle"])
            .select(*keys, "item_id").distinct())
    of_window = shingle_rows(texts, "words", size).groupBy(*keys, "shingle").agg(F.count("*").alias("n"))
    of_item = item_shingles.groupBy("item_id", "shingle").agg(F.count("*").alias("item_n"))
    common = (near.join(of_window, keys).join(of_item, ["item_id", "shingle"])
              .groupBy(*keys, "item_id").agg(F.sum(F.least("n", "item_n")).alias("common")))
    weight = F.col("n_words") + F.col("item_words") - 2 * (size - 1)
    return (common.withColumn("similarity", F.col("common") / (weight - F.col("common")))
            .filter(F.col("similarity") >= least).drop("common", "item_words"))


def find_contamination(docs: DataFrame, items: DataFrame, size: int = SHINGLE, least: float = LEAST) -> DataFrame:
    """Return (doc_id, contaminated, items, similarity) with one row per document."""
    found = contaminated_windows(docs, items, size, least).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"), F.max("similarity").alias("similarity"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document, with the benchmark items that it holds."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
