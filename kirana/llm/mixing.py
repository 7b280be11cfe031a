"""Mix sources of text to target weights, to the word.

Each source gets a share of the words to train on.  Documents are taken in a random but
repeatable order, whole sources again and again if their share exceeds them, and the
last pass is cut at the exact budget:

1. Each document gets a random key, a hash of its id.  A source's range of keys is cut
   into slots of about ``SLOT_DOCUMENTS`` documents, so a source with a third of all
   documents is spread over as many tasks as it needs.
2. Sizes are summed by slot, and running sums over the slots give each slot's start.
3. Within its slot, each document adds the sizes before it.  What lies before the budget
   is taken.

Only ids, sources and sizes are shuffled, never texts.  A null or empty text has no words
and is never taken.  Null is a source of its own.  Rows that repeat a doc_id are taken one
by one.  Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.storage import stored
from kirana.llm.text import WHITE, word_count

#: Documents that are sorted together.
SLOT_DOCUMENTS = 4_000


def source_targets(sources: DataFrame, share: float, most: float = 2.0) -> DataFrame:
    """Add ``target``, the words to take from each source of (source, source_size, weight).

    Targets follow the weights and add up to ``share`` times all words.  None exceeds ``most``
    times its source: what is cut off there is shared among the others by weight.  Sources
    without a positive weight get nothing.  This table has one row for each source.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * F.lit(float(most))
    every = Window.partitionBy(F.lit(0))
    # Sources that fill up first come first; what they leave is the level of all later ones.
    filling = every.orderBy((F.when(weight > 0, cap / weight)).asc_nulls_last(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rest = F.sum("w").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sources.withColumns({"w": weight, "cap": F.when(weight > 0, cap).otherwise(0.0)})
            .withColumn("level", F.when(F.col("w") > 0, left / rest))
            .withColumn("target", F.least("cap", F.coalesce(F.max("level").over(every) * F.col("w"), F.lit(0.0))))
            .drop("w", "cap", "level"))


def mix_sources(docs: DataFrame, weights: Column, share: float, most: float = 2.0, seed: int = 0,
                slot_documents: int = SLOT_DOCUMENTS) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, taken) for every document.

    ``weights`` gives a source's weight from the columns ``source``, ``source_size`` and
    ``place``, its number from 0 by code point, null last.  ``taken`` counts the words to train
    on, repeats included; a source's add up to its target, rounded to whole words.
    """
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    placed = totals.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    sources = stored(source_targets(placed.withColumn("weight", weights), share, most).select(
        F.col("source").alias("_source"), "source_size", "target", F.ceil(F.col("n") / slot_documents).alias("slots")),
        "sources")

    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    keyed = (sizes.withColumn("key", key).join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("slot", F.floor(F.col("key") / F.lit(2.0 ** 63) * F.col("slots"))))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("source", "slot").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("slot").alias("_slot"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "slot").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = keyed.drop("_source").withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))

    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - passes * F.col("source_size") - F.col("start") - F.col("before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last))
    return ranked.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slot") == F.col("_slot"))).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts to train on, as (doc_id, copy, text): whole ones first, then the part that is cut off.

    Rows of ``docs`` that share a doc_id each get the most that ``mix`` takes of it.
    """
    parts = F.split("text", f"(?<={WHITE})(?!{WHITE})")
    # White space before the first word is a part of its own.
    lead = F.when(F.col("text").rlike(f"^{WHITE}"), 1).otherwise(0)
    amounts = mix.filter("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("taken"))
    size = word_count("text")
    copies = F.ceil(F.col("taken") / F.col("size"))
    return (docs.select("doc_id", "text").join(amounts, "doc_id").withColumn("size", size).filter("size > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
            .withColumn("words", F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")))
            .select("doc_id", "copy", F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(
                F.array_join(F.slice(parts, F.lit(1), (F.col("words") + lead).cast("int")), "")).alias("text")))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of half as many words again takes of each document, with sources weighing 3, 1, 2 in turn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    weights = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), F.col("place") % 3 + 1)
    return mix_sources(docs, weights, share=1.5).drop("source")
