"""Find licence notices by an exact set-similarity join with templates.

A template is the set of a notice's telling words.  A block of text meets a template when it
contains at least ``threshold`` of these.  Blocks overlap by half, so a notice of up to half
a block always lies within one: ``NOTICE_BLOCK`` words hold each whole notice, ``BLOCK``
words each short form.  No block is compared with all templates:

* Words are ordered by how often the corpus has them, rarest first.  If a block must
  contain k of a template's n words, it has one of the first n - k + 1 (prefix filter).
* From the shared word on, in that order, the block must have k words left.  This is the
  length filter and the positional filter in one.
* What is left is counted exactly.

Short phrases such as ``mit license`` are templates that must be met in full; for them the
words must also stand side by side.  Null and empty texts have no words and no labels.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import license_notices as notices
from kirana.llm.storage import stored
from kirana.llm.text import words_of


#: Words in a block for short forms and for whole notices; blocks begin every half block.
BLOCK, NOTICE_BLOCK = 32, 512

#: Shorter words of a whole notice stand in most texts and tell nothing.
LEAST_LETTERS = 4


@dataclass(frozen=True)
class Template:
    """Words that stand for a licence; ``block`` is at least twice as many words as they take up in a text."""

    label: str
    words: str
    threshold: float = 0.8
    phrase: bool = False
    block: int = BLOCK


def notice(label: str, text: str, threshold: float = 0.8) -> Template:
    """Template of a whole notice, from its telling words."""
    words = re.findall("[0-9a-z]+", text.lower())
    telling = sorted({word for word in words if len(word) >= LEAST_LETTERS})
    return Template(label, " ".join(telling), threshold, block=NOTICE_BLOCK)


TEMPLATES = (
    Template("gpl", "gnu general public license", 1, phrase=True),
    Template("apache", "apache license", 1, phrase=True),
    Template("cc-by", "cc by", 1, phrase=True),
    Template("mit", "mit license", 1, phrase=True),
    Template("agpl", "gnu affero general public license", 1),
    Template("lgpl", "gnu lesser general public license", 1),
    Template("apache-2.0", "licensed apache license version 2 0"),
    Template("cc-by-nc", "licensed cc by nc 4 0", 0.9),
    Template("gpl-3.0", "licensed gnu general public license version 3", 0.9),
    notice("mit", notices.MIT),
    notice("bsd", notices.BSD),
    notice("isc", notices.ISC),
    notice("apache-2.0", notices.APACHE),
    notice("gpl", notices.GPL),
    notice("mpl-2.0", notices.MPL),
)


def telling_words(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Each document's number of words, and those that any template has with their places."""
    known = sorted({word for t in templates for word in t.words.split()})
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    return words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(known), F.struct(i.alias("at"), w.alias("word")))),
        lambda h: h.isNotNull()).alias("hits"))


def matching_blocks(hits: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Return (doc_id, template, share) for every block that meets a template.

    ``template`` is its place in ``templates``.  ``hits`` has (doc_id, at, word).
    """
    count = {r.word: r.n for r in hits.groupBy("word").agg(F.count("*").alias("n")).collect()}
    of_size = lambda block: {k: t for k, t in enumerate(templates) if t.block == block}
    return reduce(DataFrame.unionByName, [blocks_of_size(hits, of_size(block), block, count)
                                          for block in sorted({t.block for t in templates})])


def blocks_of_size(hits: DataFrame, templates: dict[int, Template], block: int, count: dict[str, int]) -> DataFrame:
    """Matches of the given templates in blocks of one size; ``count`` says how often the corpus has each word."""
    order = sorted({w for t in templates.values() for w in t.words.split()}, key=lambda w: (count.get(w, 0), w))
    rank = {word: k for k, word in enumerate(order)}
    index, held = [], {}
    for k, template in templates.items():
        ranks = sorted({rank[word] for word in template.words.split()})
        need = ceil(template.threshold * len(ranks) - 1e-9)
        held[k] = ranks
        index += [F.struct(F.lit(r).alias("word"), F.lit(k).alias("template"), F.lit(need).alias("need"))
                  for r in ranks[:len(ranks) - need + 1]]
    prefixes = hits.sparkSession.range(1).select(F.inline(F.array(*index)))
    half = block // 2
    ranked = F.array_position(F.lit(order), F.col("word")).cast("int") - 1
    blocks = (hits.filter(F.col("word").isin(order)).select("doc_id", ranked.alias("word"), F.explode(F.array(
                  F.floor(F.col("at") / half), F.floor(F.col("at") / half) - 1)).alias("block"))
              .groupBy("doc_id", "block").agg(F.sort_array(F.collect_set("word")).alias("words")))
    possible = (blocks.select("*", F.posexplode("words").alias("place", "word"))
                .join(F.broadcast(prefixes), "word").filter(F.size("words") - F.col("place") >= F.col("need")))
    of_template = F.element_at(F.create_map(*[F.lit(x) for pair in held.items() for x in pair]), F.col("template"))
    return (possible.withColumn("common", F.size(F.array_intersect("words", of_template)))
            .filter(F.col("common") >= F.col("need"))
            .select("doc_id", "template", (F.col("common") / F.size(of_template)).alias("share")))


def phrase_places(words: list[str]) -> Column:
    """Places where a phrase's words stand side by side, from the column ``hits``.

    All words of the phrase are hits, so they are neighbours there too.
    """
    def stands(hit: Column, i: Column) -> Column:
        same = hit["word"] == words[0]
        for k, word in enumerate(words[1:], 1):
            other = F.get("hits", i + k)
            same = same & F.coalesce((other["word"] == word) & (other["at"] == hit["at"] + k), F.lit(False))
        return F.when(same, hit["at"].cast("long"))

    return F.filter(F.transform("hits", stands), lambda at: at.isNotNull())


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Return one row per document with its phrases, labels and best share of a template.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.
    Base columns speak of the phrases only.
    """
    counted = stored(telling_words(docs, templates), "license-words")
    hits = counted.select("doc_id", F.inline("hits"))
    met = (matching_blocks(hits, templates).groupBy("doc_id")
           .agg(F.collect_set("template").alias("met"), F.max("share").alias("score")))
    phrases = [(k, t) for k, t in enumerate(templates) if t.phrase]
    none = F.array().cast("array<bigint>")
    joined = counted.join(met, "doc_id", "left").withColumns({
        f"_{k}": F.when(F.array_contains("met", k), phrase_places(t.words.split())).otherwise(none) for k, t in phrases})
    places = F.concat(*[F.col(f"_{k}") for k, _ in phrases])
    base = [F.when(F.size(f"_{k}") > 0, F.lit(t.label)) for k, t in phrases]
    more = [F.when(F.array_contains("met", k), F.lit(t.label)) for k, t in enumerate(templates) if not t.phrase]
    listed = lambda found: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))), ",")
    return joined.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), listed(base).alias("base_labels"), listed(base + more).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
