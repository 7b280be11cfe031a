"""Find personal data: known forms first, then unseen identifiers by their context.

Some identifiers have a form of their own: e-mail and network addresses, card and phone
numbers, long keys.  These are the seeds.  Others are only told by the words before them,
such as an account number after ``account no``.  Bootstrapping finds them:

1. Every seed and every other token with digits is a mention.  The two words before it
   are its pattern, with digits written as 0.
2. Mentions make a graph of patterns and values.  Seeds have score 1.  A pattern scores
   the mean of its values, less if it has few; a value scores its best pattern.  After a
   few rounds of this, patterns that mostly introduce personal data stand out.
3. Mentions after a pattern with a high score and enough different values are personal
   data too, of the kind that most of the pattern's seeds have.

The text is read once; the graph holds mentions only.  Both the patterns and the values
are aggregated before they are joined, so a pattern with a third of all mentions is one
row.  Spans count code points from 0, with the end left out.  Null and empty texts have
no spans.  Spans of different kinds may overlap.  Each row is judged by its own text, so rows
that repeat, share a doc_id or have none stay as many as they were.  The pattern before a
mention is looked for in the 60 characters before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.storage import stored

#: Possessive quantifiers and looks behind keep matching linear on very long texts; the
#: matches are those of the plain forms.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KEY = r"(?<![A-Za-z0-9])(?=[0-9]*+[a-f])[0-9a-f]{32,}+(?![A-Za-z0-9])"
#: Any other token of six characters or more with a digit.
TOKEN = r"(?<![A-Za-z0-9._@+-])(?=[A-Za-z._@+-]*+[0-9])[A-Za-z0-9._@+-]{6,}+"

#: Kinds with a form of their own, in the order in which equal starts are listed.
FORMS = ("email", "ip", "card", "phone")


@dataclass(frozen=True)
class Bootstrap:
    """Rounds of scoring, and what a pattern needs to be trusted."""

    rounds: int = 3
    least_score: float = 0.8
    least_values: int = 10
    doubt: float = 1.0


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, as structs of start, end, value and the text before."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string>>").alias("found"))

    def add(held: Column, pair: Column) -> Column:
        begin = held["at"] + F.length(pair["before"])
        end = begin + F.length(pair["value"])
        return F.struct(end.alias("at"), F.array_append(held["found"], F.struct(
            begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
            F.substring(pair["before"], -60, 60).alias("before"))).alias("found"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda before, value: F.struct(before.alias("before"), value.alias("value")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda held: held["found"])).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,before:string>>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    each = F.transform(F.filter(F.split(F.reverse(number), ""), lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of a form passes the checks of its kind."""
    value = match["value"]
    size = F.length(digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"))
    if kind == "card":
        return size.between(14, 19) & passes_luhn(digits(value))
    if kind == "phone":
        return size.between(10, 15)
    return F.lit(True)


def pattern_of(before: Column) -> Column:
    """The last two words before a mention, in small letters and with digits as 0."""
    words = F.filter(F.split(F.regexp_replace(F.lower(before), "[0-9]", "0"), r"\s+"), lambda w: w != "")
    return F.array_join(F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), 2), " ")


def row_key() -> Column:
    """Tells rows with different ids or texts apart; repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def mentions(docs: DataFrame) -> DataFrame:
    """Return (doc_id, row, seeds, others): spans of known forms, and other tokens with digits."""
    text = F.coalesce(F.col("text"), F.lit(""))
    shaped = lambda found, kind: F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        F.xxhash64(m["value"]).alias("value"), pattern_of(m["before"]).alias("pattern")))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    # A text without the character that a form needs is not searched for it.
    needed = {"email": "@", "phone": "+", "ip": "."}
    forms = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "key": KEY}
    has_digit = text.rlike("[0-9]")
    seeds = []
    for kind, form in forms.items():
        hopeful = F.contains(text, F.lit(needed[kind])) if kind in needed else F.lit(True)
        found = F.when(hopeful & (has_digit if kind != "email" else F.lit(True)), matches(text, form)).otherwise(none)
        seeds.append(shaped(F.filter(found, partial(is_valid, kind)), kind))
    others = shaped(F.when(has_digit, matches(text, TOKEN)).otherwise(none), "")
    return docs.select("doc_id", row_key().alias("row"), F.concat(*seeds).alias("seeds"), others.alias("others")).select(
        "doc_id", "row", "seeds", F.filter("others", lambda m: ~F.exists(
            "seeds", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))).alias("others"))


def trusted_patterns(found: DataFrame, rule: Bootstrap = Bootstrap()) -> DataFrame:
    """Return (pattern, kind) of patterns that mostly introduce personal data.

    ``found`` has (pattern, value, kind) for every mention; kind is empty for no seed.
    """
    edges = stored(found.filter("pattern <> ''").groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "mentions")
    scores = edges.groupBy("value").agg(F.max((F.col("kind") != "").cast("double")).alias("score"))
    for _ in range(rule.rounds):
        patterns = stored(edges.join(scores, "value").groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + rule.doubt)).alias("score"), F.count("*").alias("n"),
            F.mode(F.when(F.col("kind") != "", F.col("kind"))).alias("kind")), "patterns")
        scores = edges.join(patterns.select("pattern", F.col("score").alias("from")), "pattern").groupBy("value").agg(
            F.max(F.when(F.col("kind") != "", 1.0).otherwise(F.col("from"))).alias("score"))
    return patterns.filter((F.col("score") >= rule.least_score) & (F.col("n") >= rule.least_values)
                           & F.col("kind").isNotNull()).select("pattern", "kind")


def find_personal_data(docs: DataFrame, rule: Bootstrap = Bootstrap()) -> DataFrame:
    """Return (doc_id, seeds, learned), arrays of (start, end, kind), for every row of ``docs``."""
    return found_by_row(docs, rule).drop("row")


def found_by_row(docs: DataFrame, rule: Bootstrap) -> DataFrame:
    held = stored(mentions(docs.select("doc_id", "text")), "personal")
    every = held.select("doc_id", F.inline(F.concat("seeds", "others")))
    trusted = trusted_patterns(every.select("pattern", "value", "kind"), rule)
    learned = (held.select("row", F.inline("others")).drop("kind").join(trusted, "pattern")
               .groupBy("row").agg(F.collect_set(F.struct("start", "end", "kind")).alias("learned")))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return held.join(learned, "row", "left").select(
        "doc_id", "row", F.transform("seeds", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                          s["kind"].alias("kind"))).alias("seeds"),
        F.coalesce("learned", none).alias("learned"))


def mask_personal_data(docs: DataFrame, rule: Bootstrap = Bootstrap()) -> DataFrame:
    """Replace all personal data in ``text`` by ``[KIND]``; other columns stay as they are."""
    spans = found_by_row(docs, rule).select(
        F.col("row").alias("_row"), F.array_sort(F.concat("seeds", "learned")).alias("_spans")).filter(
        F.size("_spans") > 0).dropDuplicates(["_row"])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(held: Column, s: Column) -> Column:
        # A span that begins inside the one before only lengthens it.
        apart = s["start"] >= held["at"]
        parts = F.concat(held["parts"], F.array(F.substring(F.col("text"), held["at"] + 1, s["start"] - held["at"]),
                                                F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(F.greatest(held["at"], s["end"]).alias("at"),
                        F.when(apart, parts).otherwise(held["parts"]).alias("parts"))

    masked = F.aggregate("_spans", start, cut, lambda held: F.concat(
        F.array_join(held["parts"], ""), F.substring(F.col("text"), held["at"] + 1, F.length("text"))))
    return docs.withColumn("_row", row_key()).join(spans, "_row", "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)


def has_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and spans of known forms, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    place = lambda s: F.when(s["kind"].isin(*FORMS), F.array_position(F.lit(list(FORMS)), s["kind"])).otherwise(9)
    ordered = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), place(s).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("seeds", lambda s: s["kind"].isin(*FORMS))
    return found.select(
        "doc_id", *[F.size(F.filter("seeds", partial(has_kind, kind))).cast("long").alias(f"n_{kind}") for kind in FORMS],
        F.sha2(ordered(base), 256).alias("base_sha256"), ordered(F.concat("seeds", "learned")).alias("spans"))
