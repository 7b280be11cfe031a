"""Allow or block web pages by lists of hosts and path prefixes.

A listed entry fits a URL when its host is the URL's host or a parent domain of it, and
the URL's path starts with the entry's path.  Looking this up needs no scan of the list:

1. The list has few shapes, a shape being a number of host labels and a path length.  A
   URL is cut to each shape that it is long enough for; only these keys can be listed.
2. A blocked Bloom filter holds all listed keys.  One 64-bit block decides about a key,
   so a test reads a single number.  Keys that are surely not listed end here.
3. The few keys left are joined with the list itself, which removes false hits.

The filter has a fixed greatest size and reaches the executors as the value of a subquery.
A longer list only lets more false hits through to the join.  A URL that is null or has no ``://`` has an empty host and path; nothing
listed fits it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries as host and path prefix, with their verdict. Of several that fit, the longest decides.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: Sites blocked where no rule fits.
BLOCKED_SITES = (
    "ads-track.example.com/",
    "adult-x.example.net/",
    "casino-win.example.com/",
    "cheap-pills.example.com/",
    "free-bets.example.com/",
    "spam-farm.example.com/",
)

#: 64-bit blocks of a filter at most (8 MB), blocks for each listed key, and bits set for a key.
MOST_BLOCKS, BLOCKS_PER_KEY, BITS = 1 << 20, 1, 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def entry_parts(entry: Column) -> tuple[Column, Column]:
    """Host and path prefix of a listed entry such as ``example.org/es/``."""
    return F.regexp_extract(entry, "^([^/]*)", 1), F.regexp_extract(entry, "^[^/]*(.*)", 1)


def block_of(key: Column, blocks: int) -> Column:
    """Number of the filter's block for a key, from 1."""
    return (F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)) + 1).cast("int")


def bits_of(key: Column) -> Column:
    """The bits that a key sets in its block."""
    spread = F.xxhash64(key, F.lit("bits"))
    bits = F.lit(0).cast("long")
    for k in range(BITS):
        place = F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(keys: DataFrame) -> tuple[DataFrame, int]:
    """Blocked Bloom filter of a column ``key``: one row with an array of blocks, and their number."""
    blocks = min(MOST_BLOCKS, max(1, keys.count() * BLOCKS_PER_KEY))
    set_bits = (keys.select(block_of(F.col("key"), blocks).alias("block"), bits_of(F.col("key")).alias("bits"))
                .groupBy("block").agg(F.bit_or("bits").alias("bits")))
    every = keys.sparkSession.range(1, blocks + 1).select(F.col("id").cast("int").alias("block"))
    filled = every.join(set_bits, "block", "left").select(F.struct("block", F.coalesce("bits", F.lit(0)).alias("bits")).alias("b"))
    return filled.select(F.sort_array(F.collect_list("b"))["bits"].alias("blocks")), blocks


def possible_keys(shapes: DataFrame) -> Column:
    """The keys that a URL with columns host and path has in any of the shapes (labels, chars)."""
    of_labels = shapes.groupBy("labels").agg(F.sort_array(F.collect_set("chars")).alias("chars")).collect()

    def cut(labels: int, chars: list[int]) -> Column:
        end = F.substring_index("host", ".", -labels)
        fitting = F.filter(F.lit(chars), lambda n: n <= F.length("path"))
        return F.transform(fitting, lambda n: F.concat(end, F.substring("path", F.lit(1), n)))

    keys = [F.when(F.size(F.split("host", r"\.")) >= s.labels, cut(s.labels, s.chars)) for s in of_labels]
    return F.flatten(F.array_compact(F.array(*keys))) if keys else F.array().cast("array<string>")


def judge_urls(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return (page_id, host, path, fits) with the longest entry of each kind that fits.

    ``entries`` has columns entry, verdict and kind, and may hold millions of rows.  ``fits``
    maps a kind to a struct of the entry's size, the entry and its verdict.  Every row of
    pages gives one row, repeated ones too.
    """
    host, path = entry_parts(F.col("entry"))
    listed = entries.select("entry", "verdict", "kind", F.concat(host, path).alias("key"),
                            F.size(F.split(host, r"\.")).alias("labels"), F.length(path).alias("chars"))
    bits, blocks = bloom_filter(listed.select("key").distinct())
    host, path = url_parts(F.col("url"))
    cut = pages.select("page_id", host.alias("host"), path.alias("path"))
    # The null in the first place stands for the row itself and passes the filter.
    keys = cut.select("*", F.posexplode(F.concat(F.array(F.lit(None).cast("string")), possible_keys(listed)))
                      .alias("place", "key"))
    block = F.element_at(bits.scalar(), block_of(F.col("key"), blocks))
    hits = keys.filter(F.col("key").isNull() | (block.bitwiseAND(bits_of(F.col("key"))) == bits_of(F.col("key"))))
    of_key = listed.groupBy("key").agg(F.collect_set(F.struct(
        "kind", F.struct(F.length("entry").alias("size"), "entry", "verdict").alias("best"))).alias("fitting"))
    found = (hits.join(of_key, "key", "left").groupBy("page_id", "host", "path")
             .agg(F.flatten(F.collect_set("fitting")).alias("fitting"), F.count_if(F.col("place") == 0).alias("rows")))
    kinds = F.array_distinct(F.transform("fitting", lambda f: f["kind"]))
    longest = lambda kind: F.array_max(F.transform(F.filter("fitting", lambda f: f["kind"] == kind), lambda f: f["best"]))
    return (found.select("page_id", "host", "path", F.map_from_arrays(kinds, F.transform(kinds, longest)).alias("fits"),
                         F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .drop("col"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's URL: the longest rule that fits, else whether its site is blocked."""
    entries = spark.createDataFrame(
        [(entry, verdict, "rule") for entry, verdict in RULES] + [(site, "block", "site") for site in BLOCKED_SITES],
        "entry string, verdict string, kind string")
    judged = judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), entries)
    return judged.select("page_id", "host", "path", F.col("fits")["rule"]["entry"].alias("rule"),
                         F.coalesce(F.col("fits")["rule"]["verdict"], F.col("fits")["site"]["verdict"],
                                    F.lit("allow")).alias("verdict"))
