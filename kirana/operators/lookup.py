"""Looking up a few rows of a large table by key, without moving the others.

A join of two large tables shuffles both in full, even where few rows find a partner.  Here the
keys looked for are first marked in bitmaps, which every task holds.  A row whose place is empty there is
surely not among them and stays where it is.  Only the others take part in the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places for keys: 2^13 bitmaps of 2^15 bits, 32 MB in all.  With more keys than that results stay
#: right, but most rows take part in the join.
BITMAPS, BITS = 1 << 13, 1 << 15
#: Bits of a hash that are shuffled to find repeated keys.  Of a billion keys one in a thousand then seems repeated.
SHORT_HASH = (1 << 40) - 1
#: Bytes of a bitmap that are looked up together.
PART = 128


def matching(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``keys``, a table of this one column."""
    maybe = _marked(df, [key], keys.select(F.xxhash64(key))).filter("__maybe").drop("__maybe")
    return maybe.join(keys, key, "left_semi")


def not_matching(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The other rows of ``df``, with a null ``key`` too."""
    surely, maybe = not_matching_parts(df, key, keys)
    return surely.unionByName(maybe)


def not_matching_parts(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As ``not_matching``, with the rows that have not been moved apart from those that a join looked up."""
    marked = _marked(df, [key], keys.select(F.xxhash64(key)))
    return (marked.filter("not __maybe").drop("__maybe"),
            marked.filter("__maybe").drop("__maybe").join(keys, key, "left_anti"))


def split_by_repeats(df: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` surely occurs once, and all others.  Only a hash of each key is shuffled.

    All rows of a key are on the same side."""
    repeated = df.groupBy(F.xxhash64(*key).bitwiseAND(F.lit(SHORT_HASH)).alias("hash")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marked = _marked(df, key, repeated.select("hash"))
    return marked.filter("not __maybe").drop("__maybe"), marked.filter("__maybe").drop("__maybe")


def _marked(df: DataFrame, key: Sequence[str], hashes: DataFrame) -> DataFrame:
    """``df`` with ``__maybe``, which is false only where the hash of ``key`` is not in ``hashes``."""
    parts = BITS // 8 // PART
    bitmaps = (hashes.toDF("hash").groupBy(_bitmap(F.col("hash")).alias("bitmap"))
               .agg(F.bitmap_construct_agg(_bit(F.col("hash"))).alias("bits"))
               .select("bitmap", "bits", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
               .select((F.col("bitmap") * parts + F.col("part")).alias("__part"),
                       F.substring("bits", F.col("part") * PART + 1, F.lit(PART)).alias("__bits"))
               .filter(F.bitmap_count("__bits") > 0))
    place = F.xxhash64(*key)
    byte = F.shiftright(_bit(place), 3)
    part = _bitmap(place) * parts + F.shiftright(byte, PART.bit_length() - 1)
    held = F.conv(F.hex(F.substring("__bits", (byte.bitwiseAND(F.lit(PART - 1)) + 1).cast("int"), F.lit(1))), 16, 10)
    is_set = F.getbit(held.cast("int"), _bit(place).bitwiseAND(F.lit(7)).cast("int")) == 1
    return df.join(F.broadcast(bitmaps), part == F.col("__part"), "left").select(
        *df.columns, F.coalesce(is_set, F.lit(False)).alias("__maybe"))


def _bitmap(place: Column) -> Column:
    return place.bitwiseAND(F.lit(BITMAPS - 1))


def _bit(place: Column) -> Column:
    return F.shiftrightunsigned(place, BITMAPS.bit_length() - 1).bitwiseAND(F.lit(BITS - 1))
