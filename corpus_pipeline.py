"""Prepare a text corpus for training, from raw documents to packed token sequences.

Each stage takes all documents that the one before it kept, written as Parquet and read
again, so a lost executor or a stopped run repeats one stage at most.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.decontamination import find_contamination
from kirana.llm.near_dedup import near_duplicates
from kirana.llm.packing import pack
from kirana.llm.personal_data import mask_personal_data
from kirana.llm.quality import GOOD, held_out, score_quality
from kirana.llm.storage import chosen, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from all labels but the held-out quarter."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    rejected = score_quality(docs, labels).filter(F.col("score") < GOOD)
    return chosen(docs, rejected, "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    copies = near_duplicates(docs).filter(~F.col("kept"))
    return chosen(docs, copies, "left_anti")


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return chosen(docs, found.filter("contaminated"), "left_anti")


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the names of its kinds."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and cut them into sequences of equal length."""
    return pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark items", drop_test_items),
    ("personal data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
