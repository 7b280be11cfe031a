"""Lineage columns stamped on landed (bronze) rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stamp_lineage(df: DataFrame, source_system: str, ingested_at: Column) -> DataFrame:
    """Append ``_source_system``, ``_source_file`` (bare name of the file each row was
    read from) and ``_ingested_at``; ``df`` must come straight from a file scan."""
    return df.select("*",
                     F.lit(source_system).alias("_source_system"),
                     F.col("_metadata.file_name").alias("_source_file"),
                     ingested_at.cast("timestamp").alias("_ingested_at"))
