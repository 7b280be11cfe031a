"""Intermediate tables that several steps read, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.settings import shared_dir

#: Ids up to which their list is sent to every executor (about 200 MB).
MOST_IDS = 4_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result once as Parquet and read it back.

    Later steps then scan only the columns they need, and a lost executor costs a
    read of finished files instead of a new run of everything before them.
    """
    path = f"{shared_dir(df.sparkSession)}/llm-{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chosen(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents whose doc_id is in ``ids``, or with "left_anti" the others.

    A list of at most ``MOST_IDS`` ids goes to the texts.  Beyond that, texts and ids are
    shuffled, which moves every text once.  Rows without a doc_id match nothing.
    """
    ids = stored(ids.select("doc_id").distinct(), "ids")
    return docs.join(F.broadcast(ids) if ids.count() <= MOST_IDS else ids, "doc_id", how).select(*docs.columns)
