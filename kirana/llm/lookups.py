"""Joins that stay even when one key holds a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most keys whose values are sent to every executor (a few MB).
HEAVY_KEYS = 100_000


def looked_up(rows: DataFrame, table: DataFrame, keys: Sequence[str], n: str,
              most: int = HEAVY_KEYS) -> DataFrame:
    """Join ``rows`` with a table that has each of their keys once; ``n`` there counts a key's rows.

    A key with more than one in ``most`` of all rows would fill a task by itself.  There are
    fewer than ``most`` such keys, so their part of the table is broadcast, however large the
    corpus; all other rows are shuffled by key.  Rows whose key the table lacks go.
    Both inputs are read twice, so they should be stored.
    """
    total = table.agg(F.sum(n)).first()[0] or 0
    is_heavy = F.col(n) * most > total
    heavy = F.broadcast(table.filter(is_heavy).drop(n))
    light = table.filter(~is_heavy).drop(n)
    others = rows.join(heavy.select(*keys), list(keys), "left_anti")
    return rows.join(heavy, list(keys)).unionByName(others.join(light, list(keys)))
