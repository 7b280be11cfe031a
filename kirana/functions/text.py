"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, skipping a null part.

    Two null parts give the empty string, never null.
    """
    return F.concat_ws(" ", F.col(first) if isinstance(first, str) else first,
                       F.col(last) if isinstance(last, str) else last)


def title_case(col: Column | str) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest.

    ``'SunvaleCo'`` gives ``'Sunvaleco'`` and ``'HOME CARE'`` gives ``'Home Care'``;
    null stays null.
    """
    return F.initcap(F.col(col) if isinstance(col, str) else col)
