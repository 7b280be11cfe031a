"""Words of texts as Spark expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything but digits, small letters and characters beyond ASCII parts words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Space and the control characters from tab to carriage return.
WHITE = r"[\x20\x09-\x0D]"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in small letters; empty for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(plain, BETWEEN), lambda w: w != "")


def word_count(text: str | Column) -> Column:
    """How many words, parted by white space, a text has; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WHITE.replace("[", "[^") + "++")), F.lit(0)).cast("long")
