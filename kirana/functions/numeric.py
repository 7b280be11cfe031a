"""Money and ratio expressions.

Money is ``decimal(18,2)`` throughout so that sums are exact and independent of
partitioning.  Ratios are rounded half-up (away from zero on a tie) from the exact
quotient: both sides are scaled to integers and divided with integral division, so
no intermediate rounding can move a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
_INT = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_money(col: Column | str) -> Column:
    return _c(col).cast(MONEY_TYPE)


def round_money(col: Column | str) -> Column:
    """Round half-up to 2 places, as ``decimal(18,2)``."""
    return F.round(_c(col), 2).cast(MONEY_TYPE)


def exact_half_up(numer: Column, denom: Column, digits: int = 2) -> Column:
    """``numer / denom`` rounded half-up to ``digits`` places, exactly.

    ``numer`` and ``denom`` must hold whole numbers.  Null when the divisor is 0 or
    either side is null.  The result is ``decimal(38, digits)``.
    """
    a = (F.abs(numer.cast(_INT)) * F.lit(2 * 10 ** digits).cast(_INT)).cast(_INT)
    b = F.abs(denom.cast(_INT))
    top = (a + b).cast(_INT)
    bottom = (b * 2).cast(_INT)
    magnitude = _floor_div(top, bottom)
    negative = (numer < 0) != (denom < 0)
    signed = F.when(b != 0, F.when(negative, -magnitude).otherwise(magnitude))
    return (signed.cast(_INT) / F.lit(10 ** digits).cast(_INT)).cast(f"decimal(38,{digits})")


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for whole numbers a >= 0, b > 0, exact in ``decimal(38,0)``.

    The decimal quotient is rounded at 6 places, so its floor can be one too high
    (or low); one comparison step corrects it.
    """
    q0 = F.floor(F.when(b > 0, a / b)).cast(_INT)
    return (F.when((q0 * b).cast(_INT) > a, q0 - 1)
            .when(((q0 + 1) * b).cast(_INT) <= a, q0 + 1)
            .otherwise(q0)).cast(_INT)


def cents(col: Column | str) -> Column:
    """A money value (scale 2) as an exact whole number of hundredths."""
    return (_c(col) * 100).cast(_INT)


def rounded_ratio(numer: Column | str, denom: Column | str) -> Column:
    """Money ``numer`` divided by a count ``denom``, rounded half-up to 2 places.

    Null when ``denom`` is 0 or null, or ``numer`` is null.
    """
    return exact_half_up(cents(numer), _c(denom).cast(_INT) * 100)


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half-up to 2 places; null when whole is 0 or null.

    Both sides are money amounts of scale 2.
    """
    return exact_half_up(cents(part) * 100, cents(whole))
