"""Numeric casts with half-away-from-zero rounding.

Spark truncates a fraction when casting to an integer type; loads of
fractional quantities round half away from zero instead, so 2.5 is 3 and
-2.5 is -3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_away(c: Column) -> Column:
    """``round`` on decimals and doubles is half-up (away from zero) in Spark."""
    return F.round(c, 0)


def cast_numeric(c: Column | str, dtype: str = "long") -> Column:
    """Strict cast to ``long`` or ``double``.

    Text is cast as it is: with ANSI mode on, text that is not a number fails
    the job. Fractional input should go through :func:`cast_fraction_to_long`,
    which rounds half away from zero first.
    """
    c = F.col(c) if isinstance(c, str) else c
    if dtype == "double":
        return c.cast(T.DoubleType())
    return c.cast(T.LongType())


def cast_fraction_to_long(c: Column | str) -> Column:
    """Round a decimal or double half away from zero, then cast to long."""
    c = F.col(c) if isinstance(c, str) else c
    return round_half_away(c).cast(T.LongType())
