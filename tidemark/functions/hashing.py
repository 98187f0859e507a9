"""Row hashing for change detection.

The hash is SHA-256 over the concatenated text of the tracked columns, with no
separator, NULL written as ``~|*``. Values print the same way in every load so
that an unchanged record always hashes the same:

* integers and text as they are;
* doubles without a trailing '.0' (0.0 prints as '0', 12.0 as '12');
* timestamps as 'yyyy-MM-dd HH:mm:ss' plus the fraction without trailing zeros.

Because there is no separator, (1, 23) and (12, 3) hash the same; ``framed=True``
length-prefixes each value for tables that need collision-free hashing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text standing for NULL in the hash input.
NULL_TOKEN = "~|*"


def _value_text(c: Column | str, dtype: T.DataType) -> Column:
    """Text form of a value, NULL for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    return F.regexp_replace(text, r"\.0$", "") if isinstance(dtype, (T.DoubleType, T.FloatType)) else text


def canonical_text(c: Column | str, dtype: T.DataType) -> Column:
    """Text form of a value for hashing, ``NULL_TOKEN`` for NULL."""
    return F.coalesce(_value_text(c, dtype), F.lit(NULL_TOKEN))


def row_hash(columns: list[tuple[str, T.DataType]], framed: bool = False) -> Column:
    """SHA-256 digest (binary) of the tracked columns' text, in the given order.

    The JVM interprets generated methods above 8,000 bytes instead of compiling
    them, and a wide row's hash in one method with the lookups before it is longer.
    Spark evaluates ``transform`` apart from such a method, so both get compiled.
    """
    if framed:
        parts = []
        for name, dtype in columns:
            raw = canonical_text(name, dtype)
            parts.append(
                F.when(F.col(name).isNull(), F.lit("-:")).otherwise(F.concat(F.length(raw).cast("string"), F.lit(":"), raw))
            )
        text = F.concat(*parts)
    else:
        values = F.array(*[_value_text(name, dtype) for name, dtype in columns])
        text = F.array_join(F.transform(values, lambda value: F.coalesce(value, F.lit(NULL_TOKEN))), "")
    return F.unhex(F.sha2(text, 256))


def hash_hex(c: Column | str) -> Column:
    """Lowercase hex of a binary digest."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.hex(c))
