"""Business-key cleaning.

Source systems send site ids unpadded ('7'), item and status codes that may be
NULL, empty or all zeros. These expressions map them onto the fact's key
domain so that every key column is non-NULL and joins are plain equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text stored for a missing text key.
NOT_APPLICABLE = "Not Applicable"


def pad_key(c: Column | str, width: int = 4) -> Column:
    """Left-pad with '0' to exactly ``width`` characters (longer text is cut).

    NULL gives 'Not Applicable'; '' gives '0000'; '12345' gives '1234'.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lpad(c, width, "0"), F.lit(NOT_APPLICABLE))


def clean_key(c: Column | str) -> Column:
    """'Not Applicable' for NULL, empty or only-'0' text; otherwise unchanged.

    Leading zeros stay ('007' is not '7'), and blanks are not trimmed.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (F.ltrim(c, F.lit("0")) == ""), F.lit(NOT_APPLICABLE)).otherwise(c)


def sequence_key(c: Column | str) -> Column:
    """Sequence number as long, -1 when missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("long"), F.lit(-1).cast("long"))


def split_dependencies(c: Column | str) -> Column:
    """Split a comma-separated upstream list without trimming the names."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, ",")
