"""Row gates applied before any lookup: quality flag and retention window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import retention_cutoff, safe_compact_date

# Quality flags the feed gate accepts (exact text: case and blanks matter).
ACCEPTED_FLAGS = ("Yes", "Warn")


def accepted_flag(flag: Column | str = "DQ_VALIDATION_FLAG", accept=ACCEPTED_FLAGS) -> Column:
    """True exactly when the flag is one of ``accept``; NULL and other text are false."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(c.isin(*accept), F.lit(False))


def quality_gate(df: DataFrame, flag: str = "DQ_VALIDATION_FLAG", accept=ACCEPTED_FLAGS) -> DataFrame:
    """Keep rows whose quality flag is accepted; any other value or NULL is dropped."""
    return df.where(F.col(flag).isin(*accept))


def retention_filter(df: DataFrame, ts: str, as_of: dt.datetime, years: int = 7) -> DataFrame:
    """Keep rows dated on or after 1 January of (as_of's year - years); NULL drops.

    Written on the timestamp's date so Catalyst pushes it into the scan as a range.
    """
    cutoff = retention_cutoff(as_of, years)
    return df.where(F.to_date(F.col(ts)) >= F.lit(cutoff))


def legacy_retention_filter(df: DataFrame, text_date: str, as_of: dt.datetime, years: int = 7) -> DataFrame:
    """The retention rule on ``yyyyMMdd`` text; blank, zero and malformed dates drop."""
    cutoff = retention_cutoff(as_of, years)
    return df.where(safe_compact_date(text_date) >= F.lit(cutoff))
