"""Keep one row per key by a priority order.

``row_number() ... = 1`` lets Catalyst insert a partial WindowGroupLimit before
the shuffle, so each map task forwards at most one row per key; a hot key does
not drag all its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_priority(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """The first row per key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_dedup_rn", F.row_number().over(w)).where(F.col("_dedup_rn") == 1).drop("_dedup_rn")


def dedup_latest(df: DataFrame, keys: list[str | Column], order_desc: list[str]) -> DataFrame:
    """The latest row per key by ``order_desc`` columns, descending, NULLs last."""
    return dedup_by_priority(df, keys, [F.col(c).desc_nulls_last() for c in order_desc])
