"""Backlog of upstream batches, driven by the append-only process log.

A target's upstream is the first name in its dependency list. Its watermark is
the greatest batch id it has logged; on a first run, the upstream's smallest
batch id minus one, so every upstream batch is pending. Pending batches are the
distinct upstream (batch id, datetime) pairs above the watermark, applied by id
and then datetime. The watermark is the id alone: a second datetime of an id
at or below it is never loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import datetime_literal
from tidemark.functions.keys import split_dependencies

PENDING_SCHEMA = T.StructType(
    [
        T.StructField("UPSTREAM", T.StringType()),
        T.StructField("WATERMARK", T.LongType()),
        T.StructField("BATCH_ID", T.LongType()),
        T.StructField("DATA_DATETIME", T.TimestampNTZType()),
        T.StructField("APPLY_ORDER", T.IntegerType()),
    ]
)


def dependency_list(config: DataFrame) -> DataFrame:
    """One row per upstream name and position (from 1), names untrimmed."""
    return config.select(
        "TABLE_NAME", F.posexplode(split_dependencies("DEPENDENT_TABLE_NAME")).alias("_pos", "UPSTREAM")
    ).select(
        "TABLE_NAME",
        (F.col("_pos") + 1).cast("int").alias("POSITION"),
        "UPSTREAM",
        (F.col("_pos") == 0).alias("IS_FIRST"),
    )


def first_upstreams(config: DataFrame) -> DataFrame:
    """Per target: the first element of its list (smallest when listed twice)."""
    return config.groupBy("TABLE_NAME").agg(
        F.min(F.element_at(split_dependencies("DEPENDENT_TABLE_NAME"), 1)).alias("UPSTREAM")
    )


def resolve_upstream(config: DataFrame, table: str) -> str | None:
    """The first upstream of ``table`` (a scalar read on the driver)."""
    row = first_upstreams(config.where(F.col("TABLE_NAME") == table)).first()
    return None if row is None else row["UPSTREAM"]


def high_watermark(tracker: DataFrame, process: str) -> int | None:
    """Greatest batch id ``process`` has logged; None when it has none."""
    return tracker.where(F.col("PROCESS") == process).agg(F.max("BATCH_ID")).first()[0]


def bootstrap_watermark(tracker: DataFrame, process: str, upstream: str | None) -> int | None:
    """The watermark, or on a first run the upstream's smallest batch id - 1 (one scan)."""
    own = F.col("PROCESS") == process
    up = F.col("PROCESS") == (upstream if upstream is not None else F.lit(None))
    row = tracker.agg(
        F.max(F.when(own, F.col("BATCH_ID"))).alias("own"),
        (F.min(F.when(up, F.col("BATCH_ID"))) - 1).alias("boot"),
    ).first()
    return row["own"] if row["own"] is not None else row["boot"]


def order_backlog(pairs: DataFrame) -> DataFrame:
    """Number (batch id, datetime) pairs from 1 in apply order.

    The input is the distinct batch list (one row per batch, not per record),
    so a single ordered window over it stays small.
    """
    w = Window.orderBy("BATCH_ID", "DATA_DATETIME")
    return pairs.withColumn("APPLY_ORDER", F.row_number().over(w).cast("int"))


def pending_batches(tracker: DataFrame, config: DataFrame, process: str,
                    start_after: int | None = None) -> DataFrame:
    """Upstream batch pairs ``process`` still has to load, in apply order.

    ``start_after`` overrides the logged watermark (for a reload from a known id).
    """
    spark = tracker.sparkSession
    upstream = resolve_upstream(config, process)
    wm = start_after if start_after is not None else bootstrap_watermark(tracker, process, upstream)
    if upstream is None or wm is None:
        return spark.createDataFrame([], PENDING_SCHEMA)
    pairs = (
        tracker.where((F.col("PROCESS") == upstream) & (F.col("BATCH_ID") > F.lit(wm)))
        .select("BATCH_ID", "DATA_DATETIME")
        .distinct()
    )
    return order_backlog(pairs).select(
        F.lit(upstream).alias("UPSTREAM"),
        F.lit(wm).cast("long").alias("WATERMARK"),
        "BATCH_ID",
        "DATA_DATETIME",
        "APPLY_ORDER",
    )


def logged_batches(tracker: DataFrame, config: DataFrame, process: str) -> DataFrame:
    """Upstream pairs at or below ``process``'s watermark (already counted as loaded)."""
    spark = tracker.sparkSession
    upstream = resolve_upstream(config, process)
    wm = high_watermark(tracker, process)
    if upstream is None or wm is None:
        return spark.createDataFrame([], "BATCH_ID long, DATA_DATETIME timestamp_ntz")
    return (
        tracker.where((F.col("PROCESS") == upstream) & (F.col("BATCH_ID") <= F.lit(wm)))
        .select("BATCH_ID", "DATA_DATETIME")
        .distinct()
    )


def audit_rows(batches: DataFrame, process: str, started_at: dt.datetime,
               ended_at: dt.datetime) -> DataFrame:
    """One process-log row per loaded (BATCH_ID, DATA_DATETIME)."""
    return batches.select(
        F.lit(process).alias("PROCESS"),
        F.col("DATA_DATETIME").cast("timestamp_ntz").alias("DATA_DATETIME"),
        F.col("BATCH_ID").cast("long").alias("BATCH_ID"),
        datetime_literal(ended_at).alias("LOGGED_AT"),
        datetime_literal(started_at).alias("STARTED_AT"),
        datetime_literal(ended_at).alias("ENDED_AT"),
    )


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

