"""Streaming monitors of the feed: gate rejects per site, late batches and
hourly update counts with an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import micros_to_wall_clock, wall_clock_micros
from tidemark.functions.keys import pad_key
from tidemark.operators.filters import accepted_flag
from tidemark.sources.store import KeyedTable, Workspace
from tidemark.streaming.source import feed_stream, run_available


def _snapshot_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def quality_counts(stream: DataFrame) -> DataFrame:
    """Running rows, gate rejects and latest batch per cleaned site."""
    return stream.groupBy(pad_key("DC_IDENTIFIER").alias("DISTRIBUTION_CENTER_ID")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count(F.when(~accepted_flag(), 1)).alias("REJECTED"),
        F.max("BATCH_ID").alias("LAST_BATCH"),
    )


def stream_quality_counts(spark: SparkSession, root: str, restarts: int = 1) -> DataFrame:
    """Per-site counts kept in streaming state; each micro-batch overwrites the
    result table with the complete, current counts."""
    ws = Workspace(spark, "stream_quality_counts")
    out, ck = ws.path("counts"), ws.path("checkpoint")
    for _ in range(1 + restarts):
        q = (
            quality_counts(feed_stream(spark, root))
            .writeStream.outputMode("complete")
            .foreachBatch(_snapshot_writer(out))
            .option("checkpointLocation", ck)
            .trigger(availableNow=True)
            .start()
        )
        run_available(q)
    return spark.read.parquet(out)


GROUPS = T.StructType(
    [
        T.StructField("BATCH_ID", T.LongType()),
        T.StructField("SOURCE_FILEDATE", T.TimestampNTZType()),
        T.StructField("ARRIVED", T.TimestampNTZType()),
    ]
)


def late_groups(groups: DataFrame) -> DataFrame:
    """Groups whose batch id is below the greatest id of groups that arrived
    strictly earlier. The input has one row per landed batch group, so the
    ordered window runs over batch metadata, not feed rows."""
    w = Window.orderBy(wall_clock_micros("ARRIVED")).rangeBetween(Window.unboundedPreceding, -1)
    flagged = groups.withColumn("MAX_EARLIER_BATCH", F.max("BATCH_ID").over(w))
    return flagged.where(F.col("BATCH_ID") < F.col("MAX_EARLIER_BATCH")).select(
        "BATCH_ID", "SOURCE_FILEDATE", "ARRIVED", "MAX_EARLIER_BATCH"
    )


def stream_late_batches(spark: SparkSession, root: str, restarts: int = 1) -> DataFrame:
    """Flag feed batches that land after a later batch already landed.

    Each micro-batch folds its groups' arrival times into a keyed group table
    (an upsert keeping the latest arrival, so a replay changes nothing) and
    rewrites the flags from it.
    """
    ws = Workspace(spark, "stream_late_batches")
    table = KeyedTable(spark, ws.path("groups"), GROUPS, ["BATCH_ID", "SOURCE_FILEDATE"], ws)
    flags = ws.path("late")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = batch.groupBy("BATCH_ID", "SOURCE_FILEDATE").agg(F.max("INGEST_DATE").alias("ARRIVED"))
        merged = new.unionByName(table.read()).groupBy("BATCH_ID", "SOURCE_FILEDATE").agg(
            F.max("ARRIVED").alias("ARRIVED")
        )
        table.upsert(merged)
        late_groups(table.read()).write.mode("overwrite").parquet(flags)

    ck = ws.path("checkpoint")
    for _ in range(1 + restarts):
        q = feed_stream(spark, root).writeStream.foreachBatch(handle).option("checkpointLocation", ck).trigger(
            availableNow=True
        ).start()
        run_available(q)
    return spark.read.parquet(flags)


def windowed_updates(stream: DataFrame, watermark: str = "2 hours", window: str = "1 hour") -> DataFrame:
    """Accepted updates per event-time hour; rows later than the watermark drop.

    Watermarks need a zoned timestamp, so the wall-clock UPDATETIME is taken as
    UTC, whatever the session's time zone, and the window bounds are turned back.
    """
    return (
        stream.where(accepted_flag())
        .withColumn("_event", F.timestamp_micros(wall_clock_micros("UPDATETIME")))
        .withWatermark("_event", watermark)
        .groupBy(F.window("_event", window).alias("_w"))
        .agg(F.count(F.lit(1)).alias("UPDATES"), F.approx_count_distinct(pad_key("DC_IDENTIFIER")).alias("SITES"))
        .select(
            micros_to_wall_clock(F.unix_micros("_w.start")).alias("WINDOW_START"),
            micros_to_wall_clock(F.unix_micros("_w.end")).alias("WINDOW_END"),
            "UPDATES",
            "SITES",
        )
    )


def stream_windowed_updates_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Hourly update counts by event time, appended to a Parquet sink as each
    hour closes under a two-hour watermark."""
    ws = Workspace(spark, "stream_windowed_updates")
    out, ck = ws.path("hourly"), ws.path("checkpoint")
    q = (
        windowed_updates(feed_stream(spark, root))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return spark.read.schema(
        "WINDOW_START timestamp_ntz, WINDOW_END timestamp_ntz, UPDATES long, SITES long"
    ).parquet(out)
