"""Streamed event times do not depend on the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.dates import micros_to_wall_clock, wall_clock_micros
from tidemark.streaming.monitors import late_groups, windowed_updates

# The second one does not exist in New York, the last two are there twice.
TIMES = [dt.datetime(1, 1, 1), dt.datetime(2026, 3, 8, 2, 30, 5, 123456), dt.datetime(2026, 11, 1, 1, 30), dt.datetime(2026, 11, 1, 1, 59, 59, 999999)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wall_clock(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.createDataFrame([(i, t) for i, t in enumerate(TIMES)], "BATCH_ID long, T timestamp_ntz")
        micros = wall_clock_micros("T")
        got = times.select(micros.alias("M"), micros_to_wall_clock(micros).alias("T")).collect()
        assert [(r.M, r.T) for r in got] == [((t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1), t) for t in TIMES]
        feed = times.where("BATCH_ID > 0").select(F.lit("Yes").alias("DQ_VALIDATION_FLAG"), F.col("T").alias("UPDATETIME"), F.lit("1").alias("DC_IDENTIFIER"))
        hours = {(r.WINDOW_START, r.WINDOW_END, r.UPDATES) for r in windowed_updates(feed).collect()}
        assert hours == {(dt.datetime(2026, 3, 8, 2), dt.datetime(2026, 3, 8, 3), 1), (dt.datetime(2026, 11, 1, 1), dt.datetime(2026, 11, 1, 2), 2)}
        landed = times.select((10 - F.col("BATCH_ID")).alias("BATCH_ID"), F.col("T").alias("SOURCE_FILEDATE"), F.col("T").alias("ARRIVED"))
        assert sorted(r.BATCH_ID for r in late_groups(landed).collect()) == [7, 8, 9]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
