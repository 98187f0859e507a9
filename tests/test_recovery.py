"""Loads that stop midway, feeds in other layouts and sessions in other time zones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.dates import time_key
from tidemark.operators.sinks import daily_counts
from tidemark.plans.stock import FACT_PROCESS, StockPipeline, batch_rows
from tidemark.sources.tables import read_stock_inputs


def rows(df):
    return sorted(map(str, df.collect()))


def state(pipeline):
    log = pipeline.tracker.read().where(F.col("PROCESS") == FACT_PROCESS).select("BATCH_ID", "DATA_DATETIME")
    return rows(pipeline.fact.read()), rows(log), rows(pipeline.counts.read())


@pytest.fixture(scope="module")
def finished(spark, small_dir):
    pipeline = StockPipeline.open(spark, small_dir, "unbroken")
    pipeline.load_history()
    pipeline.catch_up()
    return pipeline


@pytest.mark.parametrize("owner, step", [("fact", "publish"), ("tracker", "append"), ("counts", "replace_where")])
def test_a_stopped_catch_up_is_finished_by_the_next(spark, small_dir, finished, monkeypatch, owner, step):
    pipeline = StockPipeline.open(spark, small_dir, f"stopped_{step}")
    pipeline.load_history()
    target = getattr(pipeline, owner)
    work = getattr(target, step)

    def work_and_stop(*args):
        work(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(target, step, work_and_stop)
    with pytest.raises(KeyboardInterrupt):
        pipeline.catch_up()
    monkeypatch.undo()
    report = pipeline.catch_up()
    assert (report.applied, report.failed_batch) == (0, None)
    assert state(pipeline) == state(finished)


@pytest.mark.parametrize("owner, step", [("fact", "draft"), ("runs", "append"), ("fact", "publish"), ("tracker", "append")])
def test_a_reload_voids_what_a_stopped_catch_up_left(spark, small_dir, finished, monkeypatch, owner, step):
    """A stop before the log rows leaves nothing; after them the batches count as loaded before the reload."""
    pipeline = StockPipeline.open(spark, small_dir, f"reloaded_{step}")
    given = pipeline.inputs.legacy
    pipeline.inputs.legacy = given.where("ZDC_ID < '3'")
    pipeline.load_history()
    target = getattr(pipeline, owner)
    work = getattr(target, step)

    def work_and_stop(*args):
        work(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(target, step, work_and_stop)
    with pytest.raises(KeyboardInterrupt):
        pipeline.catch_up()
    monkeypatch.undo()
    pipeline.inputs.legacy = given
    pipeline.load_history()
    history = rows(pipeline.fact.read())
    applied = pipeline.catch_up().applied
    if owner == "tracker":
        assert applied == 0 and rows(pipeline.fact.read()) == history
        assert state(pipeline)[1] == state(finished)[1]
    else:
        assert applied > 0 and state(pipeline) == state(finished)
    assert rows(pipeline.counts.read()) == rows(daily_counts(pipeline.fact.read(), FACT_PROCESS))


def test_counts_equal_a_recount_after_single_batches(spark, small_dir):
    pipeline = StockPipeline.open(spark, small_dir, "single_batches")
    pipeline.load_history()
    for row in pipeline.pending().orderBy("APPLY_ORDER").limit(2).collect():
        pipeline.load_batch(row["BATCH_ID"], row["DATA_DATETIME"])
        assert pipeline.pending().where((F.col("BATCH_ID") == row["BATCH_ID"])).isEmpty()
    assert rows(pipeline.counts.read()) == rows(daily_counts(pipeline.fact.read(), FACT_PROCESS))


def test_session_time_zone_changes_nothing(spark, small_dir):
    inputs = read_stock_inputs(spark, small_dir)
    batch = inputs.feed.groupBy("BATCH_ID", "SOURCE_FILEDATE").count().orderBy(F.desc("count"), "BATCH_ID").first()
    clock_change = F.lit("2026-03-08 02:30:05").cast("timestamp_ntz")
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            loaded = batch_rows(inputs, batch["BATCH_ID"], batch["SOURCE_FILEDATE"], "p", dt.datetime(2027, 1, 1))
            found.append((rows(loaded), spark.range(1).select(time_key(clock_change)).first()[0]))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and found[0][0] and found[0][1] == "02:30:05 AM"
