"""End-to-end properties of the stored stock pipeline at the smallest scale."""

import datetime as dt
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from tidemark.operators.backlog import order_backlog
from tidemark.operators.sinks import RequiredColumnError
from tidemark.plans.stock import FACT_PROCESS, StockPipeline, history_rows, stage_batches
from tidemark.schema import STOCK_FACT
from tidemark.sources.tables import INPUT_SCHEMAS, read_stock_inputs


def snapshot(df):
    return sorted(
        tuple(str(v) for v in r) for r in df.select(*STOCK_FACT.names).withColumn(
            STOCK_FACT.hash_col, F.hex(STOCK_FACT.hash_col)).collect()
    )


@pytest.fixture(scope="module")
def caught_up(spark, small_dir):
    p = StockPipeline.open(spark, small_dir, "test_pipeline")
    p.load_history()
    before = p.tracker.read().count()
    pending = p.pending().count()
    report = p.catch_up()
    return p, before, pending, report


def test_history_load_stores_its_rows(spark, small_dir):
    p = StockPipeline.open(spark, small_dir, "test_history")
    p.load_history()
    assert snapshot(p.fact.read()) == snapshot(history_rows(p.inputs))


def test_catch_up_logs_each_batch_and_resumes_without_reapplying(caught_up):
    p, before, pending, report = caught_up
    assert report.failed_batch is None and report.applied == pending
    log = p.tracker.read()
    assert log.count() == before + pending
    fact = snapshot(p.fact.read())
    again = p.catch_up()
    assert again.applied == 0
    assert snapshot(p.fact.read()) == fact
    assert p.tracker.read().count() == before + pending


def test_daily_counts_are_upserted_not_duplicated(caught_up):
    p, *_ = caught_up
    counts = p.counts.read()
    assert counts.count() == counts.select("TABLE_NAME", "DAY_DATE").distinct().count()
    total = counts.where(F.col("TABLE_NAME") == FACT_PROCESS).agg(F.sum("ROW_COUNT")).first()[0]
    assert total == p.fact.read().count()


def test_replayed_batch_changes_nothing(spark, small_dir):
    p = StockPipeline.open(spark, small_dir, "test_replay")
    p.load_history()
    batch = p.inputs.feed.select("BATCH_ID", "SOURCE_FILEDATE").orderBy("BATCH_ID").first()
    p.load_batch(batch.BATCH_ID, batch.SOURCE_FILEDATE)
    once = snapshot(p.fact.read())
    p.load_batch(batch.BATCH_ID, batch.SOURCE_FILEDATE)
    assert snapshot(p.fact.read()) == once


def test_null_principal_fails_before_writing(spark, small_dir):
    p = StockPipeline.open(spark, small_dir, "test_null_principal", principal=None)
    p.load_history()
    before = snapshot(p.fact.read())
    batch = p.inputs.feed.where("DQ_VALIDATION_FLAG = 'Yes'").select("BATCH_ID", "SOURCE_FILEDATE").first()
    with pytest.raises(RequiredColumnError):
        p.load_batch(batch.BATCH_ID, batch.SOURCE_FILEDATE)
    assert snapshot(p.fact.read()) == before


def test_stored_catch_up_equals_the_folded_plan(spark, small_dir, caught_up):
    from tidemark.plans.stock import shared_catch_up

    p, *_ = caught_up
    assert snapshot(p.fact.read()) == snapshot(shared_catch_up(spark, small_dir).fact)
    days = p.fact.read(with_partition=True).groupBy(STOCK_FACT.partition_col).count().collect()
    assert sum(r["count"] for r in days) == p.fact.read().count()
    assert all(r[STOCK_FACT.partition_col] is not None for r in days)


def test_opt_in_latest_row_staging(spark, small_dir):
    from tidemark.operators.backlog import pending_batches
    from tidemark.plans.audits import feed_latest
    from tidemark.plans.stock import stage_batches
    from tidemark.sources.tables import read_stock_inputs

    inputs = read_stock_inputs(spark, small_dir)
    pending = pending_batches(inputs.process_log, inputs.process_deps, FACT_PROCESS)
    staged = stage_batches(inputs, pending, dedup_latest=True)
    keys = ["BATCH_ID", *STOCK_FACT.keys]
    assert staged.groupBy(*keys).count().where("count > 1").count() == 0
    latest = feed_latest(inputs.feed).join(pending.select("BATCH_ID").distinct(), "BATCH_ID", "left_semi")
    pairs = pending.select("BATCH_ID", F.col("DATA_DATETIME").alias("SOURCE_FILEDATE"))
    latest = latest.join(pairs, ["BATCH_ID", "SOURCE_FILEDATE"], "left_semi")
    assert staged.select(*keys).distinct().count() == latest.count()


def land(df, folder, name):
    """Add the rows as one new file of a watched folder."""
    df.coalesce(1).write.parquet(f"{folder}-{name}")
    for part in os.listdir(f"{folder}-{name}"):
        if part.endswith(".parquet"):
            shutil.copy(f"{folder}-{name}/{part}", f"{folder}/{name}-{part}")


def test_daily_counts_match_a_recount_after_a_replay(spark, small_dir):
    from tidemark.operators.sinks import daily_counts

    p = StockPipeline.open(spark, small_dir, "test_counts_delta")
    p.load_history()
    ids = sorted(r.BATCH_ID for r in p.pending().select("BATCH_ID").distinct().collect())
    p.catch_up(start_after=ids[-6])
    # A second run replays the whole backlog from an earlier id.
    assert p.catch_up(start_after=ids[0] - 1).failed_batch is None
    got = {(r.DAY_DATE, r.ROW_COUNT) for r in p.counts.read().collect()}
    want = {(r.DAY_DATE, r.ROW_COUNT) for r in daily_counts(p.fact.read(), FACT_PROCESS).collect()}
    assert got == want


def test_missing_pick_date_in_each_load(spark, small_dir):
    from tidemark.operators.backlog import pending_batches
    from tidemark.plans.stock import stage_batches
    from tidemark.sources.tables import read_stock_inputs

    inputs = read_stock_inputs(spark, small_dir)
    legacy = history_rows(inputs).where(F.year("LAST_PICK_DATETIME") == 1)
    assert legacy.count() > 0
    assert {(r.LAST_PICK_DATE_SK, r.LAST_PICK_TIME_SK) for r in legacy.collect()} == {(-1, 0)}
    pending = pending_batches(inputs.process_log, inputs.process_deps, FACT_PROCESS)
    feed = stage_batches(inputs, pending).where(F.col("LAST_PICK_DATETIME").isNull())
    assert feed.count() > 0
    assert {(r.LAST_PICK_DATE_SK, r.LAST_PICK_TIME_SK) for r in feed.collect()} == {(None, None)}


def test_stored_expiry_matches_the_filter(spark, small_dir, caught_up):
    from tidemark.operators.sinks import expire_partitions, expiry_day

    p, *_ = caught_up
    expected = snapshot(expire_partitions(p.fact.read(), dt.date(2028, 3, 1)))
    p.fact.drop_partitions_before(expiry_day(dt.date(2028, 3, 1)))
    stored = p.fact.read(with_partition=True)
    assert stored.where(F.col(STOCK_FACT.partition_col) <= F.lit(dt.date(2020, 3, 1))).count() == 0
    assert snapshot(stored) == expected


def test_generated_code_of_conformed_rows_gets_compiled(spark, tmp_path, capsys):
    """The JVM interprets generated methods above 8,000 bytes, which makes every row several times slower."""
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame([(None,) * len(schema)], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    inputs = read_stock_inputs(spark, str(tmp_path))
    batches = order_backlog(inputs.process_log.select("BATCH_ID", "DATA_DATETIME"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for rows in (history_rows(inputs), stage_batches(inputs, batches)):
            rows.explain("codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) <= 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
