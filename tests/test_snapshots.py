"""Update causes and daily snapshots against the batch-by-batch simulation, and the described table."""

from collections import Counter

from pyspark.sql import functions as F

from tests.test_changes import H, KEYS
from tidemark.plans import jobs
from tidemark.plans.stock import shared_catch_up
from tidemark.schema import STOCK_FACT


def test_a_stopped_catch_up_gives_the_whole_fact(spark, small_dir):
    want = shared_catch_up(spark, small_dir).fact.select(*STOCK_FACT.names).collect()
    assert Counter(map(str, jobs.resume_after_stop(spark, small_dir).collect())) == Counter(map(str, want))


def test_a_catch_up_with_many_keys_stores_the_same_fact(spark, small_dir, monkeypatch):
    want = shared_catch_up(spark, small_dir).fact.select(*STOCK_FACT.names).collect()
    for module in ("operators.merge", "plans.stock"):
        monkeypatch.setattr(f"tidemark.{module}.KEY_BROADCAST_MAX_ROWS", 10)
    got = jobs.caught_up(spark, small_dir, "many_keys").fact.read().collect()
    assert Counter(map(str, got)) == Counter(map(str, want))


def test_a_merge_reads_other_columns_only_of_matching_days(spark, small_dir):
    pipeline = jobs.caught_up(spark, small_dir, "narrow_scan")
    row = pipeline.fact.read().orderBy(*KEYS).limit(1).checkpoint()
    near = pipeline.stored_for(row)
    days = [r[0] for r in near.select(F.to_date(STOCK_FACT.partition_source)).distinct().collect()]
    assert len(days) == 1 and near.count() < pipeline.fact.read().count()
    scan = next(line for line in near._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line)
    assert "PARTITION_DAY" in scan.split("PartitionFilters: ")[1].split("]")[0]
