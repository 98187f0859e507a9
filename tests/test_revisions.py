"""Run ledger, day-bound reads, late and recalled batches, against a plain replay batch by batch."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.operators.backlog import order_backlog
from tidemark.operators.merge import DATA_DATETIME
from tidemark.operators.sinks import publish_day_ranges
from tidemark.plans.stock import StockPipeline, stage_batches
from tidemark.schema import STOCK_FACT

KEYS, HASH = STOCK_FACT.keys, STOCK_FACT.hash_col


class Replay:
    """The history load and one batch after another, over dictionaries."""

    def __init__(self, history, staged):
        self.staged = defaultdict(list)
        for row in staged:
            self.staged[row["BATCH_ID"], row[DATA_DATETIME]].append(row)
        self.state = defaultdict(list)
        for row in history:
            self.state[self.key(row)].append(dict(row))

    def key(self, row):
        return tuple(row[k] for k in KEYS)

    def apply(self, pair):
        known = set(self.state)
        per_key = Counter(self.key(row) for row in self.staged[pair])
        assert not any(n > 1 and key in known for key, n in per_key.items())
        for new in self.staged[pair]:
            key = self.key(new)
            if key not in known:
                self.state[key].append({c: new[c] for c in STOCK_FACT.names})
            for old in self.state[key]:
                if old[HASH] != new[HASH]:
                    old.update({c: new[c] for c in STOCK_FACT.overwritten})

    @property
    def rows(self):
        return [row for copies in self.state.values() for row in copies]


def same(fact, replay):
    return Counter(map(str, fact.select(*STOCK_FACT.names).collect())) == Counter(
        "Row(" + ", ".join(f"{c}={row[c]!r}" for c in STOCK_FACT.names) + ")" for row in replay.rows)


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    p = StockPipeline.open(spark, small_dir, "revisions")
    p.load_history()
    history = [row.asDict() for row in p.fact.read().collect()]
    pairs = p.inputs.feed.select("BATCH_ID", F.col("SOURCE_FILEDATE").alias("DATA_DATETIME"))
    pairs = order_backlog(pairs.union(p.pending().select("BATCH_ID", "DATA_DATETIME")).distinct()).checkpoint()
    staged = [row.asDict() for row in stage_batches(p.inputs, pairs).collect()]
    return p, history, staged, [tuple(row)[:2] for row in pairs.orderBy("APPLY_ORDER").collect()]


def test_reads_need_both_days(spark, loaded):
    p = loaded[0]
    publish_day_ranges(p.fact, "stock_days")
    every = spark.sql("SELECT * FROM stock_days(DATE'0001-01-01', DATE'9999-12-31')")
    assert every.columns == STOCK_FACT.serving
    assert sorted(map(str, every.collect())) == sorted(map(str, p.fact.read().select(*STOCK_FACT.serving).collect()))
    day = p.fact.read(with_partition=True).groupBy("PARTITION_DAY").count().orderBy(F.desc("count"), "PARTITION_DAY").first()
    one = f"DATE'{day.PARTITION_DAY}'"
    some = spark.sql(f"SELECT ITEM_ID FROM stock_days({one}, {one})")
    assert some.count() == day["count"]
    assert "PartitionFilters: [isnotnull(PARTITION_DAY" in some._jdf.queryExecution().executedPlan().toString()
    for call in ("stock_days", "stock_days()", f"stock_days({one})", f"stock_days(last_day => {one})", f"stock_days({one}, NULL)", f"stock_days(NULL, {one})"):
        with pytest.raises(PySparkException):
            spark.sql(f"SELECT count(*) FROM {call}").collect()
