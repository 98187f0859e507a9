import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.sinks import enforce_not_null, expire_partitions, read_partition_range
from tidemark.schema import Column, TableSpec
from tidemark.sources.store import FactStore, Workspace, write_partitioned

SPEC = TableSpec(
    name="model",
    hash_col="H",
    partition_source="SOURCE_CREATED_DATE",
    columns=(
        Column("K", T.StringType(), True, "key"),
        Column("H", T.StringType(), True, "hash"),
        Column("SOURCE_CREATED_DATE", T.TimestampNTZType(), True, "insert_only"),
    ),
)


def rows(spark, items):
    return spark.createDataFrame(items, "K string, H string, SOURCE_CREATED_DATE timestamp_ntz")


def test_round_trip_partition_overwrite_and_failed_write(spark):
    store = FactStore(spark, Workspace(spark, "test").path("t"), SPEC)
    d1, d2 = dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 2, 6)
    year1 = dt.datetime(1, 1, 1)
    store.replace(rows(spark, [("a", "1", d1), ("b", "1", d2), ("c", "1", year1)]))
    assert sorted(r.K for r in store.read().collect()) == ["a", "b", "c"]
    before = store.versions.current()
    draft = store.draft(rows(spark, [("a", "2", d1), ("d", "2", d1)]), [d1.date()])
    assert sorted((r.K, r.H) for r in store.read().collect()) == [("a", "1"), ("b", "1"), ("c", "1")]
    store.publish(draft, "test")
    assert sorted((r.K, r.H) for r in store.read_version(before).collect()) == [("a", "1"), ("b", "1"), ("c", "1")]
    counts = {r.DAY_DATE.isoformat(): r.ROW_COUNT for r in store.day_counts().collect()}
    assert counts == {"2024-01-01": 2, "2024-01-02": 1, "0001-01-01": 1}
    got = sorted((r.K, r.H) for r in store.read().collect())
    assert got == [("a", "2"), ("b", "1"), ("c", "1"), ("d", "2")]
    bad = enforce_not_null(rows(spark, [("e", None, d2)]), ["K", "H"])
    with pytest.raises(PySparkException):
        store.replace(bad)
    assert len(store.read().collect()) == 4
    days = store.read(with_partition=True).select(F.col(SPEC.partition_col).cast("string")).distinct().collect()
    assert sorted(r[0] for r in days) == ["0001-01-01", "2024-01-01", "2024-01-02"]


def test_partition_range_requires_both_bounds(spark):
    df = rows(spark, [("a", "1", dt.datetime(2026, 12, 1)), ("b", "1", dt.datetime(2026, 12, 8))])
    with pytest.raises(ValueError):
        read_partition_range(df, dt.date(2026, 12, 1), None, SPEC)
    got = read_partition_range(df, dt.date(2026, 12, 1), dt.date(2026, 12, 7), SPEC).collect()
    assert [r.K for r in got] == ["a"]


def test_expiry_boundary(spark):
    df = rows(spark, [("a", "1", dt.datetime(2016, 2, 1)), ("b", "1", dt.datetime(2016, 2, 2)),
                      ("c", "1", dt.datetime(1, 1, 1))])
    kept = expire_partitions(df, dt.date(2024, 2, 1), spec=SPEC).collect()
    assert [r.K for r in kept] == ["b"]


def test_create_table_has_comments(spark):
    from tidemark.operators.sinks import create_table
    from tidemark.schema import STOCK_FACT

    ws = Workspace(spark, "test_create")
    t = create_table(spark, "stock_fact_test", STOCK_FACT, ws.path("fact"))
    assert t.count() == 0
    cols = {c.name: c.description for c in spark.catalog.listColumns("stock_fact_test")}
    assert cols["DISTRIBUTION_CENTER_ID"] == "Site id, zero-padded to four characters"
    assert set(STOCK_FACT.names) <= set(cols)


def test_expiry_deletes_only_expired_folders(spark):
    path = Workspace(spark, "test_expiry").path("t")
    store = FactStore(spark, path, SPEC)
    days = [dt.datetime(2016, 2, 1, 4), dt.datetime(2016, 2, 2), dt.datetime(2020, 5, 5)]
    store.replace(rows(spark, [(str(i), "1", day) for i, day in enumerate(days)]))
    files = set(folders(path))
    assert store.drop_partitions_before(dt.date(2016, 2, 1)) == []
    assert files - set(folders(path)) == {f for f in files if f.endswith("2016-02-01")}
    assert sorted(r.K for r in store.read().collect()) == ["1", "2"]
    later = FactStore(spark, path, SPEC)
    left = later.drop_partitions_before(dt.date(2016, 2, 2))
    assert len(left) == 1 and left[0].endswith("2016-02-02") and os.path.isdir(left[0].removeprefix("file:"))
    assert [r.K for r in later.read().collect()] == ["2"]
    assert later.drop_partitions_before(dt.date(2030, 1, 1)) and later.read().count() == 0


def folders(path):
    return [found for found, names, _ in os.walk(path.removeprefix("file:")) if not names and "PARTITION_DAY=" in found]


def test_hot_day_is_written_by_several_tasks(spark):
    """Half of 220 MB lie on one day; nothing is set but the session's defaults."""
    path = Workspace(spark, "test_hot_day").path("t")
    wide = F.concat(*[F.sha2(F.concat("id", F.lit(str(i))), 512) for i in range(8)])
    day = F.when(F.col("id") % 2 == 0, F.date_add(F.lit("2024-01-01"), (F.col("id") % 40).cast("int")))
    df = spark.range(0, 220_000, 1, 16).select(wide.alias("W"), F.coalesce(day, F.lit(dt.date(2023, 1, 1))).alias("D"))
    write_partitioned(df, path, "D")
    hot, other = (os.listdir(f"{path.removeprefix('file:')}/D={d}") for d in ("2023-01-01", "2024-01-03"))
    count = [sum(name.endswith(".parquet") for name in names) for names in (hot, other)]
    assert count[0] > 1 and count[1] == 1
    assert spark.read.parquet(path).count() == 220_000
