import datetime as dt

from tidemark.operators.backlog import dependency_list, pending_batches

LOG = "PROCESS string, DATA_DATETIME timestamp_ntz, BATCH_ID long, LOGGED_AT timestamp_ntz, " \
      "STARTED_AT timestamp_ntz, ENDED_AT timestamp_ntz"
DEPS = "TABLE_NAME string, DEPENDENT_TABLE_NAME string"


def log(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, t + dt.timedelta(hours=b), b, t, t, t) for p, b in rows], LOG)


def pending_ids(spark, own):
    rows = [("feed", 5), ("feed", 6), ("feed", 6), ("feed", 7)] + [("fact", b) for b in own]
    deps = spark.createDataFrame([("fact", "feed, other")], DEPS)
    return [r.BATCH_ID for r in pending_batches(log(spark, rows), deps, "fact").orderBy("APPLY_ORDER").collect()]


def test_pending_from_watermark(spark):
    assert pending_ids(spark, [5]) == [6, 7]
    assert pending_ids(spark, []) == [5, 6, 7]
    assert pending_ids(spark, [7]) == []


def test_id_logged_under_two_datetimes_gives_two_rows(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("feed", t, 8, t, t, t), ("feed", t + dt.timedelta(minutes=30), 8, t, t, t), ("fact", t, 7, t, t, t)]
    deps = spark.createDataFrame([("fact", "feed")], DEPS)
    got = pending_batches(spark.createDataFrame(rows, LOG), deps, "fact").orderBy("APPLY_ORDER").collect()
    assert [(r.BATCH_ID, r.APPLY_ORDER) for r in got] == [(8, 1), (8, 2)]


def test_no_upstream_rows_gives_empty_backlog(spark):
    deps = spark.createDataFrame([("fact", "feed")], DEPS)
    assert pending_batches(log(spark, [("other", 1)]), deps, "fact").count() == 0


def test_dependency_list_keeps_blanks_and_empties(spark):
    deps = spark.createDataFrame([("t", "a, b,,c")], DEPS)
    got = [(r.POSITION, r.UPSTREAM, r.IS_FIRST) for r in dependency_list(deps).collect()]
    assert got == [(1, "a", True), (2, " b", False), (3, "", False), (4, "c", False)]


def test_explicit_start_overrides_the_watermark(spark):
    rows = [("feed", 5), ("feed", 6), ("feed", 7), ("fact", 7)]
    deps = spark.createDataFrame([("fact", "feed")], DEPS)
    got = pending_batches(log(spark, rows), deps, "fact", start_after=5).orderBy("APPLY_ORDER").collect()
    assert [(r.BATCH_ID, r.WATERMARK) for r in got] == [(6, 5), (7, 5)]
