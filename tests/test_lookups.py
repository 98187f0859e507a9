import datetime as dt

from tidemark.operators.lookups import lookup_item_version, lookup_site_version, lookup_time_keys

DIM = "SITE_SK long, SITE_ID string, RECORD_EFF_START_DTTM timestamp_ntz, RECORD_EFF_END_DTTM timestamp_ntz"


def test_inclusive_bounds_miss_and_overlap(spark):
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31, 23, 59, 59, 999999)
    dim = spark.createDataFrame(
        [(11, "0001", lo, hi), (21, "0002", lo, hi), (22, "0002", dt.datetime(2024, 1, 15), None),
         (31, "0003", lo, hi), (32, "0003", dt.datetime(2024, 1, 20), hi)], DIM)
    rows = spark.createDataFrame(
        [("0001", lo), ("0001", hi), ("0002", dt.datetime(2024, 1, 20)), ("0009", lo), ("0003", dt.datetime(2024, 1, 25))],
        "K string, TS timestamp_ntz")
    got = sorted((r.K, r.DISTRIBUTION_CENTER_SK) for r in lookup_site_version(rows, dim, "K", "TS").collect())
    assert got == [("0001", 11), ("0001", 11), ("0002", 21), ("0003", 31), ("0003", 32), ("0009", -1)]
    items = dim.withColumnRenamed("SITE_SK", "ITEM_SK").withColumnRenamed("SITE_ID", "ITEM_ID")
    missing = lookup_item_version(rows.where("K = '0009'"), items, "K", "TS").first().ITEM_SK
    assert missing is None


def test_clock_rows_are_found_by_the_datetime_itself(spark):
    clock = spark.createDataFrame(
        [(1, "12:00:00 AM"), (2, "01:05:09 PM"), (3, "01:05:09 PM"), (4, "1:05:10 PM"), (5, None)], "TIME_SK long, TIME_12 string")
    rows = spark.createDataFrame(
        [(1, dt.datetime(1, 1, 1), None), (2, dt.datetime(2024, 1, 1, 13, 5, 9, 900000), dt.datetime(2024, 1, 1)),
         (3, dt.datetime(2024, 1, 1, 13, 5, 10), None)], "ID int, A timestamp_ntz, B timestamp_ntz")
    got = lookup_time_keys(rows, clock, {"A": "A_SK", "B": "B_SK"}).select("ID", "A_SK", "B_SK").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, None), (2, 2, 1), (2, 3, 1), (3, None, None)]
