import datetime as dt
import decimal
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import (
    canonical_text,
    clean_key,
    pad_key,
    row_hash,
    safe_compact_date,
    strict_compact_datetime,
    time_key,
)
from tidemark.functions.casts import cast_fraction_to_long
from tidemark.functions.dates import clock_seconds, compact_date, micros_to_wall_clock, retention_cutoff, second_of_day
from tidemark.functions.hashing import hash_hex


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_pad_key(spark):
    got = [r[0] for r in one_col(spark, ["7", "", "12345", None, "0007"]).select(pad_key("v")).collect()]
    assert got == ["0007", "0000", "1234", "Not Applicable", "0007"]


def test_clean_key_keeps_leading_zeros_and_blanks(spark):
    got = [r[0] for r in one_col(spark, ["007", "000", "", " ", None, "Active"]).select(clean_key("v")).collect()]
    assert got == ["007", "Not Applicable", "Not Applicable", " ", "Not Applicable", "Active"]


def test_fraction_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(decimal.Decimal("2.5"),), (decimal.Decimal("-2.5"),), (decimal.Decimal("1.4"),)],
                               "v decimal(17,3)")
    assert [r[0] for r in df.select(cast_fraction_to_long("v")).collect()] == [3, -3, 1]
    assert spark.createDataFrame([("0012",)], "v string").select(F.col("v").cast("long")).first()[0] == 12


def test_strict_compact_datetime(spark):
    df = one_col(spark, ["20230918", "00000000", None, ""])
    got = [r[0] for r in df.select(strict_compact_datetime("v")).collect()]
    assert got[0] == dt.datetime(2023, 9, 18)
    assert [g.year for g in got[1:]] == [1, 1, 1]
    with pytest.raises(PySparkException):
        one_col(spark, ["20230231"]).select(strict_compact_datetime("v")).collect()


def test_safe_compact_date(spark):
    df = one_col(spark, ["", "20230231", "2023011", "2023-01-15", "20240229", "00000000"])
    got = [r[0] for r in df.select(safe_compact_date("v").cast("string")).collect()]
    assert got == ["0001-01-01", "1111-11-11", "1111-11-11", "1111-11-11", "2024-02-29", "0001-01-01"]


def test_time_key(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0),), (dt.datetime(2024, 1, 1, 12, 5, 9, 900000),)], "v timestamp_ntz"
    )
    assert [r[0] for r in df.select(time_key("v")).collect()] == ["12:00:00 AM", "12:05:09 PM"]


def test_clock_seconds_undo_time_keys_and_take_no_other_text(spark):
    at = micros_to_wall_clock(F.col("id") * 1_000_000)
    day = spark.range(86_400).select("id", second_of_day(at).alias("S"), clock_seconds(time_key(at)).alias("C"))
    assert day.where("S = id AND C = id").count() == 86_400
    other = ["1:05:09 PM", "13:05:09 PM", "00:00:00 AM", "12:00:60 AM", "12:00:00 am", "12-00-00 AM", "12:00:00 AM ", "", None]
    assert {r[0] for r in one_col(spark, other).select(clock_seconds("v")).collect()} == {None}


def test_canonical_double_text(spark):
    df = one_col(spark, [0.0, 12.0, 1.5, None], "double")
    got = [r[0] for r in df.select(canonical_text("v", T.DoubleType())).collect()]
    assert got == ["0", "12", "1.5", "~|*"]


def test_canonical_timestamp_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 120000),), (dt.datetime(2024, 1, 2),)],
                               "v timestamp_ntz")
    got = [r[0] for r in df.select(canonical_text("v", T.TimestampNTZType())).collect()]
    assert got == ["2024-01-02 03:04:05.12", "2024-01-02 00:00:00"]


def test_unseparated_hash_collides_and_framed_does_not(spark):
    df = spark.createDataFrame([(1, 23), (12, 3)], "a long, b long")
    cols = [("a", T.LongType()), ("b", T.LongType())]
    plain = [r[0] for r in df.select(hash_hex(row_hash(cols))).collect()]
    assert plain[0] == plain[1] == hashlib.sha256(b"123").hexdigest()
    framed = [r[0] for r in df.select(hash_hex(row_hash(cols, framed=True))).collect()]
    assert framed[0] != framed[1]


def test_hash_of_null(spark):
    df = spark.createDataFrame([("a", None)], "a string, b string")
    got = df.select(hash_hex(row_hash([("a", T.StringType()), ("b", T.StringType())]))).first()[0]
    assert got == hashlib.sha256("a~|*".encode()).hexdigest()


def test_retention_cutoff():
    assert retention_cutoff(dt.datetime(2027, 1, 1)) == dt.date(2020, 1, 1)
    assert retention_cutoff(dt.datetime(2024, 2, 1)) == dt.date(2017, 1, 1)


def test_compact_dates_are_the_calendar_dates(spark):
    texts = [f"{y}{m:02}{d:02}" for y in ("0001", "1582", "1900", "2000", "2023", "2024", "9999") for m in range(14) for d in range(33)]
    # Malformed texts, made up for the test.
    texts += ["", "2023", "2023010", "202301011", "20230101\n", " 20230101", "2023-1-1", "+2023101", "\u0662\u0660230101", None]
    rows = spark.createDataFrame([(t,) for t in texts], "T string").select("T", compact_date("T").alias("D")).collect()
    assert len(rows) == len(texts)
    for text, day in rows:
        try:
            want = dt.date(int(text[:4]), int(text[4:6]), int(text[6:])) if text and text.isascii() and len(text) == 8 and text.isdigit() else None
        except ValueError:
            want = None
        assert day == want, text
