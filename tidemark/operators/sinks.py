"""Write-side operators: required columns, retention, views and daily counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schema import STOCK_FACT, TableSpec
from tidemark.sources.store import FactStore

# Lifetime of a daily fact partition, in days.
PARTITION_LIFETIME_DAYS = 2922


class RequiredColumnError(RuntimeError):
    """A required column holds NULL."""


def enforce_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job that evaluates ``df`` when a required column is NULL.

    Parquet does not enforce NOT NULL, so each required value is checked inside
    the write itself; with a staged write the live table stays unchanged.
    """
    checked = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}"))).otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(checked)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: COLUMN_NAME and NULL_ROWS (one aggregation pass)."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) as (COLUMN_NAME, NULL_ROWS)").select(
        "COLUMN_NAME", F.col("NULL_ROWS").cast("long")
    )


def assert_required(df: DataFrame, columns: list[str]) -> None:
    """Raise :class:`RequiredColumnError` before a write when any required value is NULL."""
    bad = [r["COLUMN_NAME"] for r in null_counts(df, columns).where("NULL_ROWS > 0").collect()]
    if bad:
        raise RequiredColumnError(f"NULL in required columns: {', '.join(bad)}")


def expiry_day(as_of: dt.date, days: int = PARTITION_LIFETIME_DAYS) -> dt.date:
    """Last expired partition day: partitions this many days old or older expire."""
    return as_of - dt.timedelta(days=days)


def expire_partitions(fact: DataFrame, as_of: dt.date, days: int = PARTITION_LIFETIME_DAYS,
                      spec: TableSpec = STOCK_FACT) -> DataFrame:
    """Fact rows whose partition day is younger than ``days`` at ``as_of``."""
    return fact.where(F.to_date(F.col(spec.partition_source)) > F.lit(expiry_day(as_of, days)))


def read_partition_range(fact: DataFrame, start: dt.date | None, end: dt.date | None,
                         spec: TableSpec = STOCK_FACT, part_col: str | None = None) -> DataFrame:
    """Rows of partition days ``start`` .. ``end`` (inclusive); both bounds required.

    When the table exposes its partition column, pass it as ``part_col`` so the
    filter prunes partitions at the scan.
    """
    if start is None or end is None:
        raise ValueError("a partition range needs both a start and an end day")
    day = F.col(part_col) if part_col else F.to_date(F.col(spec.partition_source))
    return fact.where(day.between(F.lit(start), F.lit(end)))


def serving_view(fact: DataFrame, name: str | None = None, spec: TableSpec = STOCK_FACT) -> DataFrame:
    """The fact's columns except the internal hash, in table order, unfiltered.

    With ``name`` the result is also published as a temporary view.
    """
    view = fact.select(*spec.serving)
    if name:
        view.createOrReplaceTempView(name)
    return view


def daily_counts(fact: DataFrame, table: str, ts_col: str = "SOURCE_UPDATED_DATE") -> DataFrame:
    """Rows per day of ``ts_col``: TABLE_NAME, DAY_DATE, ROW_COUNT."""
    return (
        fact.groupBy(F.to_date(F.col(ts_col)).alias("DAY_DATE"))
        .agg(F.count(F.lit(1)).alias("ROW_COUNT"))
        .select(F.lit(table).alias("TABLE_NAME"), "DAY_DATE", "ROW_COUNT")
    )


def register_dependency(config: DataFrame, table: str, upstream: str) -> DataFrame:
    """The configuration plus one (table, upstream list) row; no duplicate check."""
    spark = config.sparkSession
    row = spark.createDataFrame([(table, upstream)], config.schema)
    return config.unionByName(row)


def create_table(spark, name: str, spec: TableSpec, path: str) -> DataFrame:
    """Create the empty, typed table ``name`` at ``path`` in the session catalog,
    partitioned by day, with each column's description as its comment."""

    def quote(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    cols = [
        f"`{c.name}` {c.dtype.simpleString()}" + (f" COMMENT {quote(c.comment)}" if c.comment else "")
        for c in spec.columns
    ]
    cols.append(f"`{spec.partition_col}` date COMMENT {quote('Day of ' + spec.partition_source)}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet "
        f"PARTITIONED BY (`{spec.partition_col}`) COMMENT {quote(spec.comment)} LOCATION {quote(path)}"
    )
    return spark.table(name)


def publish_day_ranges(store: FactStore, name: str) -> None:
    """Publish a stored fact's serving columns as the SQL table function ``name(first_day, last_day)``.

    Both days are required and included, and only their folders are read. A call
    without one of them, or with NULL, fails. There is no view or table of this
    name that could be read whole. The function shows the version current now.
    """
    part, types = store.part_col, {c.name: c.dtype.simpleString() for c in store.spec.columns}
    columns = ", ".join(f"`{c}` {types[c]}" for c in store.spec.serving)
    missing = f"{name}.first_day IS NULL OR {name}.last_day IS NULL"
    store.spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(first_day DATE, last_day DATE) RETURNS TABLE ({columns}) RETURN
        SELECT {", ".join(f"f.`{c}`" for c in store.spec.serving)}
        FROM parquet.`{store.data_path}` f
        JOIN (SELECT DISTINCT WRITE_ID, PARTITION_DAY FROM parquet.`{store.versions.current().path}`) m
          ON f.WRITE_ID = m.WRITE_ID AND f.`{part}` = m.PARTITION_DAY
        WHERE f.`{part}` BETWEEN {name}.first_day AND {name}.last_day
        UNION ALL
        SELECT {", ".join(f"CAST(NULL AS {types[c]})" for c in store.spec.serving)} FROM (SELECT 1)
        WHERE ({missing}) AND assert_true(NOT ({missing}), 'a first and a last day are required') IS NULL
    """)
