"""Dimension lookups: point-in-time versions, calendar and time-of-day keys.

Version lookups are left joins on the id plus an inclusive validity interval,
planned as a hash join with a residual range filter (never a nested loop).
Small, bounded dimensions are broadcast after a row-count check; a dimension
over the bound is left to the planner (sort-merge or an AQE runtime broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import clock_seconds, second_of_day

# Largest dimension (in rows) broadcast without further thought.
BROADCAST_MAX_ROWS = 2_000_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint on ``df`` only when its row count is proven under the bound."""
    return F.broadcast(df) if small_enough(df, max_rows) else df


def lookup_version(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    ts: str,
    out: str,
    id_col: str,
    sk_col: str,
    start_col: str = "RECORD_EFF_START_DTTM",
    end_col: str = "RECORD_EFF_END_DTTM",
    default: int | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Surrogate key of the version valid at ``ts`` (both bounds inclusive).

    A NULL bound never matches. Overlapping versions multiply rows. A miss
    gives ``default`` (NULL when None). With ``broadcast`` the dimension is
    broadcast only when its row count is under the bound.
    """
    d = dim.select(
        F.col(id_col).alias("_v_id"),
        F.col(start_col).alias("_v_lo"),
        F.col(end_col).alias("_v_hi"),
        F.col(sk_col).alias(out),
    )
    if broadcast:
        d = checked_broadcast(d)
    cond = (F.col(key) == F.col("_v_id")) & F.col(ts).between(F.col("_v_lo"), F.col("_v_hi"))
    j = df.join(d, cond, "left").drop("_v_id", "_v_lo", "_v_hi")
    if default is not None:
        j = j.withColumn(out, F.coalesce(F.col(out), F.lit(default).cast("long")))
    return j


def lookup_site_version(df: DataFrame, site_dim: DataFrame, key: str, ts: str,
                        out: str = "DISTRIBUTION_CENTER_SK") -> DataFrame:
    """Site surrogate key at ``ts``; -1 when no version matches."""
    return lookup_version(df, site_dim, key, ts, out, "SITE_ID", "SITE_SK", default=-1)


def lookup_item_version(df: DataFrame, item_dim: DataFrame, key: str, ts: str,
                        out: str = "ITEM_SK") -> DataFrame:
    """Item surrogate key at ``ts``; NULL when no version matches."""
    return lookup_version(df, item_dim, key, ts, out, "ITEM_ID", "ITEM_SK")


def _role_lookups(df: DataFrame, dim: DataFrame, match: Column, value: str, roles: dict[str, Column]) -> DataFrame:
    """Left equi-joins of ``df`` to one small dimension, once per role. Every
    role joins the same projected dimension, so its broadcast is built once
    and reused by the later joins."""
    d = checked_broadcast(dim.select(match.alias("_role_match"), F.col(value).alias("_role_value")))
    for out, key in roles.items():
        df = df.join(d, key == F.col("_role_match"), "left").drop("_role_match").withColumnRenamed("_role_value", out)
    return df


def lookup_date_keys(df: DataFrame, calendar: DataFrame, roles: dict[str, str]) -> DataFrame:
    """One left equi-join on DAY_DATE per role: ``roles`` maps a date column to
    the output key column. A miss stays NULL."""
    return _role_lookups(df, calendar, F.col("DAY_DATE"), "CALENDAR_SK", {out: F.col(c) for c, out in roles.items()})


def lookup_time_keys(df: DataFrame, clock: DataFrame, roles: dict[str, str]) -> DataFrame:
    """The clock row whose TIME_12 is the 12-hour text of a datetime, per role:
    ``roles`` maps a datetime column to the output key column. A miss stays NULL.

    The few clock texts are turned into seconds of the day and joined on those.
    Forming and hashing a text for each row and role costs more than all other lookups."""
    return _role_lookups(df, clock, clock_seconds("TIME_12"), "TIME_SK", {out: second_of_day(c) for c, out in roles.items()})


def join_status_rank(df: DataFrame, statuses: DataFrame, status_col: str = "ZSTATUS") -> DataFrame:
    """Inner join on the raw status text; drops NULL or unlisted statuses and
    attaches STATUS_CODE."""
    s = checked_broadcast(statuses.select(F.col("STATUS").alias("_rank_status"), "STATUS_CODE"))
    return df.join(s, F.col(status_col) == F.col("_rank_status"), "inner").drop("_rank_status")
