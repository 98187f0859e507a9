"""Runnable jobs of the stock pipeline, each a function of (spark, input root).

Each job reads the stock inputs under ``root`` (``<name>.parquet`` files),
works in a fresh workspace under ``spark.checkpoint.dir`` (the given tables are
never written) and returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.backlog import (
    audit_rows,
    dependency_list,
    first_upstreams,
    now_utc,
    pending_batches,
)
from tidemark.operators.sinks import (
    expiry_day,
    null_counts,
    publish_day_ranges,
    read_partition_range,
    register_dependency as add_dependency,
    serving_view,
)
from tidemark.plans.stock import (
    AS_OF,
    FACT_PROCESS,
    PRINCIPAL,
    StockPipeline,
    catch_up_state,
    stage_batches,
)
from tidemark.schema import PROCESS_DEPS, STOCK_FACT
from tidemark.sources.store import LogTable, Workspace
from tidemark.sources.tables import read_stock_inputs

# The batch the single incremental load applies.
INCREMENTAL_BATCH = (70400, dt.datetime(2026, 12, 17, 15, 0))
# Reporting parameters.
EXPIRY_AS_OF = dt.date(2028, 3, 1)
PARTITION_RANGE = (dt.date(2026, 12, 1), dt.date(2026, 12, 7))
# Name the current fact is published under.
SERVING_VIEW = "stock_fact_current"


def caught_up(spark: SparkSession, root: str, name: str) -> StockPipeline:
    """A pipeline after the history load and the whole catch-up; raises if that stopped early."""
    p = StockPipeline.open(spark, root, name)
    p.load_history()
    return _fully_caught_up(p)


def _fully_caught_up(p: StockPipeline) -> StockPipeline:
    report = p.catch_up()
    if report.failed_batch is not None:
        raise RuntimeError(f"the catch-up stopped before batch {report.failed_batch}")
    return p


def history_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the fact with the legacy history and return the stored table."""
    p = StockPipeline.open(spark, root, "history_load")
    p.load_history()
    return p.fact.read()


def incremental_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Merge one hourly batch into the history load; return the stored fact."""
    p = StockPipeline.open(spark, root, "incremental_batch_load")
    p.load_history()
    p.load_batch(*INCREMENTAL_BATCH)
    return p.fact.read()


def backlog_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Apply every pending batch on top of the history load; return the stored fact."""
    return caught_up(spark, root, "backlog_catch_up").fact.read()


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A catch-up that stops after its data and before its log rows, and the one that finishes it.

    The second pipeline knows only the tables that the first has stored."""
    stopped = StockPipeline.open(spark, root, "resume_after_stop")
    stopped.load_history()
    run, _ = stopped.stage_catch_up()
    stopped.store_days(run)
    return _fully_caught_up(StockPipeline(spark, stopped.inputs, stopped.ws)).fact.read()


def reload_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A catch-up that stops after its data, a new history load, and a whole catch-up on that.

    The first two loads ran a day earlier. Nothing of them is left in the fact."""
    stopped = StockPipeline.open(spark, root, "reload_after_stop", as_of=AS_OF - dt.timedelta(days=1))
    stopped.load_history()
    run, _ = stopped.stage_catch_up()
    stopped.store_days(run)
    p = StockPipeline(spark, stopped.inputs, stopped.ws)
    p.load_history()
    return _fully_caught_up(p).fact.read()


def publish_serving_view(spark: SparkSession, root: str) -> DataFrame:
    """The caught-up fact without its hash, published as a named view."""
    fact = caught_up(spark, root, "serving_view").fact.read()
    return serving_view(fact, SERVING_VIEW)


def daily_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """The persistent per-day counts table after the catch-up."""
    return caught_up(spark, root, "daily_row_counts").counts.read()


def write_daily_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored partition day of the caught-up fact."""
    p = caught_up(spark, root, "write_daily_partitions")
    part = STOCK_FACT.partition_col
    return (
        p.fact.read(with_partition=True)
        .groupBy(F.col(part).alias("PARTITION_DAY"))
        .agg(F.count(F.lit(1)).alias("ROW_COUNT"))
    )


def expire_old_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Remove partitions past their lifetime from the caught-up fact."""
    p = caught_up(spark, root, "expire_partitions")
    p.fact.drop_partitions_before(expiry_day(EXPIRY_AS_OF))
    return p.fact.read()


def read_stock_range(spark: SparkSession, root: str) -> DataFrame:
    """Serving columns of a bounded range of partition days (pruned at the scan)."""
    p = caught_up(spark, root, "read_partition_range")
    rows = read_partition_range(p.fact.read(with_partition=True), *PARTITION_RANGE,
                                part_col=STOCK_FACT.partition_col)
    return serving_view(rows)


# Reads of the published day ranges: first and last day as SQL arguments.
DAY_READS = [
    (None, None),
    (dt.date(2026, 12, 1), None),
    (None, dt.date(2026, 12, 7)),
    (dt.date(2026, 12, 1), dt.date(2026, 12, 7)),
    (dt.date(2026, 12, 7), dt.date(2026, 12, 7)),
    (dt.date(2026, 12, 7), dt.date(2026, 12, 1)),
    (dt.date(1, 1, 1), dt.date(9999, 12, 31)),
]
# Errors of a call that lacks a day.
NO_DAY = ("WRONG_NUM_ARGS", "REQUIRED_PARAMETER_NOT_FOUND", "USER_RAISED_EXCEPTION")


def day_bound_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish the fact so that SQL readers must name a range of days, and report what reads of it return."""
    p = caught_up(spark, root, "day_bound_view")
    publish_day_ranges(p.fact, "stock_fact_days")
    report = []
    for number, days in enumerate(DAY_READS, 1):
        given = [f"{name} => DATE'{day.isoformat()}'" for name, day in zip(("first_day", "last_day"), days) if day]
        try:
            rows = spark.sql(f"SELECT count(*) FROM stock_fact_days({', '.join(given)})").first()[0]
        except PySparkException as error:
            if not (error.getCondition() or "").startswith(NO_DAY):
                raise
            rows = None
        report.append((number, *days, rows is None, rows))
    return spark.createDataFrame(report, "READ_NO int, FIRST_DAY date, LAST_DAY date, REFUSED boolean, ROW_COUNT long")


def stock_as_of_batch(spark: SparkSession, root: str, batch_id: int = 70400) -> DataFrame:
    """The fact as it stood after the catch-up reached ``batch_id``."""
    return catch_up_state(spark, root, cut_after_batch=batch_id).fact


def list_pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Upstream batch pairs the fact still has to load, in apply order."""
    inputs = read_stock_inputs(spark, root)
    return pending_batches(inputs.process_log, inputs.process_deps, FACT_PROCESS)


def stage_feed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every pending batch conformed and enriched into fact rows (no merge)."""
    inputs = read_stock_inputs(spark, root)
    pending = pending_batches(inputs.process_log, inputs.process_deps, FACT_PROCESS)
    return stage_batches(inputs, pending, PRINCIPAL).select(*STOCK_FACT.names)


def required_column_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the twelve required columns over the staged rows."""
    return null_counts(stage_feed_batches(spark, root), STOCK_FACT.required)


def append_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append one log row per pending batch to a copy of the process log."""
    inputs = read_stock_inputs(spark, root)
    ws = Workspace(spark, "append_audit_rows")
    tracker = LogTable(spark, ws.path("process_log"), inputs.process_log.schema)
    tracker.append(inputs.process_log)
    started = now_utc()
    pending = pending_batches(tracker.read(), inputs.process_deps, FACT_PROCESS).checkpoint(eager=True)
    tracker.append(audit_rows(pending, FACT_PROCESS, started, now_utc()))
    return tracker.read()


def register_stock_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Append the fact's dependency row to a copy of the configuration."""
    inputs = read_stock_inputs(spark, root)
    ws = Workspace(spark, "register_dependency")
    config = LogTable(spark, ws.path("process_deps"), PROCESS_DEPS)
    config.append(inputs.process_deps)
    config.append(add_dependency(inputs.process_deps.limit(0), FACT_PROCESS, "stock_feed"))
    return config.read()


def expand_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """One row per target and upstream name with its position."""
    return dependency_list(read_stock_inputs(spark, root).process_deps)


def watermark_status(spark: SparkSession, root: str) -> DataFrame:
    """Per logged process: high watermark, logged batches, upstream and pending pairs."""
    inputs = read_stock_inputs(spark, root)
    log, deps = inputs.process_log, inputs.process_deps
    per = log.groupBy("PROCESS").agg(
        F.max("BATCH_ID").alias("HIGH_WATERMARK"),
        F.countDistinct("BATCH_ID").alias("LOGGED_BATCHES"),
    )
    ups = first_upstreams(deps).withColumnRenamed("TABLE_NAME", "PROCESS")
    per = per.join(ups, "PROCESS", "left")
    pairs = log.select(F.col("PROCESS").alias("UPSTREAM"), "BATCH_ID", "DATA_DATETIME").distinct()
    above = (
        per.select("PROCESS", "UPSTREAM", "HIGH_WATERMARK")
        .join(pairs, "UPSTREAM")
        .where(F.col("BATCH_ID") > F.col("HIGH_WATERMARK"))
        .groupBy("PROCESS")
        .agg(F.count(F.lit(1)).alias("PENDING"))
    )
    return per.join(above, "PROCESS", "left").select(
        "PROCESS",
        F.col("HIGH_WATERMARK").cast("long"),
        F.col("LOGGED_BATCHES").cast("long"),
        "UPSTREAM",
        F.coalesce(F.col("PENDING"), F.lit(0)).cast("long").alias("PENDING"),
    )



# ---- the control-table jobs stated in DuckDB SQL, as independent checks --------------
PENDING_BATCHES_SQL = """
WITH up AS (SELECT min(string_split(DEPENDENT_TABLE_NAME, ',')[1]) AS U FROM process_deps
            WHERE TABLE_NAME = 'stock_fact'),
wm AS (SELECT coalesce((SELECT max(BATCH_ID) FROM process_log WHERE PROCESS = 'stock_fact'),
                       (SELECT min(BATCH_ID) - 1 FROM process_log, up WHERE PROCESS = up.U)) AS W),
pairs AS (SELECT DISTINCT l.BATCH_ID, l.DATA_DATETIME FROM process_log l, up, wm
          WHERE l.PROCESS = up.U AND l.BATCH_ID > wm.W)
SELECT up.U AS UPSTREAM, wm.W AS WATERMARK, p.BATCH_ID, p.DATA_DATETIME,
       CAST(row_number() OVER (ORDER BY p.BATCH_ID, p.DATA_DATETIME) AS INTEGER) AS APPLY_ORDER
FROM pairs p, up, wm
"""

DEPENDENCY_LIST_SQL = """
SELECT TABLE_NAME, CAST(u.pos AS INTEGER) AS POSITION, u.name AS UPSTREAM, u.pos = 1 AS IS_FIRST
FROM process_deps,
     LATERAL (SELECT unnest(string_split(DEPENDENT_TABLE_NAME, ',')) AS name,
                     unnest(range(1, len(string_split(DEPENDENT_TABLE_NAME, ',')) + 1)) AS pos) u
"""

WATERMARK_STATUS_SQL = """
WITH per AS (SELECT PROCESS, max(BATCH_ID) AS HIGH_WATERMARK, count(DISTINCT BATCH_ID) AS LOGGED_BATCHES
             FROM process_log GROUP BY 1),
up AS (SELECT TABLE_NAME, min(string_split(DEPENDENT_TABLE_NAME, ',')[1]) AS UPSTREAM FROM process_deps GROUP BY 1),
pairs AS (SELECT DISTINCT PROCESS, BATCH_ID, DATA_DATETIME FROM process_log)
SELECT p.PROCESS, p.HIGH_WATERMARK, p.LOGGED_BATCHES, u.UPSTREAM,
       (SELECT count(*) FROM pairs q WHERE q.PROCESS = u.UPSTREAM AND q.BATCH_ID > p.HIGH_WATERMARK) AS PENDING
FROM per p LEFT JOIN up u ON u.TABLE_NAME = p.PROCESS
"""


def _sql_clean(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR ltrim({c}, '0') = '' THEN 'Not Applicable' ELSE {c} END"


def _sql_text(c: str, kind: str) -> str:
    if kind == "double":
        return f"coalesce(regexp_replace(CAST({c} AS VARCHAR), '\\.0$', ''), '~|*')"
    return f"coalesce(CAST({c} AS VARCHAR), '~|*')"


_TRACKED_KINDS = [
    ("DISTRIBUTION_CENTER_SK", "long"), ("ITEM_SK", "long"), ("PARENT_NAME", "text"), ("PARENT_TYPE", "text"),
    ("STOCK_QTY", "long"), ("ORIGINAL_QTY", "long"), ("PICK_QTY", "long"), ("ALLOCATION_QTY", "long"),
    ("LAST_PICK_DATE_SK", "long"), ("LAST_PICK_TIME_SK", "long"), ("LAST_PICK_DATETIME", "ts"), ("FLAGS", "long"),
    ("LOCK_CODE", "text"), ("ADVANCED_SHIPPING_NOTICE", "text"), ("PURCHASE_ORDER", "text"),
    ("MERCHANDISE_GROUP", "text"), ("MERCHANDISE_TYPE", "text"), ("CASE_WEIGHT", "double"),
    ("CASE_HEIGHT", "double"), ("CASE_WIDTH", "double"), ("CASE_LENGTH", "double"), ("EXPIRATION_DATE_SK", "long"),
    ("EXPIRATION_TIME_SK", "long"), ("EXPIRATION_DATETIME", "ts"), ("UPDATED_DATE_SK", "long"),
    ("UPDATED_TIME_SK", "long"), ("UPDATED_DATETIME", "ts"),
]
_HASH_SQL = "unhex(sha256(concat(" + ", ".join(_sql_text(c, k) for c, k in _TRACKED_KINDS) + ")))"

# The eight lookups and the hash over a relation `c` that carries the conformed
# columns, LOOKUP_TS and per role a calendar date (<role>_DAY) and a 12-hour
# time text (<role>_T12).
_ENRICH_SQL = f"""
e AS (
  SELECT c.*, coalesce(s.SITE_SK, -1) AS DISTRIBUTION_CENTER_SK, i.ITEM_SK,
         k1.CALENDAR_SK AS LAST_PICK_DATE_SK, t1.TIME_SK AS LAST_PICK_TIME_SK,
         k2.CALENDAR_SK AS EXPIRATION_DATE_SK, t2.TIME_SK AS EXPIRATION_TIME_SK,
         k3.CALENDAR_SK AS UPDATED_DATE_SK, t3.TIME_SK AS UPDATED_TIME_SK
  FROM c
  LEFT JOIN site_dim s ON s.SITE_ID = c.DISTRIBUTION_CENTER_ID
       AND c.LOOKUP_TS BETWEEN s.RECORD_EFF_START_DTTM AND s.RECORD_EFF_END_DTTM
  LEFT JOIN item_dim i ON i.ITEM_ID = c.ITEM_ID
       AND c.LOOKUP_TS BETWEEN i.RECORD_EFF_START_DTTM AND i.RECORD_EFF_END_DTTM
  LEFT JOIN calendar_dim k1 ON k1.DAY_DATE = c.PICK_DAY
  LEFT JOIN clock_dim t1 ON t1.TIME_12 = c.PICK_T12
  LEFT JOIN calendar_dim k2 ON k2.DAY_DATE = c.EXP_DAY
  LEFT JOIN clock_dim t2 ON t2.TIME_12 = c.EXP_T12
  LEFT JOIN calendar_dim k3 ON k3.DAY_DATE = c.UPD_DAY
  LEFT JOIN clock_dim t3 ON t3.TIME_12 = c.UPD_T12)
SELECT DISTRIBUTION_CENTER_SK, DISTRIBUTION_CENTER_ID, STOCK_SEQUENCE_NUM, ITEM_SK, ITEM_ID, STOCK_STATUS,
       PARENT_NAME, PARENT_TYPE, STOCK_QTY, ORIGINAL_QTY, PICK_QTY, ALLOCATION_QTY, LAST_PICK_DATE_SK,
       LAST_PICK_TIME_SK, LAST_PICK_DATETIME, FLAGS, LOCK_CODE, ADVANCED_SHIPPING_NOTICE, PURCHASE_ORDER,
       MERCHANDISE_GROUP, MERCHANDISE_TYPE, CASE_WEIGHT, CASE_HEIGHT, CASE_WIDTH, CASE_LENGTH,
       EXPIRATION_DATE_SK, EXPIRATION_TIME_SK, EXPIRATION_DATETIME, UPDATED_DATE_SK, UPDATED_TIME_SK,
       UPDATED_DATETIME, {_HASH_SQL} AS RECORD_TYPE1_HASHVALUE, BATCH_ID, SOURCE_SYSTEM_NAME,
       SOURCE_TS AS SOURCE_CREATED_DATE, SOURCE_TS AS SOURCE_UPDATED_DATE,
       CAST(NULL AS VARCHAR) AS SOURCE_CREATED_BY, CAST(NULL AS VARCHAR) AS SOURCE_UPDATED_BY,
       TIMESTAMP '2027-01-01 00:00:00' AS PZ_CREATED_DATE, TIMESTAMP '2027-01-01 00:00:00' AS PZ_UPDATED_DATE,
       PRINCIPAL AS PZ_CREATED_BY, PRINCIPAL AS PZ_UPDATED_BY
FROM e
"""


def _sql_strict(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR ltrim({c}, '0') = '' THEN TIMESTAMP '0001-01-01 00:00:00' "
            f"ELSE CAST(strptime({c}, '%Y%m%d') AS TIMESTAMP) END")


def _sql_safe(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR ltrim({c}, '0') = '' THEN DATE '0001-01-01' "
            f"WHEN regexp_matches({c}, '^[0-9]{{8}}$') AND try_strptime({c}, '%Y%m%d') IS NOT NULL "
            f"THEN CAST(strptime({c}, '%Y%m%d') AS DATE) ELSE DATE '1111-11-11' END")


_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS FIRST" for c in (
        "ZDC_ID", "ZSKU", "ZSTATUS", "ZPARNA", "ZPARTYP", "ZLOCKCODE", "ZASN", "ZPO", "ZMERGRP", "ZMERTYP",
        "ZIDX", "ZFLAGS", "ZLASPITIME", "ZEXPDAT", "ZUPDTIME", "ZQTY", "ZORGQTY", "ZPICKQTY", "ZALLOCQTY",
        "ZCASEWEIG", "ZCASEHEIG", "ZCASEWID", "ZCASELEN", "INGEST_DATE")
)

HISTORY_LOAD_SQL = f"""
WITH k AS (
  SELECT l.*, s.STATUS_CODE, coalesce(lpad(ZDC_ID, 4, '0'), 'Not Applicable') AS K_SITE,
         coalesce(CAST(ZIDX AS BIGINT), -1) AS K_SEQ, {_sql_clean('ZSKU')} AS K_ITEM,
         {_sql_clean('ZSTATUS')} AS K_STATUS, {_sql_safe('ZUPDTIME')} AS UPD_DAY_SAFE
  FROM stock_legacy l JOIN status_rank s ON l.ZSTATUS = s.STATUS
  WHERE {_sql_safe('ZUPDTIME')} >= DATE '2020-01-01'),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY K_SITE, K_SEQ, K_ITEM, K_STATUS
                                 ORDER BY STATUS_CODE DESC, UPD_DAY_SAFE DESC, {_TIE_BREAK}) AS RN
    FROM k) WHERE RN = 1),
c AS (
  SELECT K_SITE AS DISTRIBUTION_CENTER_ID, K_SEQ AS STOCK_SEQUENCE_NUM, K_ITEM AS ITEM_ID, K_STATUS AS STOCK_STATUS,
         ZPARNA AS PARENT_NAME, ZPARTYP AS PARENT_TYPE,
         CAST(round(ZQTY) AS BIGINT) AS STOCK_QTY, CAST(round(ZORGQTY) AS BIGINT) AS ORIGINAL_QTY,
         CAST(round(ZPICKQTY) AS BIGINT) AS PICK_QTY, CAST(round(ZALLOCQTY) AS BIGINT) AS ALLOCATION_QTY,
         {_sql_strict('ZLASPITIME')} AS LAST_PICK_DATETIME, CAST(ZFLAGS AS BIGINT) AS FLAGS,
         ZLOCKCODE AS LOCK_CODE, ZASN AS ADVANCED_SHIPPING_NOTICE, ZPO AS PURCHASE_ORDER,
         ZMERGRP AS MERCHANDISE_GROUP, ZMERTYP AS MERCHANDISE_TYPE,
         CAST(coalesce(ZCASEWEIG, 0) AS DOUBLE) AS CASE_WEIGHT, CAST(coalesce(ZCASEHEIG, 0) AS DOUBLE) AS CASE_HEIGHT,
         CAST(coalesce(ZCASEWID, 0) AS DOUBLE) AS CASE_WIDTH, CAST(coalesce(ZCASELEN, 0) AS DOUBLE) AS CASE_LENGTH,
         {_sql_strict('ZEXPDAT')} AS EXPIRATION_DATETIME, {_sql_strict('ZUPDTIME')} AS UPDATED_DATETIME,
         'LEGACY_EXTRACT' AS SOURCE_SYSTEM_NAME, {_sql_strict('ZUPDTIME')} AS LOOKUP_TS,
         {_sql_strict('ZUPDTIME')} AS SOURCE_TS, CAST(-1 AS BIGINT) AS BATCH_ID, 'svc_stock_history' AS PRINCIPAL,
         {_sql_safe('ZLASPITIME')} AS PICK_DAY, strftime({_sql_strict('ZLASPITIME')}, '%I:%M:%S %p') AS PICK_T12,
         {_sql_safe('ZEXPDAT')} AS EXP_DAY, strftime({_sql_strict('ZEXPDAT')}, '%I:%M:%S %p') AS EXP_T12,
         {_sql_safe('ZUPDTIME')} AS UPD_DAY, strftime({_sql_strict('ZUPDTIME')}, '%I:%M:%S %p') AS UPD_T12
  FROM w),
{_ENRICH_SQL}
"""

STAGE_FEED_BATCHES_SQL = f"""
WITH up AS (SELECT min(string_split(DEPENDENT_TABLE_NAME, ',')[1]) AS U FROM process_deps
            WHERE TABLE_NAME = 'stock_fact'),
wm AS (SELECT coalesce((SELECT max(BATCH_ID) FROM process_log WHERE PROCESS = 'stock_fact'),
                       (SELECT min(BATCH_ID) - 1 FROM process_log, up WHERE PROCESS = up.U)) AS W),
pairs AS (SELECT DISTINCT l.BATCH_ID, l.DATA_DATETIME FROM process_log l, up, wm
          WHERE l.PROCESS = up.U AND l.BATCH_ID > wm.W),
c AS (
  SELECT coalesce(lpad(DC_IDENTIFIER, 4, '0'), 'Not Applicable') AS DISTRIBUTION_CENTER_ID,
         coalesce(IDX, -1) AS STOCK_SEQUENCE_NUM, {_sql_clean('SKU')} AS ITEM_ID, {_sql_clean('STATUS')} AS STOCK_STATUS,
         PARENTNAME AS PARENT_NAME, PARENTTYPE AS PARENT_TYPE, QTY AS STOCK_QTY, ORIGQTY AS ORIGINAL_QTY,
         PICKQTY AS PICK_QTY, ALLOCQTY AS ALLOCATION_QTY, LASTPICKTIME AS LAST_PICK_DATETIME, FLAGS,
         LOCKCODE AS LOCK_CODE, ASN AS ADVANCED_SHIPPING_NOTICE, PO AS PURCHASE_ORDER,
         MERCHGROUP AS MERCHANDISE_GROUP, MERCHTYPE AS MERCHANDISE_TYPE,
         coalesce(CASEWEIGHT, 0.0) AS CASE_WEIGHT, coalesce(CASEHEIGHT, 0.0) AS CASE_HEIGHT,
         coalesce(CASEWIDTH, 0.0) AS CASE_WIDTH, coalesce(CASELENGTH, 0.0) AS CASE_LENGTH,
         EXPIRATIONDATE AS EXPIRATION_DATETIME, UPDATETIME AS UPDATED_DATETIME,
         SOURCE_SYSTEMNAME AS SOURCE_SYSTEM_NAME, UPDATETIME AS LOOKUP_TS,
         coalesce(UPDATETIME, TIMESTAMP '0001-01-01 00:00:00') AS SOURCE_TS, f.BATCH_ID,
         'svc_stock_loader' AS PRINCIPAL,
         CAST(LASTPICKTIME AS DATE) AS PICK_DAY, strftime(LASTPICKTIME, '%I:%M:%S %p') AS PICK_T12,
         CAST(EXPIRATIONDATE AS DATE) AS EXP_DAY, strftime(EXPIRATIONDATE, '%I:%M:%S %p') AS EXP_T12,
         CAST(UPDATETIME AS DATE) AS UPD_DAY, strftime(UPDATETIME, '%I:%M:%S %p') AS UPD_T12
  FROM stock_feed f JOIN pairs p ON f.BATCH_ID = p.BATCH_ID AND f.SOURCE_FILEDATE = p.DATA_DATETIME
  WHERE DQ_VALIDATION_FLAG IN ('Yes', 'Warn') AND CAST(UPDATETIME AS DATE) >= DATE '2020-01-01'),
{_ENRICH_SQL}
"""
