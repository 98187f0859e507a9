"""Data-quality audits of the raw feed, the legacy extract, the dimensions and
the process log. Each is one scan plus aggregations and equi or interval joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import is_blank_date_text, is_valid_compact_date, retention_cutoff
from tidemark.functions.keys import NOT_APPLICABLE, clean_key, pad_key
from tidemark.operators.conform import feed_key_columns
from tidemark.operators.filters import accepted_flag, quality_gate
from tidemark.operators.lookups import checked_broadcast
from tidemark.plans.stock import AS_OF, gate_feed, legacy_candidates
from tidemark.sources.tables import read_stock_inputs

FEED_PROCESS = "stock_feed"


def _inputs(spark: SparkSession, root: str):
    return read_stock_inputs(spark, root)


# ---- feed ---------------------------------------------------------------------------
def duplicate_rows(feed: DataFrame) -> DataFrame:
    cols = feed.columns
    return (
        feed.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("COPIES"))
        .where(F.col("COPIES") >= 2)
        .select("BATCH_ID", "SOURCE_FILEDATE", "DC_IDENTIFIER", "IDX", "SKU", "STATUS", "COPIES")
    )


def duplicate_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows delivered more than once with every column identical."""
    return duplicate_rows(_inputs(spark, root).feed)


def logged_pairs(log: DataFrame, process: str = FEED_PROCESS) -> DataFrame:
    return (
        log.where(F.col("PROCESS") == process)
        .select("BATCH_ID", F.col("DATA_DATETIME").alias("SOURCE_FILEDATE"))
        .distinct()
    )


def batch_latency(feed: DataFrame, log: DataFrame) -> DataFrame:
    per = feed.groupBy("BATCH_ID", "SOURCE_FILEDATE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.min("INGEST_DATE").alias("FIRST_INGEST"),
        F.max("INGEST_DATE").alias("LAST_INGEST"),
    )
    logged = logged_pairs(log).withColumn("_logged", F.lit(True))
    return per.join(logged, ["BATCH_ID", "SOURCE_FILEDATE"], "left").select(
        "BATCH_ID",
        "SOURCE_FILEDATE",
        "ROWS",
        "FIRST_INGEST",
        "LAST_INGEST",
        F.timestamp_diff("SECOND", F.col("SOURCE_FILEDATE"), F.col("LAST_INGEST")).cast("long").alias("LAG_SECONDS"),
        F.coalesce(F.col("_logged"), F.lit(False)).alias("LOGGED"),
    )


def batch_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Landing delay of each feed batch and whether the upstream log records it."""
    i = _inputs(spark, root)
    return batch_latency(i.feed, i.process_log)


def feed_volume(feed: DataFrame) -> DataFrame:
    return feed.groupBy(
        pad_key("DC_IDENTIFIER").alias("DISTRIBUTION_CENTER_ID"), F.to_date("SOURCE_FILEDATE").alias("DAY")
    ).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count(F.when(accepted_flag(), 1)).alias("ACCEPTED"),
        F.countDistinct("IDX").alias("RECORDS"),
    )


def daily_feed_volume_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows per cleaned site and landing day, with the gate's accepted count."""
    return feed_volume(_inputs(spark, root).feed)


def status_transitions(feed: DataFrame) -> DataFrame:
    rows = quality_gate(feed).where(F.col("IDX").isNotNull()).select(
        pad_key("DC_IDENTIFIER").alias("_site"),
        "IDX",
        clean_key("SKU").alias("_item"),
        clean_key("STATUS").alias("_status"),
        "BATCH_ID",
        "SOURCE_FILEDATE",
        "UPDATETIME",
    )
    w = Window.partitionBy("_site", "IDX", "_item").orderBy("BATCH_ID", "SOURCE_FILEDATE", "UPDATETIME", "_status")
    moves = rows.withColumn("_prev", F.lag("_status").over(w)).where(
        F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_status"))
    )
    return moves.groupBy(F.col("_prev").alias("FROM_STATUS"), F.col("_status").alias("TO_STATUS")).agg(
        F.count(F.lit(1)).alias("TRANSITIONS")
    )


def status_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """How stock records move between statuses across feed batches."""
    return status_transitions(_inputs(spark, root).feed)


def gate_report(feed: DataFrame) -> DataFrame:
    return feed.groupBy("BATCH_ID", F.col("DQ_VALIDATION_FLAG").alias("FLAG")).agg(
        F.count(F.lit(1)).alias("ROWS")
    ).select("BATCH_ID", "FLAG", accepted_flag("FLAG").alias("ACCEPTED"), "ROWS")


def quality_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch and raw quality flag, and whether the gate accepts them."""
    return gate_report(_inputs(spark, root).feed)


def legacy_date_class(c: Column) -> Column:
    """'null', 'blank' (empty or zeros), 'valid' (8-digit real date) or 'malformed'."""
    return (
        F.when(c.isNull(), "null")
        .when(is_blank_date_text(c), "blank")
        .when(is_valid_compact_date(c), "valid")
        .otherwise("malformed")
    )


def retention_reject_counts(feed: DataFrame, legacy: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    cutoff = F.lit(retention_cutoff(as_of))
    upd = F.col("UPDATETIME")
    f = quality_gate(feed).select(
        F.lit("feed").alias("SOURCE"),
        F.when(upd.isNull(), "null").when(F.to_date(upd) < cutoff, "old").alias("REASON"),
        F.year(upd).alias("_year"),
    )
    z = F.col("ZUPDTIME")
    day = F.try_to_date(z, "yyyyMMdd")
    cls = legacy_date_class(z)
    reason = (
        F.when(cls == "null", "blank")
        .when(cls == "blank", "blank")
        .when(cls == "malformed", "malformed")
        .when(day < cutoff, "old")
    )
    g = legacy.select(F.lit("legacy").alias("SOURCE"), reason.alias("REASON"), F.year(day).alias("_year"))
    both = f.unionByName(g).where(F.col("REASON").isNotNull())
    year = F.when(F.col("REASON") == "old", F.col("_year")).cast("int").alias("YEAR")
    return both.groupBy("SOURCE", "REASON", year).agg(F.count(F.lit(1)).alias("ROWS"))


def retention_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed and legacy rows the seven-year retention rule drops, by reason and year."""
    i = _inputs(spark, root)
    return retention_reject_counts(i.feed, i.legacy)


def _version_misses(rows: DataFrame, dim: DataFrame, key: str, id_col: str) -> DataFrame:
    d = checked_broadcast(
        dim.select(
            F.col(id_col).alias("_v_id"),
            F.col("RECORD_EFF_START_DTTM").alias("_v_lo"),
            F.col("RECORD_EFF_END_DTTM").alias("_v_hi"),
        )
    )
    cond = (F.col(key) == F.col("_v_id")) & F.col("UPDATETIME").between(F.col("_v_lo"), F.col("_v_hi"))
    return rows.join(d, cond, "left_anti")


def _miss_summary(missed: DataFrame, key: str, out: str) -> DataFrame:
    return missed.groupBy(F.col(key).alias(out)).agg(
        F.count(F.lit(1)).alias("MISSED_ROWS"),
        F.min("UPDATETIME").alias("FIRST_MISS"),
        F.max("UPDATETIME").alias("LAST_MISS"),
    )


def site_misses(feed: DataFrame, site_dim: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    rows = gate_feed(feed, as_of).select(pad_key("DC_IDENTIFIER").alias("_site"), "UPDATETIME")
    return _miss_summary(_version_misses(rows, site_dim, "_site", "SITE_ID"), "_site", "SITE_ID")


def site_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned site ids whose accepted feed rows fall in no site version."""
    i = _inputs(spark, root)
    return site_misses(i.feed, i.site_dim)


def item_misses(feed: DataFrame, item_dim: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    rows = gate_feed(feed, as_of).select(clean_key("SKU").alias("_item"), "UPDATETIME")
    na = rows.where(F.col("_item") == NOT_APPLICABLE)
    other = _version_misses(rows.where(F.col("_item") != NOT_APPLICABLE), item_dim, "_item", "ITEM_ID")
    return _miss_summary(na.unionByName(other), "_item", "ITEM_ID")


def item_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned item codes whose accepted feed rows fall in no item version."""
    i = _inputs(spark, root)
    return item_misses(i.feed, i.item_dim)


def _versions(site_dim: DataFrame, item_dim: DataFrame) -> DataFrame:
    s = site_dim.select(F.lit("site").alias("DIM"), F.col("SITE_ID").alias("ID"), F.col("SITE_SK").alias("SK"),
                        "RECORD_EFF_START_DTTM", "RECORD_EFF_END_DTTM")
    i = item_dim.select(F.lit("item").alias("DIM"), F.col("ITEM_ID").alias("ID"), F.col("ITEM_SK").alias("SK"),
                        "RECORD_EFF_START_DTTM", "RECORD_EFF_END_DTTM")
    return s.unionByName(i)


def version_overlaps(site_dim: DataFrame, item_dim: DataFrame) -> DataFrame:
    v = _versions(site_dim, item_dim).where(
        F.col("RECORD_EFF_START_DTTM").isNotNull() & F.col("RECORD_EFF_END_DTTM").isNotNull()
    )
    a = v.select("DIM", "ID", F.col("SK").alias("SK_A"), F.col("RECORD_EFF_START_DTTM").alias("_a_lo"),
                 F.col("RECORD_EFF_END_DTTM").alias("_a_hi"))
    b = v.select(F.col("DIM").alias("_b_dim"), F.col("ID").alias("_b_id"), F.col("SK").alias("SK_B"),
                 F.col("RECORD_EFF_START_DTTM").alias("_b_lo"), F.col("RECORD_EFF_END_DTTM").alias("_b_hi"))
    cond = (
        (F.col("DIM") == F.col("_b_dim")) & (F.col("ID") == F.col("_b_id")) & (F.col("SK_A") < F.col("SK_B"))
        & (F.col("_a_lo") <= F.col("_b_hi")) & (F.col("_b_lo") <= F.col("_a_hi"))
    )
    return a.join(b, cond, "inner").select(
        "DIM", "ID", "SK_A", "SK_B",
        F.greatest("_a_lo", "_b_lo").alias("OVERLAP_START"),
        F.least("_a_hi", "_b_hi").alias("OVERLAP_END"),
    )


def dimension_version_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Versions of one site or item whose validity intervals intersect."""
    i = _inputs(spark, root)
    return version_overlaps(i.site_dim, i.item_dim)


def version_gaps(site_dim: DataFrame, item_dim: DataFrame) -> DataFrame:
    v = _versions(site_dim, item_dim)
    one = F.expr("INTERVAL 1 MICROSECOND")
    w = Window.partitionBy("DIM", "ID").orderBy("RECORD_EFF_START_DTTM", "SK")
    lagged = v.withColumn("_prev_end", F.lag("RECORD_EFF_END_DTTM").over(w)).withColumn(
        "_has_prev", F.row_number().over(w) > 1
    )
    gaps = lagged.where(
        F.col("_has_prev") & F.col("_prev_end").isNotNull()
        & (F.col("RECORD_EFF_START_DTTM") > F.col("_prev_end") + one)
    ).select(
        "DIM", "ID", F.lit("gap").alias("KIND"), "SK",
        (F.col("_prev_end") + one).alias("GAP_START"),
        (F.col("RECORD_EFF_START_DTTM") - one).alias("GAP_END"),
    )
    nulls = v.where(F.col("RECORD_EFF_START_DTTM").isNull() | F.col("RECORD_EFF_END_DTTM").isNull()).select(
        "DIM", "ID", F.lit("null_bound").alias("KIND"), "SK",
        F.lit(None).cast("timestamp_ntz").alias("GAP_START"),
        F.lit(None).cast("timestamp_ntz").alias("GAP_END"),
    )
    return gaps.unionByName(nulls)


def dimension_version_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes between consecutive versions, and versions with a NULL bound."""
    i = _inputs(spark, root)
    return version_gaps(i.site_dim, i.item_dim)


# ---- legacy -------------------------------------------------------------------------
LEGACY_DATE_COLUMNS = ("ZUPDTIME", "ZLASPITIME", "ZEXPDAT")


def legacy_dates(legacy: DataFrame) -> DataFrame:
    stacked = legacy.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"), legacy_date_class(F.col(c)).alias("CLASS"))
                      for c in LEGACY_DATE_COLUMNS])
        ).alias("_d")
    ).select("_d.*")
    return stacked.groupBy("COLUMN_NAME", "CLASS").agg(F.count(F.lit(1)).alias("ROWS"))


def legacy_date_audit(spark: SparkSession, root: str) -> DataFrame:
    """Legacy text dates classified as valid, blank, null or malformed, per column."""
    return legacy_dates(_inputs(spark, root).legacy)


KEY_NAMES = ["DISTRIBUTION_CENTER_ID", "STOCK_SEQUENCE_NUM", "ITEM_ID", "STOCK_STATUS"]


def _winner_rank(cands: DataFrame) -> DataFrame:
    keys = [f"_K_{n}" for n in KEY_NAMES]
    w = Window.partitionBy(*keys).orderBy(F.col("STATUS_CODE").desc(), F.col("_UPD_DAY").desc())
    return cands.withColumn("_rank", F.rank().over(w))


def strict_parse_risk(inputs, as_of: dt.datetime = AS_OF) -> DataFrame:
    tied = _winner_rank(legacy_candidates(inputs, as_of)).where(F.col("_rank") == 1)
    out = []
    for c in ("ZLASPITIME", "ZEXPDAT"):
        bad = ~(is_blank_date_text(F.col(c)) | is_valid_compact_date(F.col(c)))
        out.append(
            tied.where(bad).select(
                *[F.col(f"_K_{n}").alias(n) for n in KEY_NAMES],
                F.lit(c).alias("COLUMN_NAME"),
                F.col(c).alias("RAW_VALUE"),
            )
        )
    return out[0].unionByName(out[1])


def legacy_strict_parse_risk(spark: SparkSession, root: str) -> DataFrame:
    """Surviving legacy rows whose pick or expiry text would fail the strict parse."""
    return strict_parse_risk(_inputs(spark, root))


def dedup_winners(inputs, as_of: dt.datetime = AS_OF) -> DataFrame:
    cands = legacy_candidates(inputs, as_of)
    keys = [f"_K_{n}" for n in KEY_NAMES]
    per = cands.groupBy(*keys, "STATUS_CODE", "_UPD_DAY").agg(F.count(F.lit(1)).alias("_n"))
    best = per.groupBy(*keys).agg(
        F.max(F.struct("STATUS_CODE", "_UPD_DAY", "_n")).alias("_w"),
        F.sum("_n").alias("CANDIDATES"),
    )
    return best.select(
        *[F.col(f"_K_{n}").alias(n) for n in KEY_NAMES],
        F.col("_w.STATUS_CODE").alias("STATUS_CODE"),
        F.col("_w._UPD_DAY").alias("UPDATED_DAY"),
        F.col("CANDIDATES").cast("long"),
        F.col("_w._n").cast("long").alias("TIED"),
    )


def legacy_dedup_winners(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned legacy key: winning status rank and day, candidates and ties."""
    return dedup_winners(_inputs(spark, root))


def key_mapping(feed: DataFrame, legacy: DataFrame) -> DataFrame:
    def parts(df: DataFrame, source: str, site: str, item: str, status: str) -> DataFrame:
        arr = F.array(
            F.struct(F.lit("site").alias("KEY_PART"), F.col(site).alias("RAW_VALUE"), pad_key(site).alias("CLEANED")),
            F.struct(F.lit("item").alias("KEY_PART"), F.col(item).alias("RAW_VALUE"), clean_key(item).alias("CLEANED")),
            F.struct(F.lit("status").alias("KEY_PART"), F.col(status).alias("RAW_VALUE"),
                     clean_key(status).alias("CLEANED")),
        )
        return df.select(F.lit(source).alias("SOURCE"), F.explode(arr).alias("_p")).select("SOURCE", "_p.*")

    both = parts(feed, "feed", "DC_IDENTIFIER", "SKU", "STATUS").unionByName(
        parts(legacy, "legacy", "ZDC_ID", "ZSKU", "ZSTATUS")
    )
    return both.groupBy("SOURCE", "KEY_PART", "RAW_VALUE", "CLEANED").agg(F.count(F.lit(1)).alias("ROWS"))


def key_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw site, item and status values, their cleaned key values and row counts."""
    i = _inputs(spark, root)
    return key_mapping(i.feed, i.legacy)


def unlogged_rows(feed: DataFrame, log: DataFrame) -> DataFrame:
    per = feed.groupBy("BATCH_ID", "SOURCE_FILEDATE").agg(F.count(F.lit(1)).alias("ROWS"))
    missing = per.join(logged_pairs(log), ["BATCH_ID", "SOURCE_FILEDATE"], "left_anti")
    first = log.where(F.col("PROCESS") == FEED_PROCESS).groupBy("BATCH_ID").agg(
        F.min("DATA_DATETIME").alias("LOGGED_AT_DATETIME")
    )
    return missing.join(first, "BATCH_ID", "left").select("BATCH_ID", "SOURCE_FILEDATE", "ROWS", "LOGGED_AT_DATETIME")


def unlogged_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed batch pairs the upstream log never recorded (never loaded by the catch-up)."""
    i = _inputs(spark, root)
    return unlogged_rows(i.feed, i.process_log)


def feed_latest(feed: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    rows = gate_feed(feed, as_of).select("BATCH_ID", "SOURCE_FILEDATE", "INGEST_DATE", *feed_key_columns())
    return (
        rows.groupBy("BATCH_ID", *KEY_NAMES)
        .agg(
            F.max(F.struct("SOURCE_FILEDATE", "INGEST_DATE")).alias("_latest"),
            F.count(F.lit(1)).alias("ROWS_IN_GROUP"),
        )
        .select("BATCH_ID", F.col("_latest.SOURCE_FILEDATE").alias("SOURCE_FILEDATE"), *KEY_NAMES, "ROWS_IN_GROUP")
    )


def feed_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest accepted feed row per batch and cleaned key, with its group size."""
    return feed_latest(_inputs(spark, root).feed)



# ---- the same results stated in DuckDB SQL, as independent checks ---------------------
_SITE = "coalesce(lpad(DC_IDENTIFIER, 4, '0'), 'Not Applicable')"
_ITEM = "CASE WHEN SKU IS NULL OR ltrim(SKU, '0') = '' THEN 'Not Applicable' ELSE SKU END"
_ACCEPTED = "coalesce(DQ_VALIDATION_FLAG IN ('Yes', 'Warn'), false)"

DUPLICATE_FEED_ROWS_SQL = """
SELECT BATCH_ID, SOURCE_FILEDATE, DC_IDENTIFIER, IDX, SKU, STATUS, count(*) AS COPIES
FROM stock_feed
GROUP BY ALL
HAVING count(*) >= 2
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(
    ["BATCH_ID", "SOURCE_FILEDATE", "DC_IDENTIFIER", "IDX", "SKU", "STATUS", "PARENTNAME", "PARENTTYPE", "QTY",
     "ORIGQTY", "PICKQTY", "ALLOCQTY", "LASTPICKTIME", "FLAGS", "LOCKCODE", "ASN", "PO", "MERCHGROUP", "MERCHTYPE",
     "CASEWEIGHT", "CASEHEIGHT", "CASEWIDTH", "CASELENGTH", "EXPIRATIONDATE", "UPDATETIME", "SOURCE_SYSTEMNAME",
     "DQ_VALIDATION_FLAG", "INGEST_DATE"]))

QUALITY_GATE_REPORT_SQL = f"""
SELECT BATCH_ID, DQ_VALIDATION_FLAG AS FLAG, {_ACCEPTED} AS ACCEPTED, count(*) AS ROWS
FROM stock_feed GROUP BY 1, 2
"""

BATCH_LATENCY_REPORT_SQL = """
WITH per AS (
  SELECT BATCH_ID, SOURCE_FILEDATE, count(*) AS ROWS, min(INGEST_DATE) AS FIRST_INGEST,
         max(INGEST_DATE) AS LAST_INGEST
  FROM stock_feed GROUP BY 1, 2),
logged AS (SELECT DISTINCT BATCH_ID, DATA_DATETIME FROM process_log WHERE PROCESS = 'stock_feed')
SELECT p.BATCH_ID, p.SOURCE_FILEDATE, p.ROWS, p.FIRST_INGEST, p.LAST_INGEST,
       CAST(trunc(epoch_us(p.LAST_INGEST - p.SOURCE_FILEDATE) / 1000000.0) AS BIGINT) AS LAG_SECONDS,
       l.BATCH_ID IS NOT NULL AS LOGGED
FROM per p LEFT JOIN logged l ON p.BATCH_ID = l.BATCH_ID AND p.SOURCE_FILEDATE = l.DATA_DATETIME
"""

DAILY_FEED_VOLUME_BY_SITE_SQL = f"""
SELECT {_SITE} AS DISTRIBUTION_CENTER_ID, CAST(SOURCE_FILEDATE AS DATE) AS DAY, count(*) AS ROWS,
       count(*) FILTER (WHERE {_ACCEPTED}) AS ACCEPTED, count(DISTINCT IDX) AS RECORDS
FROM stock_feed GROUP BY 1, 2
"""

KEY_CLEANING_AUDIT_SQL = """
WITH parts AS (
  SELECT 'feed' AS SOURCE, 'site' AS KEY_PART, DC_IDENTIFIER AS RAW_VALUE FROM stock_feed
  UNION ALL SELECT 'feed', 'item', SKU FROM stock_feed
  UNION ALL SELECT 'feed', 'status', STATUS FROM stock_feed
  UNION ALL SELECT 'legacy', 'site', ZDC_ID FROM stock_legacy
  UNION ALL SELECT 'legacy', 'item', ZSKU FROM stock_legacy
  UNION ALL SELECT 'legacy', 'status', ZSTATUS FROM stock_legacy)
SELECT SOURCE, KEY_PART, RAW_VALUE,
       CASE WHEN KEY_PART = 'site' THEN coalesce(lpad(RAW_VALUE, 4, '0'), 'Not Applicable')
            WHEN RAW_VALUE IS NULL OR ltrim(RAW_VALUE, '0') = '' THEN 'Not Applicable'
            ELSE RAW_VALUE END AS CLEANED,
       count(*) AS ROWS
FROM parts GROUP BY 1, 2, 3, 4
"""

UNLOGGED_FEED_ROWS_SQL = """
WITH per AS (SELECT BATCH_ID, SOURCE_FILEDATE, count(*) AS ROWS FROM stock_feed GROUP BY 1, 2),
log AS (SELECT * FROM process_log WHERE PROCESS = 'stock_feed')
SELECT p.BATCH_ID, p.SOURCE_FILEDATE, p.ROWS,
       (SELECT min(DATA_DATETIME) FROM log WHERE log.BATCH_ID = p.BATCH_ID) AS LOGGED_AT_DATETIME
FROM per p
WHERE NOT EXISTS (SELECT 1 FROM log WHERE log.BATCH_ID = p.BATCH_ID AND log.DATA_DATETIME = p.SOURCE_FILEDATE)
"""

SITE_LOOKUP_MISSES_SQL = f"""
WITH rows AS (
  SELECT {_SITE} AS SITE_ID, UPDATETIME FROM stock_feed
  WHERE DQ_VALIDATION_FLAG IN ('Yes', 'Warn') AND CAST(UPDATETIME AS DATE) >= DATE '2020-01-01')
SELECT SITE_ID, count(*) AS MISSED_ROWS, min(UPDATETIME) AS FIRST_MISS, max(UPDATETIME) AS LAST_MISS
FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM site_dim d WHERE d.SITE_ID = r.SITE_ID
                  AND r.UPDATETIME BETWEEN d.RECORD_EFF_START_DTTM AND d.RECORD_EFF_END_DTTM)
GROUP BY 1
"""

ITEM_LOOKUP_MISSES_SQL = f"""
WITH rows AS (
  SELECT {_ITEM} AS ITEM_ID, UPDATETIME FROM stock_feed
  WHERE DQ_VALIDATION_FLAG IN ('Yes', 'Warn') AND CAST(UPDATETIME AS DATE) >= DATE '2020-01-01')
SELECT ITEM_ID, count(*) AS MISSED_ROWS, min(UPDATETIME) AS FIRST_MISS, max(UPDATETIME) AS LAST_MISS
FROM rows r
WHERE ITEM_ID = 'Not Applicable'
   OR NOT EXISTS (SELECT 1 FROM item_dim d WHERE d.ITEM_ID = r.ITEM_ID
                  AND r.UPDATETIME BETWEEN d.RECORD_EFF_START_DTTM AND d.RECORD_EFF_END_DTTM)
GROUP BY 1
"""

DIMENSION_VERSION_OVERLAPS_SQL = """
WITH v AS (
  SELECT 'site' AS DIM, SITE_ID AS ID, SITE_SK AS SK, RECORD_EFF_START_DTTM AS LO, RECORD_EFF_END_DTTM AS HI FROM site_dim
  UNION ALL
  SELECT 'item', ITEM_ID, ITEM_SK, RECORD_EFF_START_DTTM, RECORD_EFF_END_DTTM FROM item_dim)
SELECT a.DIM, a.ID, a.SK AS SK_A, b.SK AS SK_B, greatest(a.LO, b.LO) AS OVERLAP_START,
       least(a.HI, b.HI) AS OVERLAP_END
FROM v a JOIN v b ON a.DIM = b.DIM AND a.ID = b.ID AND a.SK < b.SK
WHERE a.LO IS NOT NULL AND a.HI IS NOT NULL AND b.LO IS NOT NULL AND b.HI IS NOT NULL
  AND a.LO <= b.HI AND b.LO <= a.HI
"""

_VALID = "(regexp_matches({c}, '^[0-9]{{8}}$') AND try_strptime({c}, '%Y%m%d') IS NOT NULL)"

LEGACY_DATE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS COLUMN_NAME,
       CASE WHEN {c} IS NULL THEN 'null' WHEN ltrim({c}, '0') = '' THEN 'blank'
            WHEN {_VALID.format(c=c)} THEN 'valid' ELSE 'malformed' END AS CLASS, count(*) AS ROWS
FROM stock_legacy GROUP BY 1, 2"""
    for c in LEGACY_DATE_COLUMNS
)

LEGACY_DEDUP_WINNERS_SQL = f"""
WITH c AS (
  SELECT coalesce(lpad(ZDC_ID, 4, '0'), 'Not Applicable') AS DISTRIBUTION_CENTER_ID,
         coalesce(CAST(ZIDX AS BIGINT), -1) AS STOCK_SEQUENCE_NUM,
         CASE WHEN ZSKU IS NULL OR ltrim(ZSKU, '0') = '' THEN 'Not Applicable' ELSE ZSKU END AS ITEM_ID,
         CASE WHEN ZSTATUS IS NULL OR ltrim(ZSTATUS, '0') = '' THEN 'Not Applicable' ELSE ZSTATUS END AS STOCK_STATUS,
         s.STATUS_CODE, CAST(strptime(ZUPDTIME, '%Y%m%d') AS DATE) AS UPDATED_DAY
  FROM stock_legacy l JOIN status_rank s ON l.ZSTATUS = s.STATUS
  WHERE ZUPDTIME IS NOT NULL AND ltrim(ZUPDTIME, '0') <> '' AND {_VALID.format(c='ZUPDTIME')}
    AND CAST(strptime(ZUPDTIME, '%Y%m%d') AS DATE) >= DATE '2020-01-01'),
r AS (SELECT *, count(*) OVER (PARTITION BY DISTRIBUTION_CENTER_ID, STOCK_SEQUENCE_NUM, ITEM_ID, STOCK_STATUS)
                AS CANDIDATES,
             rank() OVER (PARTITION BY DISTRIBUTION_CENTER_ID, STOCK_SEQUENCE_NUM, ITEM_ID, STOCK_STATUS
                          ORDER BY STATUS_CODE DESC, UPDATED_DAY DESC) AS RNK
      FROM c)
SELECT DISTRIBUTION_CENTER_ID, STOCK_SEQUENCE_NUM, ITEM_ID, STOCK_STATUS, STATUS_CODE, UPDATED_DAY,
       CANDIDATES, count(*) AS TIED
FROM r WHERE RNK = 1 GROUP BY ALL
"""

FEED_DEDUP_LATEST_SQL = f"""
WITH g AS (
  SELECT BATCH_ID, SOURCE_FILEDATE, INGEST_DATE, {_SITE} AS DISTRIBUTION_CENTER_ID,
         coalesce(IDX, -1) AS STOCK_SEQUENCE_NUM, {_ITEM} AS ITEM_ID,
         CASE WHEN STATUS IS NULL OR ltrim(STATUS, '0') = '' THEN 'Not Applicable' ELSE STATUS END AS STOCK_STATUS
  FROM stock_feed
  WHERE DQ_VALIDATION_FLAG IN ('Yes', 'Warn') AND CAST(UPDATETIME AS DATE) >= DATE '2020-01-01'),
r AS (SELECT *, row_number() OVER w AS RN, count(*) OVER (PARTITION BY BATCH_ID, DISTRIBUTION_CENTER_ID,
             STOCK_SEQUENCE_NUM, ITEM_ID, STOCK_STATUS) AS ROWS_IN_GROUP
      FROM g WINDOW w AS (PARTITION BY BATCH_ID, DISTRIBUTION_CENTER_ID, STOCK_SEQUENCE_NUM, ITEM_ID, STOCK_STATUS
                          ORDER BY SOURCE_FILEDATE DESC NULLS LAST, INGEST_DATE DESC NULLS LAST))
SELECT BATCH_ID, SOURCE_FILEDATE, DISTRIBUTION_CENTER_ID, STOCK_SEQUENCE_NUM, ITEM_ID, STOCK_STATUS, ROWS_IN_GROUP
FROM r WHERE RN = 1
"""

RETENTION_REJECTS_SQL = f"""
WITH f AS (
  SELECT 'feed' AS SOURCE,
         CASE WHEN UPDATETIME IS NULL THEN 'null' WHEN CAST(UPDATETIME AS DATE) < DATE '2020-01-01' THEN 'old' END
           AS REASON,
         year(UPDATETIME) AS Y
  FROM stock_feed WHERE DQ_VALIDATION_FLAG IN ('Yes', 'Warn')),
l AS (
  SELECT 'legacy' AS SOURCE,
         CASE WHEN ZUPDTIME IS NULL OR ltrim(ZUPDTIME, '0') = '' THEN 'blank'
              WHEN NOT {_VALID.format(c='ZUPDTIME')} THEN 'malformed'
              WHEN CAST(strptime(ZUPDTIME, '%Y%m%d') AS DATE) < DATE '2020-01-01' THEN 'old' END AS REASON,
         CASE WHEN {_VALID.format(c='ZUPDTIME')} THEN year(strptime(ZUPDTIME, '%Y%m%d')) END AS Y
  FROM stock_legacy)
SELECT SOURCE, REASON, CAST(CASE WHEN REASON = 'old' THEN Y END AS INTEGER) AS YEAR, count(*) AS ROWS
FROM (SELECT * FROM f UNION ALL SELECT * FROM l) WHERE REASON IS NOT NULL GROUP BY 1, 2, 3
"""

STATUS_TRANSITION_MATRIX_SQL = f"""
WITH r AS (
  SELECT {_SITE} AS S, IDX, {_ITEM} AS I,
         CASE WHEN STATUS IS NULL OR ltrim(STATUS, '0') = '' THEN 'Not Applicable' ELSE STATUS END AS ST,
         BATCH_ID, SOURCE_FILEDATE, UPDATETIME
  FROM stock_feed WHERE DQ_VALIDATION_FLAG IN ('Yes', 'Warn') AND IDX IS NOT NULL),
l AS (SELECT ST, lag(ST) OVER (PARTITION BY S, IDX, I ORDER BY BATCH_ID, SOURCE_FILEDATE,
                                UPDATETIME NULLS FIRST, ST) AS PREV FROM r)
SELECT PREV AS FROM_STATUS, ST AS TO_STATUS, count(*) AS TRANSITIONS
FROM l WHERE PREV IS NOT NULL AND PREV <> ST GROUP BY 1, 2
"""


def batch_gaps(log: DataFrame) -> DataFrame:
    """Per process, runs of batch ids missing between consecutive logged ids.

    An id watermark never revisits ids below it, so a hole here is a batch the
    next loads skip for good unless it is reloaded by hand. The window runs per
    process over distinct logged ids (one row per batch).
    """
    ids = log.select("PROCESS", "BATCH_ID").distinct()
    w = Window.partitionBy("PROCESS").orderBy("BATCH_ID")
    prev = ids.withColumn("_prev", F.lag("BATCH_ID").over(w))
    return prev.where(F.col("BATCH_ID") - F.col("_prev") > 1).select(
        "PROCESS",
        (F.col("_prev") + 1).alias("FIRST_MISSING"),
        (F.col("BATCH_ID") - 1).alias("LAST_MISSING"),
        (F.col("BATCH_ID") - F.col("_prev") - 1).alias("MISSING_IDS"),
    )


def logged_batch_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each process's logged batch ids."""
    return batch_gaps(_inputs(spark, root).process_log)


LOGGED_BATCH_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT PROCESS, BATCH_ID FROM process_log),
l AS (SELECT PROCESS, BATCH_ID, lag(BATCH_ID) OVER (PARTITION BY PROCESS ORDER BY BATCH_ID) AS PREV FROM ids)
SELECT PROCESS, PREV + 1 AS FIRST_MISSING, BATCH_ID - 1 AS LAST_MISSING, BATCH_ID - PREV - 1 AS MISSING_IDS
FROM l WHERE BATCH_ID - PREV > 1
"""

DIMENSION_VERSION_GAPS_SQL = """
WITH v AS (
  SELECT 'site' AS DIM, SITE_ID AS ID, SITE_SK AS SK, RECORD_EFF_START_DTTM AS LO, RECORD_EFF_END_DTTM AS HI FROM site_dim
  UNION ALL
  SELECT 'item', ITEM_ID, ITEM_SK, RECORD_EFF_START_DTTM, RECORD_EFF_END_DTTM FROM item_dim),
l AS (SELECT *, lag(HI) OVER w AS PREV_HI, row_number() OVER w AS RN
      FROM v WINDOW w AS (PARTITION BY DIM, ID ORDER BY LO, SK))
SELECT DIM, ID, 'gap' AS KIND, SK, PREV_HI + INTERVAL 1 MICROSECOND AS GAP_START,
       LO - INTERVAL 1 MICROSECOND AS GAP_END
FROM l WHERE RN > 1 AND PREV_HI IS NOT NULL AND LO > PREV_HI + INTERVAL 1 MICROSECOND
UNION ALL
SELECT DIM, ID, 'null_bound', SK, NULL, NULL FROM v WHERE LO IS NULL OR HI IS NULL
"""

LEGACY_STRICT_PARSE_RISK_SQL = """
WITH c AS (
  SELECT coalesce(lpad(ZDC_ID, 4, '0'), 'Not Applicable') AS DISTRIBUTION_CENTER_ID,
         coalesce(CAST(ZIDX AS BIGINT), -1) AS STOCK_SEQUENCE_NUM,
         CASE WHEN ZSKU IS NULL OR ltrim(ZSKU, '0') = '' THEN 'Not Applicable' ELSE ZSKU END AS ITEM_ID,
         CASE WHEN ZSTATUS IS NULL OR ltrim(ZSTATUS, '0') = '' THEN 'Not Applicable' ELSE ZSTATUS END AS STOCK_STATUS,
         s.STATUS_CODE, CAST(strptime(ZUPDTIME, '%Y%m%d') AS DATE) AS D, ZLASPITIME, ZEXPDAT
  FROM stock_legacy l JOIN status_rank s ON l.ZSTATUS = s.STATUS
  WHERE regexp_matches(ZUPDTIME, '^[0-9]{8}$') AND try_strptime(ZUPDTIME, '%Y%m%d') IS NOT NULL
    AND ltrim(ZUPDTIME, '0') <> '' AND CAST(strptime(ZUPDTIME, '%Y%m%d') AS DATE) >= DATE '2020-01-01'),
w AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY DISTRIBUTION_CENTER_ID, STOCK_SEQUENCE_NUM, ITEM_ID,
                                            STOCK_STATUS ORDER BY STATUS_CODE DESC, D DESC) AS R FROM c)
      WHERE R = 1),
u AS (SELECT *, 'ZLASPITIME' AS COLUMN_NAME, ZLASPITIME AS RAW_VALUE FROM w
      UNION ALL SELECT *, 'ZEXPDAT', ZEXPDAT FROM w)
SELECT DISTRIBUTION_CENTER_ID, STOCK_SEQUENCE_NUM, ITEM_ID, STOCK_STATUS, COLUMN_NAME, RAW_VALUE FROM u
WHERE NOT (RAW_VALUE IS NULL OR ltrim(RAW_VALUE, '0') = ''
           OR (regexp_matches(RAW_VALUE, '^[0-9]{8}$') AND try_strptime(RAW_VALUE, '%Y%m%d') IS NOT NULL))
"""
