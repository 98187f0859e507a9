"""Map source rows onto the fact layout, enrich them and hash them.

Conforming is split in three steps shared by both sources:

1. ``conform_feed`` / ``conform_legacy`` rename, clean, cast and default the
   source columns, and add the lookup inputs (``_LOOKUP_TS`` and a calendar
   date per date role);
2. :func:`enrich` runs the eight lookups (site and item versions, three
   calendar and three time-of-day roles);
3. :func:`stamp_audit` and :func:`finalize` add the audit columns and the row
   hash and select the fact columns in table order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.casts import cast_fraction_to_long
from tidemark.functions.dates import load_clock, missing_datetime, safe_compact_date, strict_compact_datetime
from tidemark.functions.hashing import row_hash
from tidemark.functions.keys import clean_key, pad_key, sequence_key
from tidemark.operators.lookups import (
    lookup_date_keys,
    lookup_item_version,
    lookup_site_version,
    lookup_time_keys,
)
from tidemark.schema import STOCK_FACT, TableSpec

# Date roles: (datetime column, calendar key column, time key column).
DATE_ROLES = (
    ("LAST_PICK", "LAST_PICK_DATE_SK", "LAST_PICK_TIME_SK"),
    ("EXPIRATION", "EXPIRATION_DATE_SK", "EXPIRATION_TIME_SK"),
    ("UPDATED", "UPDATED_DATE_SK", "UPDATED_TIME_SK"),
)

# Business-key expressions shared by every feed report.
FEED_KEY = {
    "DISTRIBUTION_CENTER_ID": lambda: pad_key("DC_IDENTIFIER"),
    "STOCK_SEQUENCE_NUM": lambda: sequence_key("IDX"),
    "ITEM_ID": lambda: clean_key("SKU"),
    "STOCK_STATUS": lambda: clean_key("STATUS"),
}


def feed_key_columns() -> list[Column]:
    return [expr().alias(name) for name, expr in FEED_KEY.items()]


def legacy_key_columns() -> list[Column]:
    return [
        pad_key("ZDC_ID").alias("DISTRIBUTION_CENTER_ID"),
        sequence_key("ZIDX").alias("STOCK_SEQUENCE_NUM"),
        clean_key("ZSKU").alias("ITEM_ID"),
        clean_key("ZSTATUS").alias("STOCK_STATUS"),
    ]


def conform_feed(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed columns renamed and defaulted into the fact layout.

    Missing case measurements become 0.0; quantities stay NULL. The raw batch
    id and file datetime are kept as ``_FEED_BATCH_ID`` / ``_FEED_FILEDATE``.
    """
    cols = [
        *feed_key_columns(),
        F.col("PARENTNAME").alias("PARENT_NAME"),
        F.col("PARENTTYPE").alias("PARENT_TYPE"),
        F.col("QTY").alias("STOCK_QTY"),
        F.col("ORIGQTY").alias("ORIGINAL_QTY"),
        F.col("PICKQTY").alias("PICK_QTY"),
        F.col("ALLOCQTY").alias("ALLOCATION_QTY"),
        F.col("LASTPICKTIME").alias("LAST_PICK_DATETIME"),
        F.col("FLAGS").alias("FLAGS"),
        F.col("LOCKCODE").alias("LOCK_CODE"),
        F.col("ASN").alias("ADVANCED_SHIPPING_NOTICE"),
        F.col("PO").alias("PURCHASE_ORDER"),
        F.col("MERCHGROUP").alias("MERCHANDISE_GROUP"),
        F.col("MERCHTYPE").alias("MERCHANDISE_TYPE"),
        F.coalesce(F.col("CASEWEIGHT"), F.lit(0.0)).alias("CASE_WEIGHT"),
        F.coalesce(F.col("CASEHEIGHT"), F.lit(0.0)).alias("CASE_HEIGHT"),
        F.coalesce(F.col("CASEWIDTH"), F.lit(0.0)).alias("CASE_WIDTH"),
        F.coalesce(F.col("CASELENGTH"), F.lit(0.0)).alias("CASE_LENGTH"),
        F.col("EXPIRATIONDATE").alias("EXPIRATION_DATETIME"),
        F.col("UPDATETIME").alias("UPDATED_DATETIME"),
        F.col("SOURCE_SYSTEMNAME").alias("SOURCE_SYSTEM_NAME"),
        F.col("UPDATETIME").alias("_LOOKUP_TS"),
        F.coalesce(F.col("UPDATETIME"), missing_datetime()).alias("_SOURCE_TS"),
        F.col("BATCH_ID").alias("_FEED_BATCH_ID"),
        F.col("SOURCE_FILEDATE").alias("_FEED_FILEDATE"),
    ]
    for role, src in (("LAST_PICK", "LASTPICKTIME"), ("EXPIRATION", "EXPIRATIONDATE"), ("UPDATED", "UPDATETIME")):
        cols.append(F.to_date(F.col(src)).alias(f"_{role}_DAY"))
    return raw.select(*cols, *keep)


def conform_legacy(hist: DataFrame, source_system: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Legacy columns renamed, cast and parsed into the fact layout.

    Quantities round half away from zero. Stored dates use the strict parse
    (malformed text fails the load); calendar lookups use the safe parse, and
    time keys are always midnight since the extract has no times.
    """
    pick = strict_compact_datetime("ZLASPITIME", "ZLASPITIME")
    exp = strict_compact_datetime("ZEXPDAT", "ZEXPDAT")
    upd = strict_compact_datetime("ZUPDTIME", "ZUPDTIME")
    cols = [
        *legacy_key_columns(),
        F.col("ZPARNA").alias("PARENT_NAME"),
        F.col("ZPARTYP").alias("PARENT_TYPE"),
        cast_fraction_to_long("ZQTY").alias("STOCK_QTY"),
        cast_fraction_to_long("ZORGQTY").alias("ORIGINAL_QTY"),
        cast_fraction_to_long("ZPICKQTY").alias("PICK_QTY"),
        cast_fraction_to_long("ZALLOCQTY").alias("ALLOCATION_QTY"),
        pick.alias("LAST_PICK_DATETIME"),
        F.col("ZFLAGS").cast("long").alias("FLAGS"),
        F.col("ZLOCKCODE").alias("LOCK_CODE"),
        F.col("ZASN").alias("ADVANCED_SHIPPING_NOTICE"),
        F.col("ZPO").alias("PURCHASE_ORDER"),
        F.col("ZMERGRP").alias("MERCHANDISE_GROUP"),
        F.col("ZMERTYP").alias("MERCHANDISE_TYPE"),
        F.coalesce(F.col("ZCASEWEIG"), F.lit(0.0)).cast("double").alias("CASE_WEIGHT"),
        F.coalesce(F.col("ZCASEHEIG"), F.lit(0.0)).cast("double").alias("CASE_HEIGHT"),
        F.coalesce(F.col("ZCASEWID"), F.lit(0.0)).cast("double").alias("CASE_WIDTH"),
        F.coalesce(F.col("ZCASELEN"), F.lit(0.0)).cast("double").alias("CASE_LENGTH"),
        exp.alias("EXPIRATION_DATETIME"),
        upd.alias("UPDATED_DATETIME"),
        F.lit(source_system).alias("SOURCE_SYSTEM_NAME"),
        upd.alias("_LOOKUP_TS"),
        upd.alias("_SOURCE_TS"),
    ]
    for role, src in (("LAST_PICK", "ZLASPITIME"), ("EXPIRATION", "ZEXPDAT"), ("UPDATED", "ZUPDTIME")):
        cols.append(safe_compact_date(src).alias(f"_{role}_DAY"))
    return hist.select(*cols, *keep)


def enrich(df: DataFrame, site_dim: DataFrame, item_dim: DataFrame, calendar: DataFrame,
           clock: DataFrame) -> DataFrame:
    """The eight lookups: site (-1 on a miss), item, three calendar and three
    time-of-day roles (NULL on a miss)."""
    df = lookup_site_version(df, site_dim, "DISTRIBUTION_CENTER_ID", "_LOOKUP_TS")
    df = lookup_item_version(df, item_dim, "ITEM_ID", "_LOOKUP_TS")
    df = lookup_date_keys(df, calendar, {f"_{r}_DAY": d for r, d, _ in DATE_ROLES})
    df = lookup_time_keys(df, clock, {f"{r}_DATETIME": t for r, _, t in DATE_ROLES})
    return df


def stamp_audit(df: DataFrame, batch_id: int | Column, principal: str | Column | None,
                as_of: dt.datetime, source_system: str | None = None) -> DataFrame:
    """The ten audit columns. Both source dates are the update time (year 0001
    when missing), both source users NULL, both load dates ``as_of``."""
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    who = principal if isinstance(principal, Column) else F.lit(principal)
    clock = load_clock(as_of)
    out = df.withColumns(
        {
            "BATCH_ID": bid.cast("long"),
            "SOURCE_CREATED_DATE": F.col("_SOURCE_TS"),
            "SOURCE_UPDATED_DATE": F.col("_SOURCE_TS"),
            "SOURCE_CREATED_BY": F.lit(None).cast("string"),
            "SOURCE_UPDATED_BY": F.lit(None).cast("string"),
            "PZ_CREATED_DATE": clock,
            "PZ_UPDATED_DATE": clock,
            "PZ_CREATED_BY": who.cast("string"),
            "PZ_UPDATED_BY": who.cast("string"),
        }
    )
    if source_system is not None:
        out = out.withColumn("SOURCE_SYSTEM_NAME", F.lit(source_system))
    return out


def finalize(df: DataFrame, spec: TableSpec = STOCK_FACT, keep: tuple[str, ...] = (),
             framed: bool = False) -> DataFrame:
    """Add the row hash and select the fact columns in table order."""
    h = row_hash([(c, spec.dtype(c)) for c in spec.tracked], framed=framed)
    return df.withColumn(spec.hash_col, h).select(*spec.names, *keep)
