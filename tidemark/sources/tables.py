"""Typed scans of the stock inputs.

Every input is read with an explicit schema so a changed upstream type fails
at the scan instead of silently changing a hash. Scans stay lazy: filters and
projections applied later are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import datetime_literal
from tidemark.schema import PROCESS_DEPS, PROCESS_LOG

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType()
_DEC = T.DecimalType(17, 3)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


STOCK_FEED = _struct(
    ("BATCH_ID", _L), ("SOURCE_FILEDATE", _TS), ("DC_IDENTIFIER", _S), ("IDX", _L), ("SKU", _S),
    ("STATUS", _S), ("PARENTNAME", _S), ("PARENTTYPE", _S), ("QTY", _L), ("ORIGQTY", _L),
    ("PICKQTY", _L), ("ALLOCQTY", _L), ("LASTPICKTIME", _TS), ("FLAGS", _L), ("LOCKCODE", _S),
    ("ASN", _S), ("PO", _S), ("MERCHGROUP", _S), ("MERCHTYPE", _S), ("CASEWEIGHT", _D),
    ("CASEHEIGHT", _D), ("CASEWIDTH", _D), ("CASELENGTH", _D), ("EXPIRATIONDATE", _TS),
    ("UPDATETIME", _TS), ("SOURCE_SYSTEMNAME", _S), ("DQ_VALIDATION_FLAG", _S), ("INGEST_DATE", _TS),
)

STOCK_LEGACY = _struct(
    ("ZDC_ID", _S), ("ZIDX", _S), ("ZSKU", _S), ("ZSTATUS", _S), ("ZPARNA", _S), ("ZPARTYP", _S),
    ("ZQTY", _DEC), ("ZORGQTY", _DEC), ("ZPICKQTY", _DEC), ("ZALLOCQTY", _DEC), ("ZLASPITIME", _S),
    ("ZFLAGS", _S), ("ZLOCKCODE", _S), ("ZASN", _S), ("ZPO", _S), ("ZMERGRP", _S), ("ZMERTYP", _S),
    ("ZCASEWEIG", _DEC), ("ZCASEHEIG", _DEC), ("ZCASEWID", _DEC), ("ZCASELEN", _DEC),
    ("ZEXPDAT", _S), ("ZUPDTIME", _S), ("INGEST_DATE", _TS),
)

ITEM_DIM = _struct(
    ("ITEM_SK", _L), ("ITEM_ID", _S), ("RECORD_EFF_START_DTTM", _TS), ("RECORD_EFF_END_DTTM", _TS),
    ("ITEM_DESC", _S),
)
SITE_DIM = _struct(
    ("SITE_SK", _L), ("SITE_ID", _S), ("RECORD_EFF_START_DTTM", _TS), ("RECORD_EFF_END_DTTM", _TS),
    ("SITE_NAME", _S),
)
CALENDAR_DIM = _struct(("CALENDAR_SK", _L), ("DAY_DATE", T.DateType()), ("DAY_OF_WEEK", _L))
CLOCK_DIM = _struct(("TIME_SK", _L), ("TIME_12", _S), ("HOUR_24", _L))
STATUS_RANK = _struct(("STATUS", _S), ("STATUS_CODE", _L))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "stock_feed": STOCK_FEED,
    "stock_legacy": STOCK_LEGACY,
    "item_dim": ITEM_DIM,
    "site_dim": SITE_DIM,
    "calendar_dim": CALENDAR_DIM,
    "clock_dim": CLOCK_DIM,
    "status_rank": STATUS_RANK,
    "process_deps": PROCESS_DEPS,
    "process_log": PROCESS_LOG,
}


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with an explicit schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_batch(raw: DataFrame, batch_id: int | Column, file_date: dt.datetime | Column) -> DataFrame:
    """Rows of one landed batch: both the batch id and the file datetime must match."""
    bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id).cast("long")
    fdt = file_date if isinstance(file_date, Column) else datetime_literal(file_date)
    return raw.where((F.col("BATCH_ID") == bid) & (F.col("SOURCE_FILEDATE") == fdt))


@dataclass
class StockInputs:
    """The stock pipeline's source, dimension and control tables."""

    feed: DataFrame
    legacy: DataFrame
    item_dim: DataFrame
    site_dim: DataFrame
    calendar: DataFrame
    clock: DataFrame
    status_rank: DataFrame
    process_deps: DataFrame
    process_log: DataFrame


def read_stock_inputs(spark: SparkSession, root: str) -> StockInputs:
    """Scan every stock input under ``root`` (one ``<name>.parquet`` each)."""
    root = root.rstrip("/")

    def scan(name: str) -> DataFrame:
        return scan_table(spark, f"{root}/{name}.parquet", INPUT_SCHEMAS[name])

    return StockInputs(
        feed=scan("stock_feed"),
        legacy=scan("stock_legacy"),
        item_dim=scan("item_dim"),
        site_dim=scan("site_dim"),
        calendar=scan("calendar_dim"),
        clock=scan("clock_dim"),
        status_rank=scan("status_rank"),
        process_deps=scan("process_deps"),
        process_log=scan("process_log"),
    )
