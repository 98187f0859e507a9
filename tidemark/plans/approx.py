"""Sketch-based estimates over the feed, computed with Spark's built-in
aggregates (HyperLogLog++ for distinct counts) and exact partial counts where
those are as cheap as a sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import clean_key, pad_key
from tidemark.operators.filters import quality_gate
from tidemark.sources.tables import read_stock_inputs


def distinct_items_per_site(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct cleaned items per cleaned site."""
    rows = quality_gate(feed).select(pad_key("DC_IDENTIFIER").alias("DISTRIBUTION_CENTER_ID"),
                                     clean_key("SKU").alias("_item"))
    return rows.groupBy("DISTRIBUTION_CENTER_ID").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.approx_count_distinct("_item", rsd).cast("double").alias("ITEMS_ESTIMATE"),
    )


def approx_distinct_items_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct items each site's accepted feed touches (about 1% error)."""
    return distinct_items_per_site(read_stock_inputs(spark, root).feed)


def heavy_items(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of accepted feed rows, with their share.

    Counts are exact map-side partial counts per item (one row per item leaves
    each task), so the shares carry no sketch error; the total is a scalar.
    """
    rows = quality_gate(feed).select(clean_key("SKU").alias("ITEM_ID"))
    total = rows.count()
    if total == 0:
        return rows.select("ITEM_ID", F.lit(0.0).alias("SHARE")).limit(0)
    counts = rows.groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("ITEM_ID", (F.col("_n") / F.lit(float(total))).alias("SHARE")).where(
        F.col("SHARE") >= F.lit(min_share)
    )


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    """Items that account for at least one percent of accepted feed rows."""
    return heavy_items(read_stock_inputs(spark, root).feed)
