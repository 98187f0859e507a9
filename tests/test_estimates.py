"""Feed estimates against exact counts."""

from pyspark.sql import functions as F

from tidemark.functions.keys import clean_key, pad_key
from tidemark.plans import approx
from tidemark.sources.tables import read_stock_inputs


def gated(spark, root):
    feed = read_stock_inputs(spark, root).feed
    return feed.where(F.col("DQ_VALIDATION_FLAG").isin("Yes", "Warn")).select(
        pad_key("DC_IDENTIFIER").alias("site"), clean_key("SKU").alias("item")
    )


def test_distinct_items_within_five_percent(spark, small_dir):
    rows = gated(spark, small_dir).collect()
    exact = {}
    for r in rows:
        exact.setdefault(r.site, set()).add(r.item)
    got = {r.DISTRIBUTION_CENTER_ID: r for r in approx.approx_distinct_items_per_site(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for site, items in exact.items():
        assert abs(got[site].ITEMS_ESTIMATE - len(items)) <= 0.05 * len(items)
        assert got[site].ROWS == sum(1 for r in rows if r.site == site)


def test_heavy_items(spark, small_dir):
    rows = gated(spark, small_dir).collect()
    counts = {}
    for r in rows:
        counts[r.item] = counts.get(r.item, 0) + 1
    got = {r.ITEM_ID: r.SHARE for r in approx.approx_top_items(spark, small_dir).collect()}
    for item, n in counts.items():
        share = n / len(rows)
        if share >= 0.01:
            assert abs(got[item] - share) <= 0.05 * share
        if share < 0.009:
            assert item not in got
