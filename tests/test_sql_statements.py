"""Queries with a DuckDB statement of their result, compared at sf0.001 and on
the odd tables (nulls, repeated rows and repeated keys)."""

import pytest

from tests.compare import duckdb_rows, rows_of
from tidemark.plans import audits, jobs

CASES = {
    "history_load": (jobs.history_load, jobs.HISTORY_LOAD_SQL),
    "stage_feed_batches": (jobs.stage_feed_batches, jobs.STAGE_FEED_BATCHES_SQL),
    "pending_batches": (jobs.list_pending_batches, jobs.PENDING_BATCHES_SQL),
    "dependency_list": (jobs.expand_dependencies, jobs.DEPENDENCY_LIST_SQL),
    "watermark_status": (jobs.watermark_status, jobs.WATERMARK_STATUS_SQL),
    "duplicate_feed_rows": (audits.duplicate_feed_rows, audits.DUPLICATE_FEED_ROWS_SQL),
    "quality_gate_report": (audits.quality_gate_report, audits.QUALITY_GATE_REPORT_SQL),
    "batch_latency_report": (audits.batch_latency_report, audits.BATCH_LATENCY_REPORT_SQL),
    "daily_feed_volume_by_site": (audits.daily_feed_volume_by_site, audits.DAILY_FEED_VOLUME_BY_SITE_SQL),
    "key_cleaning_audit": (audits.key_cleaning_audit, audits.KEY_CLEANING_AUDIT_SQL),
    "unlogged_feed_rows": (audits.unlogged_feed_rows, audits.UNLOGGED_FEED_ROWS_SQL),
    "site_lookup_misses": (audits.site_lookup_misses, audits.SITE_LOOKUP_MISSES_SQL),
    "item_lookup_misses": (audits.item_lookup_misses, audits.ITEM_LOOKUP_MISSES_SQL),
    "dimension_version_overlaps": (audits.dimension_version_overlaps, audits.DIMENSION_VERSION_OVERLAPS_SQL),
    "legacy_date_audit": (audits.legacy_date_audit, audits.LEGACY_DATE_AUDIT_SQL),
    "legacy_dedup_winners": (audits.legacy_dedup_winners, audits.LEGACY_DEDUP_WINNERS_SQL),
    "feed_dedup_latest": (audits.feed_dedup_latest, audits.FEED_DEDUP_LATEST_SQL),
    "retention_rejects": (audits.retention_rejects, audits.RETENTION_REJECTS_SQL),
    "status_transition_matrix": (audits.status_transition_matrix, audits.STATUS_TRANSITION_MATRIX_SQL),
    "logged_batch_gaps": (audits.logged_batch_gaps, audits.LOGGED_BATCH_GAPS_SQL),
    "dimension_version_gaps": (audits.dimension_version_gaps, audits.DIMENSION_VERSION_GAPS_SQL),
    "legacy_strict_parse_risk": (audits.legacy_strict_parse_risk, audits.LEGACY_STRICT_PARSE_RISK_SQL),
}


# The odd legacy extract has winning rows with malformed dates, which the
# history load must refuse, so it is compared on the regular tables only.
FACT_BUILDING = {"history_load"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, folder, name):
    if folder == "odd" and name in FACT_BUILDING:
        pytest.skip("the history load refuses this extract")
    fn, sql = CASES[name]
    root = f"{data_root}/{folder}"
    got = rows_of(fn(spark, root))
    want = duckdb_rows(root, sql)
    assert got == want, (name, folder, list((got - want).items())[:3], list((want - got).items())[:3])


def test_history_load_refuses_malformed_winning_dates(spark, data_root):
    from pyspark.errors import PySparkException

    with pytest.raises(PySparkException):
        jobs.history_load(spark, f"{data_root}/odd").collect()
