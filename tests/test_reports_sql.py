"""Each ready-made report equals its reference SQL, run by DuckDB over the same tables.

The SQL parses lines with its own RE2 patterns, so a match means two
independent implementations agree on every row of the whole table.
"""

from __future__ import annotations

import threading

import pytest

from hitrank.plans import archive, report_sql, reports
from tests.conftest import assert_same_bag

REPORTS = {
    "parse_log_table": (reports.parse_log_table, report_sql.PARSE_LOG_TABLE_SQL),
    "parse_log_table_capped": (reports.parse_log_table_capped, report_sql.PARSE_LOG_TABLE_CAPPED_SQL),
    "derive_log_day": (reports.derive_log_day, report_sql.DERIVE_LOG_DAY_SQL),
    "valid_requests": (reports.valid_requests, report_sql.VALID_REQUESTS_SQL),
    "malformed_lines": (reports.malformed_lines, report_sql.MALFORMED_LINES_SQL),
    "split_once": (reports.split_once, report_sql.SPLIT_ONCE_SQL),
    "malformed_count": (reports.malformed_count, report_sql.MALFORMED_COUNT_SQL),
    "tolerance_gate": (reports.tolerance_gate, report_sql.TOLERANCE_GATE_SQL),
    "file_parse_summary": (reports.file_parse_summary, report_sql.FILE_PARSE_SUMMARY_SQL),
    "daily_request_totals": (reports.daily_request_totals, report_sql.DAILY_REQUEST_TOTALS_SQL),
    "days_touched_since": (reports.days_touched_since, report_sql.DAYS_TOUCHED_SINCE_SQL),
    "daily_hits": (reports.daily_hits, report_sql.DAILY_HITS_SQL),
    "tag_dimension": (reports.tag_dimension, report_sql.TAG_DIMENSION_SQL),
    "daily_dense_rank": (reports.daily_dense_rank, report_sql.DAILY_DENSE_RANK_SQL),
    "daily_top_n": (reports.daily_top_n, report_sql.DAILY_TOP_N_SQL),
    "top_visitors": (reports.top_visitors, report_sql.TOP_VISITORS_SQL),
    "top_urls": (reports.top_urls, report_sql.TOP_URLS_SQL),
    "union_rankings": (reports.union_rankings, report_sql.UNION_RANKINGS_SQL),
    "daily_top_methods": (reports.daily_top_methods, report_sql.DAILY_TOP_METHODS_SQL),
    "daily_top_all_columns": (reports.daily_top_all_columns, report_sql.DAILY_TOP_ALL_COLUMNS_SQL),
    "approx_daily_heavy_visitors": (reports.approx_daily_heavy_visitors, report_sql.APPROX_DAILY_HEAVY_VISITORS_SQL),
    "approx_daily_heavy_urls": (reports.approx_daily_heavy_urls, report_sql.APPROX_DAILY_HEAVY_URLS_SQL),
    "check_stored_rankings": (reports.check_stored_rankings, report_sql.CHECK_STORED_RANKINGS_SQL),
    "daily_audience_report": (reports.daily_audience_report, report_sql.DAILY_AUDIENCE_REPORT_SQL),
    "ranking_refresh_preview": (reports.ranking_refresh_preview, report_sql.RANKING_REFRESH_PREVIEW_SQL),
    "visitor_sessions": (reports.visitor_sessions, report_sql.VISITOR_SESSIONS_SQL),
    "busy_url_folders": (reports.busy_url_folders, report_sql.BUSY_URL_FOLDERS_SQL),
    "malformed_line_templates": (reports.malformed_line_templates, report_sql.MALFORMED_LINE_TEMPLATES_SQL),
    "unusual_daily_hits": (reports.unusual_daily_hits, report_sql.UNUSUAL_DAILY_HITS_SQL),
    "broken_urls": (reports.broken_urls, report_sql.BROKEN_URLS_SQL),
    "server_traffic_report": (reports.server_traffic_report, report_sql.SERVER_TRAFFIC_REPORT_SQL),
    "ranking_partition_invariance": (reports.ranking_partition_invariance, report_sql.RANKING_PARTITION_INVARIANCE_SQL),
    "request_archive": (archive.request_archive, report_sql.REQUEST_ARCHIVE_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql_on_smallest_scale(spark, small_dir, name):
    run, sql = REPORTS[name]
    assert_same_bag(run(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name):
    run, sql = REPORTS[name]
    assert_same_bag(run(spark, odd_dir), odd_dir, sql)


def test_ranking_runs_go_at_the_same_time(spark, small_dir, monkeypatch):
    """No run waits for another one's single partition: all four must have begun before any may parse."""
    begun, parse = threading.Barrier(4, timeout=60), reports.parsing.parse_log
    monkeypatch.setattr(reports.parsing, "parse_log", lambda lines: begun.wait() >= 0 and parse(lines))
    found = reports.ranking_partition_invariance(spark, small_dir, (1, 3), ("UTC", "Asia/Kolkata"))
    assert {row["runs"] for row in found.collect()} == {4}
