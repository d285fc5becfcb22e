"""Ready-made reports over a folder of log tables.

Each function takes a session and a folder holding the Parquet tables
``log_lines`` (``file_name, line_no, line, received_at``), ``log_files``,
``job_options`` and ``ranking_store``, and returns a lazy DataFrame.  They are
thin compositions of the operators, with the defaults a daily report uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitrank import RANKING_COLUMNS, REQUEST_COLUMNS
from hitrank.operators import folders, heavy, parsing, quality, ranking, site_health, summaries, templates, visits
from hitrank.plans.options import configured_rankings, option_problems
from hitrank.plans.workspace import fresh_path, shared_folder
from hitrank.sources import spread_to_cores


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def parsed_log(spark: SparkSession, tables_dir: str, max_length: int | None = None) -> DataFrame:
    """``log_lines`` with the seven request columns added, parsed on every core."""
    lines = spread_to_cores(table(spark, tables_dir, "log_lines"), by=("file_name", "line_no"))
    return parsing.parse_log(lines, max_length=max_length)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.valid_requests(parsed_log(spark, tables_dir))


def parse_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line with its request fields, null for malformed lines."""
    return parsed_log(spark, tables_dir).select("line", *parsing.REQUEST_SCHEMA_COLUMNS)


def parse_log_table_capped(spark: SparkSession, tables_dir: str, max_length: int = 4096) -> DataFrame:
    """As ``parse_log_table``, with lines longer than ``max_length`` code points malformed."""
    return parsed_log(spark, tables_dir, max_length).select("line", *parsing.REQUEST_SCHEMA_COLUMNS)


def derive_log_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``d_time, dt`` for every line matching the grammar."""
    lines = spread_to_cores(table(spark, tables_dir, "log_lines"), by=("file_name", "line_no"))
    return parsing.time_text_days(lines)


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request rows of all valid lines."""
    return _valid(spark, tables_dir)


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The untouched text of every malformed line."""
    return parsing.malformed_lines(parsed_log(spark, tables_dir))


def split_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and malformed line counts from one read and parse."""
    return parsing.split_counts(parsed_log(spark, tables_dir))


def malformed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of malformed lines."""
    return quality.malformed_count(parsed_log(spark, tables_dir))


def tolerance_gate(spark: SparkSession, tables_dir: str, tolerance: int = 0) -> DataFrame:
    """The gate's verdict on all lines at ``tolerance``."""
    return quality.tolerance_verdict(quality.malformed_count(parsed_log(spark, tables_dir)), tolerance)


def file_parse_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, valid and malformed counts per delivered file."""
    return summaries.file_parse_summary(parsed_log(spark, tables_dir), table(spark, tables_dir, "log_files"))


def daily_request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per day."""
    return summaries.daily_request_totals(parsed_log(spark, tables_dir))


def days_touched_since(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-20 00:00:00") -> DataFrame:
    """Days that deliveries after ``cutoff`` touched, with their number of files."""
    return summaries.days_touched_since(parsed_log(spark, tables_dir), cutoff)


def daily_hits(spark: SparkSession, tables_dir: str, key: str = "url") -> DataFrame:
    """Hits per value of ``key`` per day."""
    return ranking.daily_hits(_valid(spark, tables_dir), key)


def tag_dimension(spark: SparkSession, tables_dir: str, keys=("visitor", "url")) -> DataFrame:
    """Daily hits of several columns in one long table."""
    return ranking.tag_dimension(_valid(spark, tables_dir), keys)


def daily_dense_rank(spark: SparkSession, tables_dir: str, key: str = "visitor") -> DataFrame:
    """Every value of ``key`` densely ranked within its day."""
    return ranking.daily_dense_rank(_valid(spark, tables_dir), key)


def daily_top_n(spark: SparkSession, tables_dir: str, key: str = "http_status", n: int = 2) -> DataFrame:
    """Top ``n`` values of ``key`` per day, ties kept."""
    return ranking.daily_top_n(_valid(spark, tables_dir), key, n)


def top_visitors(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` visitors per day."""
    return ranking.top_visitors(_valid(spark, tables_dir), n)


def top_urls(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` URLs per day."""
    return ranking.top_urls(_valid(spark, tables_dir), n)


def union_rankings(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` visitors and URLs per day in one long result.

    Both rankings come from one unpivoted aggregate, so the lines are read,
    parsed and shuffled once for the two of them.
    """
    return ranking.union_rankings(ranking.daily_top_n(_valid(spark, tables_dir), ["visitor", "url"], n))


def ranking_partition_invariance(
    spark: SparkSession,
    tables_dir: str,
    partition_counts: Sequence[int] = (1, 8),
    time_zones: Sequence[str] = ("America/Los_Angeles", "UTC", "Asia/Kolkata"),
    n: int = 3,
) -> DataFrame:
    """The rows of ``union_rankings`` and in how many runs each came out, one run per partition count and time zone.

    Each run has a session of its own, so the caller's time zone stays as it is.
    All run at once: one over a single partition keeps only one core busy.
    """
    folder = fresh_path(spark, "ranking-runs")
    pairs = [(count, zone) for count in partition_counts for zone in time_zones]

    def run(number: int, count: int, zone: str) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", zone)
        lines = table(session, tables_dir, "log_lines").repartition(count, "file_name", "line_no")
        ranked = ranking.daily_top_n(parsing.valid_requests(parsing.parse_log(lines)), ["visitor", "url"], n)
        ranked.write.parquet(f"{folder}/run={number}")

    with ThreadPoolExecutor(len(pairs)) as pool:
        # The list waits for all runs and raises the first error.
        list(pool.map(run, range(len(pairs)), *zip(*pairs, strict=True)))
    return spark.read.parquet(folder).groupBy(*RANKING_COLUMNS).agg(F.count(F.lit(1)).alias("runs"))


def daily_top_methods(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` HTTP methods per day, as written."""
    return ranking.daily_top_n(_valid(spark, tables_dir), "http_method", n)


def daily_top_all_columns(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` per day for all six request columns, from one aggregate."""
    return ranking.daily_top_n(_valid(spark, tables_dir), list(REQUEST_COLUMNS), n)


def approx_daily_heavy_visitors(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Visitors with at least ``share`` of a day's hits."""
    return heavy.daily_heavy_hitters(_valid(spark, tables_dir), "visitor", share)


def approx_daily_heavy_urls(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """URLs with at least ``share`` of a day's hits."""
    return heavy.daily_heavy_hitters(_valid(spark, tables_dir), "url", share)


def daily_audience_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different visitors per day, and how many of them are new."""
    return visits.daily_audience(_valid(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits of every visitor, separated by more than ``gap_seconds`` without a request."""
    return visits.visitor_sessions(_valid(spark, tables_dir), gap_seconds)


def busy_url_folders(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Folders with at least ``share`` of a day's requests."""
    return folders.busy_url_folders(_valid(spark, tables_dir), share)


def malformed_line_templates(spark: SparkSession, tables_dir: str, share: float = 0.2) -> DataFrame:
    """Malformed lines grouped by their common wording."""
    return templates.malformed_line_templates(malformed_lines(spark, tables_dir), share)


def unusual_daily_hits(spark: SparkSession, tables_dir: str, factor: float = 3, least: int = 10) -> DataFrame:
    """Visitors and URLs with at least ``factor`` times the daily hits of the week before."""
    return site_health.unusual_daily_hits(_valid(spark, tables_dir), factor=factor, least=least)


def broken_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs that worked once and are now only reported missing."""
    shared_folder(spark)
    return site_health.broken_urls(_valid(spark, tables_dir))


def server_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures and bytes per day and edge server."""
    return site_health.server_traffic(parsed_log(spark, tables_dir), table(spark, tables_dir, "log_files"))


def ranking_refresh_preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """What storing the top ``n`` of ``log_lines`` would change in ``ranking_store``."""
    return summaries.ranking_changes(table(spark, tables_dir, "ranking_store"), union_rankings(spark, tables_dir, n))


def check_stored_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense-rank consistency of each stored day and dimension of ``ranking_store``."""
    return summaries.check_stored_rankings(table(spark, tables_dir, "ranking_store"))


def validate_job_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored option sets can run, and why not."""
    return option_problems(table(spark, tables_dir, "job_options"))


def run_configured_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rankings of every valid stored option set over the lines its input path names."""
    options = table(spark, tables_dir, "job_options")
    checked = options.join(option_problems(options).where("ok"), "run_name", "left_semi")
    runs = [r.asDict() for r in checked.select("run_name", "input_path", "top_n", "dimensions").collect()]
    return configured_rankings(runs, parsed_log(spark, tables_dir))
