"""Reports that grow load by load: merged pieces, quarantine tables, recovery and visitor summaries.

Host names, requests and stops are made up for the test.
"""

from __future__ import annotations

import datetime as _dt
import random
import uuid

import pytest

from hitrank.operators.parsing import parse_log, valid_requests
from hitrank.operators.summaries import partition_balance
from hitrank.operators.visits import visitor_sessions
from hitrank.plans import audience, report_sql, tables
from hitrank.plans.reports import union_rankings
from hitrank.sources import spread_lines
from tests.conftest import duck_rows, spark_rows

SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp_ntz"
D1, D2 = _dt.date(2024, 7, 1), _dt.date(2024, 7, 2)


def _line(host: str, day: int, url: str = "/", clock: str = "10:00:00 +0000") -> str:
    return f'{host} - - [{day:02d}/Jul/2024:{clock}] "GET {url} HTTP/1.0" 200 10'


def _delivery(spark, deliveries: dict[str, tuple[str, list[str]]]):
    """``lines`` and ``files`` of the files in ``deliveries``: name to delivery time and lines."""
    rows, files = [], []
    for name, (at, texts) in deliveries.items():
        time = _dt.datetime.fromisoformat(at)
        files.append((name, time))
        rows += [(name, i, text, time) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(files, "file_name string, delivered_at timestamp_ntz")


def _names(scratch):
    tag = uuid.uuid4().hex[:8]
    return f"loads_{tag}.daily_top", f"{scratch}/loads-rankings-{tag}", f"loads_{tag}.bad_lines", f"{scratch}/loads-state-{tag}"


def _stored_report(spark, scratch, folder):
    """Rankings and quarantine as a whole run over ``log_lines`` of ``folder`` leaves them."""
    result, location, quarantine, _ = _names(scratch)
    tables.ensure_result_table(spark, result, location)
    tables.ensure_quarantine_table(spark, quarantine)
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    parsed = parse_log(lines)
    tables.write_rankings(union_rankings(spark, folder), result)
    tables.write_quarantine(parsed.where("dt IS NULL").selectExpr("line AS str"), quarantine)
    return lines, result, quarantine


def test_visitor_summaries_stay_close_and_grow_by_late_lines(spark, small_dir):
    want = {(row[0], row[1]): row[2] for row in duck_rows(small_dir, report_sql.ACTIVE_VISITORS_SQL, ["dt", "days", "visitors"])}
    got = {(row["dt"].isoformat(), row["days"]): row["visitors"] for row in audience.active_visitors_report(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[key] - want[key]) <= max(1, 0.05 * want[key]) for key in want)


def test_visitor_summaries_ignore_repeats_and_count_the_empty_visitor(spark):
    name = f"audience_{uuid.uuid4().hex[:8]}.daily"
    audience.ensure_audience_table(spark, name)
    texts = [_line("", 1), _line("a.example.com", 1), _line("a.example.com", 2), _line("b.example.com", 2)]
    valid = valid_requests(parse_log(spark.createDataFrame([(text,) for text in texts], "line string")))
    for _ in range(2):
        audience.add_visitors(valid, name)
    assert spark.table(name).count() == 2
    got = {tuple(row) for row in audience.active_visitors(spark, name, (1, 2)).collect()}
    assert got == {(D1, 1, 2), (D1, 2, 2), (D2, 1, 2), (D2, 2, 3)}


def test_visits_end_after_the_gap_and_cross_midnight_and_zones(spark):
    texts = [
        _line("a", 1, clock="23:30:00 -0400"),  # 03:30 on 2 July in UTC
        _line("a", 2, clock="04:00:00 +0000"),  # exactly 30 minutes later: the same visit
        _line("a", 2, clock="10:00:01 +0530"),  # 04:30:01, a second too late
        _line("b", 2, clock="00:10:00 +0000"), _line("b", 1, clock="23:50:00 +0000"), _line("b", 2, clock="00:10:00 +0000"),
        _line("c", 1, clock="24:00:00 +0000"), _line("c", 1, clock="10:00 +0000"),  # no readable clock
    ]
    valid = valid_requests(parse_log(spark.createDataFrame([(text,) for text in texts], "line string")))
    got = sorted((row["visitor"], row["started_at"], row["ended_at"], row["hits"]) for row in visitor_sessions(valid).collect())
    at = _dt.datetime
    assert got == [
        ("a", at(2024, 7, 2, 3, 30), at(2024, 7, 2, 4, 0), 2),
        ("a", at(2024, 7, 2, 4, 30, 1), at(2024, 7, 2, 4, 30, 1), 1),
        ("b", at(2024, 7, 1, 23, 50), at(2024, 7, 2, 0, 10), 3),
    ]
    assert visitor_sessions(valid, 0).count() == 5


def test_balance_names_every_partition(spark):
    lines = spark.createDataFrame([(_line("a", 1),)] * 3 + [("junk",)], "line string")
    got = {row["partition"]: row["lines"] for row in partition_balance(parse_log(spread_lines(lines, 9)), 9).collect()}
    assert sorted(got) == list(range(9)) and sum(got.values()) == 4


def _narrow_table(spark, name, location, count="INT"):
    tables.ensure_database(spark, name.split(".")[0])
    spark.sql(
        f"CREATE TABLE {name} (count {count}, value STRING, rnk INT, dt DATE, sort_col STRING) "
        f"USING parquet PARTITIONED BY (dt, sort_col) LOCATION '{location}'"
    )
    spark.sql(f"INSERT INTO {name} VALUES (7, 'a', 1, DATE '2024-07-01', 'url'), (6, NULL, 2, DATE '2024-07-01', 'url'), (1, 'b', 1, DATE '2024-07-02', 'a b/c')")


def test_table_with_narrow_counts_is_upgraded_in_place(spark, scratch, monkeypatch):
    name, location, _, _ = _names(scratch)
    _narrow_table(spark, name, location)
    rows = spark_rows(spark.table(name))
    # A made-up failure stops the first upgrade between its two steps.
    with monkeypatch.context() as broken:
        broken.setattr(tables, "ensure_result_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.upgrade_result_table(spark, name, location)
    for _ in range(2):
        tables.upgrade_result_table(spark, name, location)
        assert spark_rows(spark.table(name)) == rows
    large = spark.createDataFrame([(2**40, "c", 1, D2, "a b/c")], "count bigint, value string, rnk int, dt date, sort_col string")
    tables.write_rankings(large, name)
    assert {row["count"] for row in spark.table(name).collect()} == {7, 6, 2**40}


def test_upgrade_refuses_other_tables(spark, scratch):
    name, location, _, _ = _names(scratch)
    _narrow_table(spark, name, location, "STRING")
    with pytest.raises(ValueError, match="has columns"):
        tables.upgrade_result_table(spark, name, location)
    assert spark.table(name).count() == 3
