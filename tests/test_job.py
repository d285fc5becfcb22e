"""Sources, tables and the whole daily report job on small log files built by the test.

Host names and requests are made up for the test.
"""

from __future__ import annotations

import datetime as _dt
import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F
from hitrank.plans import tables
from hitrank.sources import read_lines, redact, spread_lines, split_paths

D1, D2 = _dt.date(2024, 7, 1), _dt.date(2024, 7, 2)


def _line(host: str, day: int, url: str, status: int = 200) -> str:
    return f'{host} - - [{day:02d}/Jul/2024:10:00:00 -0400] "GET {url} HTTP/1.0" {status} 100'


DAY1 = [_line("a.example.com", 1, "/")] * 3 + [_line("b.example.com", 1, "/x")] * 2 + [_line("c.example.com", 1, "/x")]
DAY2 = [_line("a.example.com", 2, "/")] + [_line("b.example.com", 2, "/")]
BAD = ["", "garbage", _line("d.example.com", 1, "/") + " "]


@pytest.fixture()
def logs(scratch):
    root = os.path.join(scratch, f"logs-{uuid.uuid4().hex[:8]}")
    os.makedirs(os.path.join(root, "day1"))
    os.makedirs(os.path.join(root, "day2"))
    with open(os.path.join(root, "day1", "access-1.log"), "w") as f:
        f.write("\n".join(DAY1[:3] + BAD) + "\n")
    with gzip.open(os.path.join(root, "day1", "access-2.log.gz"), "wt") as f:
        f.write("\n".join(DAY1[3:]) + "\n")
    with gzip.open(os.path.join(root, "day2", "access-1.log.gz"), "wt") as f:
        f.write("\n".join(DAY2) + "\n")
    return root


def _tables(scratch):
    tag = uuid.uuid4().hex[:8]
    return f"db_{tag}.daily_top", os.path.join(scratch, f"rankings-{tag}"), f"db_{tag}.bad_lines"


def test_split_paths_keeps_braces_together():
    assert split_paths("a/*,b/{c,d}, e") == ["a/*", "b/{c,d}", "e"]
    assert split_paths(["x,y", "z"]) == ["x", "y", "z"]
    with pytest.raises(ValueError):
        split_paths(" , ")


def test_redact_hides_passwords():
    # Made-up credentials.
    assert redact("ftp://user:secret@host.example.com/logs") == "ftp://user:***@host.example.com/logs"


def test_read_lines_mixes_codecs_and_keeps_blank_lines(spark, logs):
    got = sorted(r["line"] for r in read_lines(spark, logs).collect())
    assert got == sorted(DAY1 + DAY2 + BAD)
    listed = read_lines(spark, f"{logs}/day1/*.log,{logs}/{{day2}}/*.gz")
    assert sorted(r["line"] for r in listed.collect()) == sorted(DAY1[:3] + BAD + DAY2)
    uri = read_lines(spark, "file://" + logs)
    assert uri.count() == len(DAY1 + DAY2 + BAD)


def test_spread_lines_keeps_rows(spark, logs):
    lines = read_lines(spark, logs)
    spread = spread_lines(lines, 16)
    assert spread.rdd.getNumPartitions() == 16
    assert sorted(r["line"] for r in spread.collect()) == sorted(r["line"] for r in lines.collect())
    with pytest.raises(ValueError):
        spread_lines(lines, 0)


def test_table_names_are_checked():
    assert tables.split_table_name("db.t") == ("db", "t")
    assert tables.split_table_name("t") == (None, "t")
    for bad in ("a.b.c", "1x", "x-y", "", "db."):
        with pytest.raises(ValueError):
            tables.split_table_name(bad)


def test_existing_table_with_other_location_is_refused(spark, scratch):
    result, location, quarantine = _tables(scratch)
    tables.ensure_result_table(spark, result, location)
    with pytest.raises(ValueError, match="exists at"):
        tables.ensure_result_table(spark, result, location + "-elsewhere")


def test_read_back_queries(spark, scratch):
    result, location, quarantine = _tables(scratch)
    tables.ensure_result_table(spark, result, location)
    tables.ensure_quarantine_table(spark, quarantine)
    rows = [
        (5, "b", 1, D1, "url"), (5, "a", 1, D1, "url"), (2, "c", 2, D1, "url"),
        (4, "h", 1, D1, "visitor"), (7, "z", 1, D2, "url"),
    ]
    tables.write_rankings(
        spark.createDataFrame(rows, "count bigint, value string, rnk int, dt date, sort_col string"), result
    )
    day = [tuple(r) for r in tables.report_for_day(spark, result, "2024-07-01").collect()]
    assert [r[1] for r in day] == ["a", "b", "c", "h"]
    span = tables.report_for_day_range(spark, result, D1, D2, "url").collect()
    assert [r["value"] for r in span] == ["a", "b", "c", "z"]
    tables.write_quarantine(spark.createDataFrame([("b",), ("a",), ("c",), ("a",)], "str string"), quarantine)
    assert [r["str"] for r in tables.quarantine_sample(spark, quarantine, 3).collect()] == ["a", "a", "b"]
    pruned = tables.report_for_day(spark, result, D2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in pruned and "dt" in pruned


def test_database_at_a_location_holds_its_managed_tables(spark, scratch):
    database = f"placed_{uuid.uuid4().hex[:8]}"
    location = os.path.join(scratch, database)
    tables.ensure_database(spark, database, location)
    tables.ensure_database(spark, database, location + "-ignored")
    tables.ensure_quarantine_table(spark, f"{database}.bad_lines")
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.bad_lines").where("col_name = 'Location'").first()
    assert location in found["data_type"]
    with pytest.raises(ValueError):
        tables.ensure_database(spark, "bad name", location)
