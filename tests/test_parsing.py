"""Line grammar and day reading on hand-written lines, odd ones included.

All host names and requests below are made up for the test.
"""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from hitrank.operators import parsing

D = _dt.date
T = "01/Jul/2024:10:00:00 -0400"

# (line, expected (visitor, d_time, http_method, url, http_status, data_size, dt) or None when malformed)
CASES = [
    (f'a.example.com - - [{T}] "GET /index.html HTTP/1.0" 200 1839',
     ("a.example.com", T, "GET", "/index.html", "200", "1839", D(2024, 7, 1))),
    # tab after the closing bracket
    (f'a.example.com - - [{T}]\t"GET /x HTTP/1.0" 200 1',
     ("a.example.com", T, "GET", "/x", "200", "1", D(2024, 7, 1))),
    # no protocol, and extra request tokens
    (f'b.example.net - - [{T}] "GET /x" 304 0', ("b.example.net", T, "GET", "/x", "304", "0", D(2024, 7, 1))),
    (f'b.example.net - - [{T}] "GET /a b HTTP/1.0" 200 5',
     ("b.example.net", T, "GET", "/a", "200", "5", D(2024, 7, 1))),
    # host touching the marker, leading tab, empty host, host with a space
    (f'c.example.org- - [{T}] "GET / HTTP/1.0" 200 5', ("c.example.org", T, "GET", "/", "200", "5", D(2024, 7, 1))),
    (f'\tc.example.org - - [{T}] "GET / HTTP/1.0" 200 5', ("c.example.org", T, "GET", "/", "200", "5", D(2024, 7, 1))),
    (f'- - [{T}] "GET / HTTP/1.0" 200 5', ("", T, "GET", "/", "200", "5", D(2024, 7, 1))),
    (f'my host.example.com - - [{T}] "GET / HTTP/1.0" 200 5',
     ("my host.example.com", T, "GET", "/", "200", "5", D(2024, 7, 1))),
    # lenient days: one digit, lower-case and full month names, day 00 and 32, bogus clock
    ('d.example.com - - [1/jul/2024:10:00:00 +0000] "GET / HTTP/1.0" 200 5',
     ("d.example.com", "1/jul/2024:10:00:00 +0000", "GET", "/", "200", "5", D(2024, 7, 1))),
    ('d.example.com - - [02/July/2024:10:00:00 +0530] "GET / HTTP/1.0" 200 5',
     ("d.example.com", "02/July/2024:10:00:00 +0530", "GET", "/", "200", "5", D(2024, 7, 2))),
    ('d.example.com - - [00/Jul/2024:23:59:59 -0700] "GET / HTTP/1.0" 200 5',
     ("d.example.com", "00/Jul/2024:23:59:59 -0700", "GET", "/", "200", "5", D(2024, 6, 30))),
    ('d.example.com - - [32/Jul/2024:00:00:01 -0700] "GET / HTTP/1.0" 200 5',
     ("d.example.com", "32/Jul/2024:00:00:01 -0700", "GET", "/", "200", "5", D(2024, 8, 1))),
    ('d.example.com - - [01/Jan/1970:00:00:00 +0000] "GET / HTTP/1.0" 200 5',
     ("d.example.com", "01/Jan/1970:00:00:00 +0000", "GET", "/", "200", "5", D(1970, 1, 1))),
    # size '-', status 000, lower-case method
    (f'e.example.com - - [{T}] "get /x HTTP/1.0" 000 -', ("e.example.com", T, "get", "/x", "000", "-", D(2024, 7, 1))),
    # malformed: nothing after ], unknown months, one-token request, two spaces after the method
    (f'f.example.com - - [{T}]', None),
    ('f.example.com - - [01/Jly/2024:10:00:00 -0400] "GET / HTTP/1.0" 200 5', None),
    ('f.example.com - - [01/07/2024:10:00:00 -0400] "GET / HTTP/1.0" 200 5', None),
    (f'f.example.com - - [{T}] "GET" 200 5', None),
    (f'f.example.com - - [{T}] "" 200 5', None),
    (f'f.example.com - - [{T}] "GET  /x HTTP/1.0" 200 5', None),
    # malformed: named user, trailing space or tab, referrer and agent fields
    (f'f.example.com - alice [{T}] "GET / HTTP/1.0" 200 5', None),
    (f'f.example.com - - [{T}] "GET / HTTP/1.0" 200 5 ', None),
    (f'f.example.com - - [{T}] "GET / HTTP/1.0" 200 5\t', None),
    (f'f.example.com - - [{T}] "GET / HTTP/1.0" 200 5 "http://ref.example.com/" "Agent/1.0"', None),
    # malformed: blank, whitespace only, NUL at the end, a line separator inside, marker runs
    ("", None),
    ("   \t ", None),
    (f'f.example.com - - [{T}] "GET / HTTP/1.0" 200 5\x00', None),
    (f'f.exa\u2028mple.com - - [{T}] "GET / HTTP/1.0" 200 5', None),
    ("- - [" * 300, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, line) for i, (line, _) in enumerate(CASES)]
    return parsing.parse_log(spark.createDataFrame(rows, "id int, line string")).cache()


def test_each_line_parses_as_expected(parsed):
    got = {r["id"]: r for r in parsed.collect()}
    assert len(got) == len(CASES)
    for i, (line, want) in enumerate(CASES):
        row = got[i]
        fields = tuple(row[c] for c in parsing.REQUEST_SCHEMA_COLUMNS)
        if want is None:
            assert fields == (None,) * 7, line
        else:
            assert fields == want, line
        assert row["line"] == line


def test_split_counts_keep_both_branches_when_empty(spark):
    empty = parsing.parse_log(spark.createDataFrame([], "line string"))
    counts = {r["branch"]: r["lines"] for r in parsing.split_counts(empty).collect()}
    assert counts == {"valid": 0, "malformed": 0}


def test_time_text_days_keeps_unreadable_days(spark):
    lines = [
        ('g.example.com - - [01/Jly/2024:10:00:00 -0400] "GET / HTTP/1.0" 200 5',),
        (f'g.example.com - - [ 5/ Aug/ 2024:10:00:00 -0400] "GET / HTTP/1.0" 200 5',),
        ("not a log line",),
    ]
    out = {r["d_time"]: r["dt"] for r in parsing.time_text_days(spark.createDataFrame(lines, "line string")).collect()}
    assert out == {"01/Jly/2024:10:00:00 -0400": None, "5/ Aug/ 2024:10:00:00 -0400": D(2024, 8, 5)}


def test_length_cap_marks_long_lines_malformed(spark):
    long_target = "/q?" + "x" * 200
    lines = [
        (f'h.example.com - - [{T}] "GET {long_target} HTTP/1.0" 200 5',),
        (f'h.example.com - - [{T}] "GET / HTTP/1.0" 200 5',),
    ]
    df = spark.createDataFrame(lines, "line string")
    capped = parsing.parse_log(df, max_length=100).where(F.col("dt").isNotNull()).select("url").collect()
    assert [r["url"] for r in capped] == ["/"]
    uncapped = parsing.parse_log(df).where(F.col("dt").isNotNull()).count()
    assert uncapped == 2


def test_parse_runs_once_per_line(parsed):
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_days_do_not_depend_on_time_zone(spark, parsed):
    want = sorted((r["id"], r["dt"]) for r in parsed.collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [(i, line) for i, (line, _) in enumerate(CASES)]
    try:
        for tz in ("UTC", "Pacific/Kiritimati", "America/Adak"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = parsing.parse_log(spark.createDataFrame(rows, "id int, line string")).collect()
            assert sorted((r["id"], r["dt"]) for r in got) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_regex_runs_after_the_spread(spark):
    from hitrank.sources import spread_lines

    lines = spark.createDataFrame([(c,) for c, _ in CASES], "line string")
    plan = parsing.parse_log(spread_lines(lines, 4))._jdf.queryExecution().executedPlan().toString()
    exchange = plan.find("Exchange RoundRobinPartitioning")
    assert exchange >= 0
    # The printed plan lists operators top-down: the regex must sit above the exchange.
    assert 0 <= plan.find("regexp_replace") < exchange
