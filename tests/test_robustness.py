"""Inputs and settings that once failed or leaked: odd paths, passwords, crafted lines, option sets."""

from __future__ import annotations

import os
import time
import traceback
import uuid

import pytest
from pyspark.sql import functions as F

from hitrank.operators.parsing import parse_log
from hitrank.plans.options import configured_rankings, option_problems
from hitrank.plans.tables import ensure_result_table
from hitrank.sources.lines import UnreadableInput, ftp_logins, read_lines


def test_errors_never_show_a_password(spark):
    # The login is made up for the test.
    secret = "se@cret"
    with pytest.raises(UnreadableInput) as caught:
        read_lines(spark, f"nosuchscheme://reader:{secret}@host.example.com/a.log")
    shown = "".join(traceback.format_exception(caught.value))
    assert secret not in shown and "cret@" not in shown


def test_lines_of_one_large_file_among_small_ones_are_spread(spark, scratch):
    folder = os.path.join(scratch, f"mixed-{uuid.uuid4().hex[:8]}")
    for number, size in enumerate([5000, 1, 1, 1, 1]):
        spark.range(size).select(F.col("id").cast("string")).coalesce(1).write.option("compression", "gzip").text(f"{folder}/{number}")
    spread = read_lines(spark, folder, 4).groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(spread) == 4 and max(row["count"] for row in spread) < 2000


def test_table_accepts_every_spelling_of_its_own_location(spark, scratch):
    name, place = f"loc_{uuid.uuid4().hex[:8]}.daily_top", os.path.join(scratch, uuid.uuid4().hex[:8], "rankings")
    for spelling in (place, f"file://{place}", place.replace("/rankings", "//rankings/"), os.path.relpath(place)):
        ensure_result_table(spark, name, spelling)
    with pytest.raises(ValueError, match="exists at"):
        ensure_result_table(spark, name, place + "-other")


def test_crafted_line_parses_quickly(spark):
    # Made up for the test: many markers, a line separator, then a valid ending.
    line = '- - [] "a b ' * 900 + "\u2028" + '" 200 10'
    lines = spark.createDataFrame([(line,)] * 4, "line string")
    parse_log(lines.limit(0)).collect()
    began = time.monotonic()
    parse_log(lines).collect()
    assert time.monotonic() - began < 10


def test_lines_with_more_fields_are_ruled_out_quickly(spark):
    # The lines are made up for the test: a long target, and a referrer and an agent after the size.
    target = F.concat(F.lit("/"), F.repeat(F.lit("a+"), 3000), F.col("id"))
    line = F.concat(F.lit('host - - [06/Jul/2024:00:21:42 -0700] "GET '), target, F.lit(' HTTP/1.0" 200 369 "https://ref.example.org/" "Agent/0.6 (X11)"'))
    lines = spark.range(0, 400, 1, 4).select(line.alias("line"))
    began = time.monotonic()
    assert parse_log(lines).where("dt IS NULL").count() == 400
    assert time.monotonic() - began < 10


def test_odd_option_sets_do_not_stop_the_others(spark):
    request = 'a.example.com - - [01/Jul/2024:00:00:00 +0000] "GET / HTTP/1.0" 200 1'
    parsed = parse_log(spark.createDataFrame([("x.log", request)], "file_name string, line string"))
    runs = [
        {"run_name": "comma", "input_path": ",", "top_n": 1, "dimensions": ["url"]},
        {"run_name": "twice", "input_path": "*.log,", "top_n": 1, "dimensions": ["url", "url"]},
    ]
    found = configured_rankings(runs, parsed).select("run_name", "count", "value", "sort_col").collect()
    assert [tuple(row) for row in found] == [("twice", 1, "/", "url")]


def test_blank_paths_and_names_with_a_line_feed_are_refused(spark):
    schema = "run_name string, input_path string, output_path string, quarantine_table string, partition_count int, dimensions array<string>, result_table string"
    rows = [("tab", "\t", "o", "q", 1, ["url"], "r"), ("feed", "i", "o", "q", 1, ["url"], "r\n"), ("good", "i", "o", "q", 1, ["url"], "r")]
    assert {row["run_name"] for row in option_problems(spark.createDataFrame(rows, schema)).where("not ok").collect()} == {"tab", "feed"}


def test_ftp_logins_move_from_paths_to_options():
    # The logins are made up for the test.
    paths, options = ftp_logins(["ftp://me:p%40ss@host.example.com:21/a/*", "ftp://you:other@host.example.com/b", "/c"])
    assert paths == ["ftp://host.example.com:21/a/*", "ftp://you:other@host.example.com/b", "/c"]
    assert options["fs.ftp.user.host.example.com"] == "me" and options["fs.ftp.password.host.example.com"] == "p@ss"
    assert ftp_logins(["/c", "ftp://host.example.com/d"]) == (["/c", "ftp://host.example.com/d"], {})
