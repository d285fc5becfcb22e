"""Stored report options: validation rules, path globs and rankings per option set."""

from __future__ import annotations

import datetime as _dt
import re

from hitrank.plans import options, reports

D1 = _dt.date(2024, 7, 1)


def test_stored_option_sets_are_validated(spark, small_dir):
    got = {r["run_name"]: (r["ok"], r["problem"]) for r in reports.validate_job_options(spark, small_dir).collect()}
    stored = spark.read.parquet(f"{small_dir}/job_options.parquet").collect()
    assert len(got) == len(stored)
    for row in stored:
        ok, problem = got[row["run_name"]]
        dims = row["dimensions"]
        should_fail = (
            not (row["input_path"] or "").strip()
            or not (row["output_path"] or "").strip()
            or not (row["quarantine_table"] or "").strip()
            or row["partition_count"] < 1
            or not dims
            or any(d not in ("visitor", "d_time", "http_method", "url", "http_status", "data_size") for d in dims)
            or not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", row["result_table"], re.ASCII)
        )
        assert ok == (not should_fail), row
        assert (problem is None) == ok


def test_glob_regex_follows_hadoop_globs():
    pat = re.compile(options.glob_regex("logs/2024-07-{01,02}/*/access-?.log*").replace(r"\z", r"\Z"))
    assert pat.match("logs/2024-07-01/edge1/access-1.log.gz")
    assert pat.match("logs/2024-07-02/edge2/access-9.log")
    assert not pat.match("logs/2024-07-03/edge1/access-1.log")
    assert not pat.match("logs/2024-07-01/edge1/deeper/access-1.log")
    assert not pat.match("logs/2024-07-01/edge1/access-12.log")
    assert options.path_patterns("ftp://u:p@h.example.com/x.gz") == []


def test_each_run_ranks_only_its_files(spark):
    parsed = spark.createDataFrame(
        [
            ("logs/2024-07-01/e1/a.log", "a.example.com", "/", D1),
            ("logs/2024-07-01/e1/a.log", "a.example.com", "/", D1),
            ("logs/2024-07-01/e1/a.log", "b.example.com", "/x", D1),
            ("logs/2024-07-02/e1/b.log", "b.example.com", "/x", D1),
            ("logs/2024-07-02/e1/b.log", "b.example.com", "/x", D1),
            ("logs/2024-07-02/e1/b.log", None, None, None),
        ],
        "file_name string, visitor string, url string, dt date",
    )
    runs = [
        {"run_name": "first", "input_path": "logs/2024-07-01/*/*", "top_n": 1, "dimensions": ["visitor"]},
        {"run_name": "both", "input_path": "logs/2024-07-0{1,2}/*/*", "top_n": 2, "dimensions": ["url"]},
        {"run_name": "none", "input_path": "logs/2024-07-01/*/*", "top_n": 0, "dimensions": ["url"]},
    ]
    got = {tuple(r) for r in options.configured_rankings(runs, parsed).collect()}
    assert got == {
        ("first", 2, "a.example.com", 1, D1, "visitor"),
        ("both", 3, "/x", 1, D1, "url"),
        ("both", 2, "/", 2, D1, "url"),
    }
