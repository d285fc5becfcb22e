"""Stored report options: validation, and running every valid option set."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitrank import RANKING_COLUMNS, REQUEST_COLUMNS
from hitrank.operators.ranking import check_keys
from hitrank.sources.lines import split_paths

_TABLE_NAME = r"\A[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?\z"


def _blank(col: Column) -> Column:
    return col.isNull() | ~col.rlike(r"\S")


def _bad_name(col: Column) -> Column:
    return col.isNull() | ~col.rlike(_TABLE_NAME)


def option_problems(options: DataFrame) -> DataFrame:
    """``(run_name, ok, problem)`` for each option set; ``problem`` lists every failed rule.

    A set cannot run when an input path, output path or quarantine table is
    missing, the partition count is below 1, the dimensions are missing,
    empty or name anything but a request column (``dt`` included), or a table
    name is not one or two identifiers.  N and the tolerance take any value.
    """
    allowed = F.array(*[F.lit(c) for c in REQUEST_COLUMNS])
    dims = F.col("dimensions")
    unknown = F.filter(dims, lambda d: d.isNull() | ~F.array_contains(allowed, d))
    checks = [
        (_blank(F.col("input_path")), "input_path is missing"),
        (_blank(F.col("output_path")), "output_path is missing"),
        (_blank(F.col("quarantine_table")), "quarantine_table is missing"),
        (F.col("partition_count").isNull() | (F.col("partition_count") < 1), "partition_count is below 1"),
        (dims.isNull() | (F.size(dims) == 0), "no dimensions"),
        (F.coalesce(F.size(unknown) > 0, F.lit(False)), "dimensions name unknown columns"),
        (_bad_name(F.col("result_table")), "result_table is not a valid table name"),
        (~_blank(F.col("quarantine_table")) & _bad_name(F.col("quarantine_table")), "quarantine_table is not a valid table name"),
    ]
    messages = F.array_compact(F.array(*[F.when(cond, F.lit(text)) for cond, text in checks]))
    return options.select(
        "run_name",
        (F.size(messages) == 0).alias("ok"),
        F.when(F.size(messages) > 0, F.array_join(messages, "; ")).alias("problem"),
    )


def glob_regex(pattern: str) -> str:
    """A Java regex matching the same relative file names as a Hadoop-style glob.

    ``*`` and ``?`` stay within one path segment, ``[...]`` is a character
    class and ``{a,b}`` is alternation (nesting allowed).
    """
    out, depth, i = [], 0, 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "\\" and i + 1 < len(pattern):
            i += 1
            out.append(re.escape(pattern[i]))
        else:
            out.append(re.escape(ch))
        i += 1
    return r"\A" + "".join(out) + r"\z"


def path_patterns(input_path: str) -> list[str]:
    """Regexes for each comma-separated part of ``input_path``; parts with a scheme or nothing in them are dropped."""
    if not input_path.replace(",", "").strip():
        return []
    parts = split_paths(input_path)
    return [glob_regex(p) for p in parts if not re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://", p)]


def configured_rankings(runs: Sequence[Mapping], parsed: DataFrame) -> DataFrame:
    """Rankings of each option set in ``runs`` over the lines its input path names.

    ``runs`` are the option sets themselves (``run_name, input_path, top_n,
    dimensions``): configuration, a handful of rows, read on the driver.  Each
    becomes a path test on ``file_name``, so one pass over ``parsed`` emits
    one hit per matching run and dimension; all runs are counted in one
    aggregate and ranked per ``(run_name, dt, sort_col)`` with their own N.
    The window is limited by the largest N, which Spark applies on both sides
    of its shuffle, before each run's own N is applied.
    """
    entries = []
    for run in runs:
        patterns = path_patterns(run["input_path"])
        if not patterns or run["top_n"] is None or run["top_n"] <= 0:
            continue
        matches = reduce(lambda a, b: a | b, [F.col("file_name").rlike(p) for p in patterns])
        for dim in check_keys(list(dict.fromkeys(run["dimensions"]))):
            entries.append(
                F.when(
                    matches,
                    F.struct(
                        F.lit(run["run_name"]).alias("run_name"),
                        F.lit(int(run["top_n"])).alias("top_n"),
                        F.lit(dim).alias("sort_col"),
                        F.col(dim).cast("string").alias("value"),
                    ),
                )
            )
    schema = "run_name string, count bigint, value string, rnk int, dt date, sort_col string"
    if not entries:
        return parsed.sparkSession.createDataFrame([], schema)
    widest = max(int(r["top_n"]) for r in runs if r["top_n"] is not None)
    valid = parsed.where(F.col("dt").isNotNull())
    hits = valid.select("dt", F.inline(F.array_compact(F.array(*entries))))
    tallies = hits.groupBy("run_name", "top_n", "dt", "sort_col", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    order = Window.partitionBy("run_name", "dt", "sort_col").orderBy(F.col("count").desc())
    ranked = tallies.withColumn("rnk", F.dense_rank().over(order)).where(F.col("rnk") <= F.lit(widest))
    return ranked.where(F.col("rnk") <= F.col("top_n")).select("run_name", *RANKING_COLUMNS)
