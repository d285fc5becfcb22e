"""Turn raw log lines into request rows, and split them into valid and malformed.

Every operator here is a lazy projection or filter over a DataFrame of lines;
none of them runs an action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitrank import REQUEST_COLUMNS
from hitrank.functions import captures_of, in_date_range, log_day, marked_captures, raw_log_day, strip_control

REQUEST_SCHEMA_COLUMNS = (*REQUEST_COLUMNS, "dt")


def _captures(df: DataFrame, line: Column, keep: list[str]) -> DataFrame:
    # A one-element generator fixes where the regex runs: filters on the parsed
    # columns cannot be pushed below a Generate, so the parse stays after any
    # repartition of the input and is evaluated once per line.
    marked = df.select(*keep, F.inline(F.array(F.struct(marked_captures(line).alias("_m")))))
    return marked.select(*keep, captures_of(F.col("_m")).alias("_p"))


def parse_log(df: DataFrame, column: str = "line", max_length: int | None = None) -> DataFrame:
    """One request row per input row; malformed lines get null request fields.

    Adds ``visitor, d_time, http_method, url, http_status, data_size, dt`` to the
    input columns.  A line is valid when its whole text matches the grammar and
    its time text yields a day; ``dt`` is null exactly for malformed lines.
    Captures are stripped of U+0000..U+0020 at both ends; the raw text stays in
    ``column``.  With ``max_length`` set, longer lines (in code points) are
    malformed whatever their text, which bounds the cost of crafted lines.
    """
    line = F.col(column)
    if max_length is not None:
        line_for_match = F.when(F.length(line) <= F.lit(max_length), line)
    else:
        line_for_match = line
    keep = [F.col(c) for c in df.columns]
    captured = _captures(df, line_for_match, keep)
    # The day is computed once per line by a second one-element generator;
    # as a plain column it would be inlined into every field that tests it.
    dated = captured.select(
        *keep, "_p", F.inline(F.array(F.struct(raw_log_day(F.col("_p")[1]).alias("_r"))))
    ).withColumn("_d", in_date_range(F.col("_r")))
    valid = F.col("_d").isNotNull()
    fields = [
        F.when(valid, strip_control(F.col("_p")[i])).alias(name)
        for i, name in enumerate(REQUEST_COLUMNS)
    ]
    return dated.select(*keep, *fields, F.col("_d").alias("dt"))


def time_text_days(df: DataFrame, column: str = "line") -> DataFrame:
    """``d_time, dt`` for every line that matches the grammar, whatever its day.

    ``d_time`` is the stripped time capture; ``dt`` is read from the unstripped
    capture and is null when the day cannot be read.
    """
    captured = _captures(df, F.col(column), [])
    return captured.where(F.col("_p").isNotNull()).select(
        strip_control(F.col("_p")[1]).alias("d_time"), log_day(F.col("_p")[1]).alias("dt")
    )


def with_log_day(df: DataFrame, column: str = "d_time", output: str = "dt") -> DataFrame:
    """Add the day read from a column of log time text."""
    return df.withColumn(output, log_day(F.col(column)))


def valid_requests(parsed: DataFrame) -> DataFrame:
    """The seven request columns of the rows that parsed."""
    return parsed.where(F.col("dt").isNotNull()).select(*REQUEST_SCHEMA_COLUMNS)


def malformed_lines(parsed: DataFrame, column: str = "line") -> DataFrame:
    """The untouched text of the rows that did not parse, as ``str``."""
    return parsed.where(F.col("dt").isNull()).select(F.col(column).alias("str"))


def split_counts(parsed: DataFrame) -> DataFrame:
    """Row counts of the valid and malformed branches from one pass over ``parsed``.

    A single global aggregate computes both counts, so the input is read and
    parsed once; both branches always appear, with 0 when empty.
    """
    totals = parsed.agg(
        F.count(F.when(F.col("dt").isNotNull(), 1)).alias("valid"),
        F.count(F.when(F.col("dt").isNull(), 1)).alias("malformed"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("valid").alias("branch"), F.col("valid").alias("lines")),
                F.struct(F.lit("malformed").alias("branch"), F.col("malformed").alias("lines")),
            )
        )
    )
