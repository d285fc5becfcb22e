"""Column expressions for parsing log lines, built only from Spark built-ins.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitrank.functions.grammar import (
    DAY_PATTERN,
    CANDIDATE_PATTERN,
    ENDING_PATTERN,
    LINE_PATTERN,
    MONTH_NUMBERS,
    TRIM_CHARACTERS,
)

# No capture of LINE_PATTERN can hold a line feed, so it safely joins the six
# captures into one string that a single split takes apart again.  The joined
# form starts with the separator, which marks the line as matched: a line that
# does not match is returned unchanged by the replace, and lines starting with
# a line feed never reach it.
_CAPTURE_SEPARATOR = "\n"
_JOINED_CAPTURES = "".join(f"{_CAPTURE_SEPARATOR}${i}" for i in range(1, 7))


def strip_control(col: Column) -> Column:
    """Strip every character from U+0000 to U+0020 from both ends."""
    return F.btrim(col, F.lit(TRIM_CHARACTERS))


def marked_captures(line: Column) -> Column:
    """One pass of ``LINE_PATTERN`` over a line, as an array.

    A matching line gives ``["", c1, ..., c6]`` with its six raw captures; any
    other line gives an array whose first element is not empty, or null when
    the cheap tests already rule the line out.  The backtracking
    pattern thus runs once per candidate line; ``captures_of`` reads the result.
    """
    candidate = F.when(
        line.rlike(ENDING_PATTERN) & line.rlike(CANDIDATE_PATTERN) & ~line.startswith(_CAPTURE_SEPARATOR), line
    )
    return F.split(F.regexp_replace(candidate, LINE_PATTERN, _JOINED_CAPTURES), _CAPTURE_SEPARATOR)


def captures_of(marked: Column) -> Column:
    """The six captures from ``marked_captures``, or null when the line did not match."""
    return F.when(marked[0] == F.lit(""), F.slice(marked, 2, 6))


def parsed_fields(line: Column) -> Column:
    """The six raw captures of ``LINE_PATTERN`` as an array, or null when the line does not match."""
    return captures_of(marked_captures(line))


def _month_numbers() -> Column:
    """A literal map from lower-case month word to month number."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(MONTH_NUMBERS.items())])


def log_day(time_text: Column) -> Column:
    """The calendar day written at the start of a log time text, or null.

    ``DD/Mon/YYYY`` is read leniently: blanks before each field, one to four
    digit day and year, English month names (short or full, any case).  The day
    is added to the first of the month, so day 0 is the last day of the month
    before and day 32 rolls into the next month.  The time of day and the zone
    offset are ignored: the day is the one written.  Results outside years 1 to
    9999 are null.
    """
    return in_date_range(raw_log_day(time_text))


def raw_log_day(time_text: Column) -> Column:
    """``log_day`` before its year range check; see ``in_date_range``."""
    day = F.regexp_extract(time_text, DAY_PATTERN, 1).try_cast("int")
    month = F.try_element_at(_month_numbers(), F.lower(F.regexp_extract(time_text, DAY_PATTERN, 2)))
    year = F.regexp_extract(time_text, DAY_PATTERN, 3).try_cast("int")
    return F.date_add(F.make_date(year, month, F.lit(1)), day - 1)


def in_date_range(dt: Column) -> Column:
    """``dt`` when it falls in years 1 to 9999, else null."""
    return F.when(F.year(dt).between(1, 9999), dt)
