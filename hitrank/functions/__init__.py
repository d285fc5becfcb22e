"""Column expressions shared by the operators: the log-line grammar and the day reader."""

from hitrank.functions.grammar import (
    DAY_PATTERN,
    CANDIDATE_PATTERN,
    LINE_PATTERN,
    MONTH_NUMBERS,
    TRIM_CHARACTERS,
)
from hitrank.functions.columns import (
    captures_of,
    in_date_range,
    log_day,
    marked_captures,
    parsed_fields,
    raw_log_day,
    strip_control,
)

__all__ = [
    "DAY_PATTERN",
    "CANDIDATE_PATTERN",
    "LINE_PATTERN",
    "MONTH_NUMBERS",
    "TRIM_CHARACTERS",
    "captures_of",
    "in_date_range",
    "log_day",
    "marked_captures",
    "parsed_fields",
    "raw_log_day",
    "strip_control",
]
