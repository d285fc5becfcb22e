"""Inputs: log text files (plain, gzip, globs, lists, file-system URIs) and catalog tables."""

from hitrank.sources.lines import (
    read_lines,
    read_table,
    redact,
    split_paths,
    spread_lines,
    spread_to_cores,
)

__all__ = ["read_lines", "read_table", "redact", "split_paths", "spread_lines", "spread_to_cores"]
