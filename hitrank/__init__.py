"""hitrank: daily top-N web-traffic reports on Spark.

Reads plain or gzipped access logs, parses every line into a request row with
built-in Spark expressions, ranks the busiest visitors, URLs or any other
request column per day (dense ranks, ties kept), stores the rankings in a
day/dimension partitioned Parquet table, quarantines malformed lines and gates
a run on a malformed-line tolerance.
"""

REQUEST_COLUMNS = ("visitor", "d_time", "http_method", "url", "http_status", "data_size")
RANKING_COLUMNS = ("count", "value", "rnk", "dt", "sort_col")

__all__ = ["REQUEST_COLUMNS", "RANKING_COLUMNS"]
