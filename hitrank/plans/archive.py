"""Keep parsed requests in a table by day, so that later reports need not parse text again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitrank.operators.parsing import REQUEST_SCHEMA_COLUMNS, parse_log
from hitrank.plans.reports import table
from hitrank.plans.tables import ensure_database, split_table_name
from hitrank.plans.workspace import fresh_name, shared_folder


def archive_requests(lines: DataFrame, requests: str, malformed: str) -> None:
    """Replace the tables ``requests`` and ``malformed`` with the lines of ``lines``, each stored once.

    ``lines`` has ``file_name``, ``line_no`` and ``line``; rows that share the
    first two are copies of one line.  ``requests`` is partitioned by ``dt``
    and holds the request fields; ``malformed`` holds the untouched text of
    the other lines.  Lines are parsed once for both tables.  A large day is
    written by several tasks and a small one by a single task.
    """
    spark = lines.sparkSession
    shared_folder(spark)
    for name in (requests, malformed):
        database, _ = split_table_name(name)
        if database:
            ensure_database(spark, database)
    once = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    parsed = parse_log(once).checkpoint()
    valid = parsed.where("dt IS NOT NULL").select("file_name", "line_no", *REQUEST_SCHEMA_COLUMNS)
    valid.hint("rebalance", "dt").write.mode("overwrite").format("parquet").partitionBy("dt").saveAsTable(requests)
    rest = parsed.where("dt IS NULL").select("file_name", "line_no", "line")
    rest.write.mode("overwrite").format("parquet").saveAsTable(malformed)


def request_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ``log_lines`` in a new database and read the requests back."""
    database = fresh_name("archive")
    archive_requests(table(spark, tables_dir, "log_lines"), f"{database}.requests", f"{database}.malformed")
    return spark.table(f"{database}.requests")
