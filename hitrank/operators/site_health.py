"""Signs of trouble in a site's traffic: sudden rushes, broken URLs and failing servers."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitrank.operators.ranking import tag_dimension


def unusual_daily_hits(
    valid: DataFrame, keys: Sequence[str] = ("visitor", "url"), factor: float | str = 3, least: int = 10, days: int = 7
) -> DataFrame:
    """``dt, sort_col, value, count, before``: values with ``factor`` times their usual hits on a day.

    ``before`` counts the hits on the ``days`` calendar days before ``dt``;
    days without hits count as zero.  A value needs ``least`` hits on the day.
    The window runs over daily counts, so a value has one row a day in it.
    """
    week = Window.partitionBy("sort_col", "value").orderBy(F.unix_date("dt")).rangeBetween(-days, -1)
    before = F.coalesce(F.sum("count").over(week), F.lit(0)).cast("bigint")
    counted = tag_dimension(valid, keys).withColumn("before", before)
    rush = F.col("count") * days >= F.lit(Decimal(str(factor))) * F.col("before")
    return counted.where(rush & (F.col("count") >= least)).select("dt", "sort_col", "value", "count", "before")


def broken_urls(valid: DataFrame) -> DataFrame:
    """``url, last_ok, missing_since, misses, visitors`` of URLs that worked once and have only been missing since.

    A request works with a status of 2xx or 3xx and misses with 404 or 410.
    Misses count from the day after ``last_ok``.

    The log is first reduced to one row per URL, day and missing visitor and
    kept in the checkpoint folder, since it is used twice: to find the broken
    URLs, and to count their misses.
    """
    works = F.col("http_status").rlike(r"\A[23][0-9]{2}\z")
    missing = F.col("http_status").isin("404", "410")
    marked = valid.where(works | missing).select("url", "dt", missing.alias("missing"), F.when(missing, F.col("visitor")).alias("visitor"))
    daily = marked.groupBy("url", "dt", "missing", "visitor").agg(F.count(F.lit(1)).alias("hits")).checkpoint()
    spans = daily.groupBy("url").agg(
        F.max(F.when(~F.col("missing"), F.col("dt"))).alias("last_ok"), F.max(F.when(F.col("missing"), F.col("dt"))).alias("last_miss")
    )
    broken = spans.where("last_miss > last_ok").select("url", "last_ok")
    misses = daily.where("missing").join(broken, "url").where("dt > last_ok")
    asked = misses.groupBy("url", "last_ok", "visitor").agg(F.min("dt").alias("since"), F.sum("hits").alias("hits"))
    return asked.groupBy("url", "last_ok").agg(
        F.min("since").alias("missing_since"), F.sum("hits").alias("misses"), F.count(F.lit(1)).alias("visitors")
    )


def server_traffic(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """``dt, server, requests, failed, bytes`` per day and edge server.

    ``parsed`` has ``file_name``, and ``files`` names the server of each file;
    lines of unknown files share one null server.  Lines are counted per file
    first, so the join meets one row per file and day.
    """
    size = F.when(F.col("data_size").rlike(r"\A[0-9]{1,18}\z"), F.col("data_size")).otherwise("0").cast("decimal(18,0)")
    failed = F.col("http_status").rlike(r"\A[45][0-9]{2}\z")
    counts = parsed.where("dt IS NOT NULL").groupBy("dt", "file_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(failed, 1)).alias("failed"), F.sum(size).alias("bytes")
    )
    servers = files.groupBy("file_name").agg(F.max("server").alias("server"))
    return counts.join(servers, "file_name", "left").groupBy("dt", "server").agg(
        F.sum("requests").alias("requests"), F.sum("failed").alias("failed"), F.sum("bytes").cast("decimal(38,0)").alias("bytes")
    )
