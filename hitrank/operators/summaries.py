"""Reconciliation and monitoring summaries over parsed lines and stored rankings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitrank.operators.ranking import every_part, part_of_value


def file_parse_summary(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: ``lines``, ``valid`` and ``malformed`` counts and ``delivered_at``.

    Lines are counted per file first (a partial then final aggregate), so the
    full outer join with the file list only meets one row per file.  Files
    without lines get zeros; files missing from the list get a null
    ``delivered_at``.
    """
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("dt").isNotNull(), 1)).alias("valid"),
    )
    joined = files.select("file_name", "delivered_at").join(counts, "file_name", "full_outer")
    lines = F.coalesce(F.col("lines"), F.lit(0).cast("bigint"))
    valid = F.coalesce(F.col("valid"), F.lit(0).cast("bigint"))
    return joined.select(
        "file_name", "delivered_at", lines.alias("lines"), valid.alias("valid"), (lines - valid).alias("malformed")
    )


def daily_request_totals(parsed: DataFrame) -> DataFrame:
    """``(dt, hits)``: valid requests per day as written, bogus days included."""
    return parsed.where(F.col("dt").isNotNull()).groupBy("dt").agg(F.count(F.lit(1)).alias("hits"))


def days_touched_since(parsed: DataFrame, cutoff: str | _dt.datetime) -> DataFrame:
    """Days of valid lines received after ``cutoff``, with the number of distinct files.

    ``(dt, file_name)`` pairs are made distinct first, so the count per day
    runs over a small set however many lines a file holds.
    """
    if isinstance(cutoff, str):
        cutoff = _dt.datetime.fromisoformat(cutoff)
    late = parsed.where(F.col("dt").isNotNull() & (F.col("received_at") > F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")))
    pairs = late.select("dt", "file_name").distinct()
    return pairs.groupBy("dt").agg(F.count(F.lit(1)).alias("files"))


def check_stored_rankings(rankings: DataFrame) -> DataFrame:
    """Per stored ``(dt, sort_col)``: row count, top rank and whether ranks are dense ranks of counts.

    The check is built on distinct counts: each group's distinct counts are
    densely ranked (few per group) and joined back, so no task sorts every
    value of a day.  ``ok`` fails on a wrong rank, a value stored twice, or a
    null count, rank or value.
    """
    levels = rankings.where(F.col("count").isNotNull()).select("dt", "sort_col", "count").distinct()
    order = Window.partitionBy("dt", "sort_col").orderBy(F.col("count").desc())
    levels = levels.withColumn("_dense", F.dense_rank().over(order)).withColumn("_part", every_part())
    checked = rankings.withColumn("_part", part_of_value()).join(levels, ["dt", "sort_col", "count", "_part"], "left")
    per_value = checked.groupBy("dt", "sort_col", "value").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count(F.when(F.col("rnk").isNull() | F.col("_dense").isNull() | (F.col("rnk") != F.col("_dense")), 1)).alias("_bad"),
        F.max("rnk").alias("_top"),
    )
    return per_value.groupBy("dt", "sort_col").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.max("_top").cast("int").alias("top_rank"),
        (
            (F.sum("_bad") == 0)
            & (F.max("_copies") == 1)
            & (F.count(F.when(F.col("value").isNull(), 1)) == 0)
        ).alias("ok"),
    )


def ranking_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every ranked value that writing ``fresh`` over ``stored`` would add, remove or change.

    Only days and dimensions that ``fresh`` has are compared, since a write
    leaves all others alone.  A null value is a value of its own.
    """
    keys, numbers = ["dt", "sort_col", "value"], ["old_count", "old_rnk", "new_count", "new_rnk"]
    touched = stored.join(fresh.select("dt", "sort_col").distinct(), ["dt", "sort_col"], "left_semi")
    old = touched.select(*keys, F.col("count").alias("old_count"), F.col("rnk").alias("old_rnk"))
    new = fresh.select(*keys, F.col("count").alias("new_count"), F.col("rnk").alias("new_rnk"))
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*keys).agg(*(F.max(name).alias(name) for name in numbers))
    same = F.col("old_count").eqNullSafe(F.col("new_count")) & F.col("old_rnk").eqNullSafe(F.col("new_rnk"))
    change = F.when(F.col("old_count").isNull(), "added").when(F.col("new_count").isNull(), "removed").otherwise("changed")
    return both.where(~same).select(*keys, change.alias("change"), *numbers)


def partition_balance(parsed: DataFrame, partitions: int) -> DataFrame:
    """``partition, lines``: how many lines each of ``partitions`` tasks parses, also those without any."""
    counted = parsed.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("lines"))
    every = parsed.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition"), F.lit(0).cast("bigint").alias("lines"))
    return counted.unionByName(every).groupBy("partition").agg(F.sum("lines").alias("lines"))
