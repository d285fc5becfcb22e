"""Different visitors of any range of days, from one small stored summary per day.

The summary is a HyperLogLog sketch.  Sketches of several days merge into one
that counts a visitor of many days once, which plain daily counts can't do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitrank.plans.reports import parsed_log
from hitrank.plans.tables import ensure_database, quoted, split_table_name
from hitrank.plans.workspace import fresh_name, shared_folder

# 2 ** 14 registers: at most 16 KB a day and a standard error under 1%.
SKETCH_BITS = 14


def ensure_audience_table(spark: SparkSession, name: str) -> None:
    """Create the table of daily summaries when absent: ``visitors`` (a sketch), partitioned by ``dt``."""
    database, _ = split_table_name(name)
    if database:
        ensure_database(spark, database)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(name)} (visitors BINARY COMMENT 'HyperLogLog sketch of the visitors', dt DATE) "
        "USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (dt)"
    )


def add_visitors(valid: DataFrame, name: str) -> None:
    """Add the visitors of ``valid`` requests to the summaries of their days in table ``name``.

    Earlier lines of a day aren't needed, and adding lines again changes nothing.
    """
    spark = valid.sparkSession
    shared_folder(spark)
    # Hashed, because a sketch takes no notice of empty text, and the empty visitor counts too.
    fresh = valid.groupBy("dt").agg(F.hll_sketch_agg(F.xxhash64("visitor"), SKETCH_BITS).alias("visitors")).checkpoint()
    stored = spark.table(name).select("dt", "visitors").join(fresh.select("dt"), "dt", "left_semi")
    merged = fresh.unionByName(stored).groupBy("dt").agg(F.hll_union_agg("visitors").alias("visitors"))
    merged.select("visitors", "dt").write.insertInto(name, overwrite=True)


def active_visitors(spark: SparkSession, name: str, windows: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """``dt, days, visitors``: different visitors of the ``days`` calendar days up to each stored day.

    Only the summaries in table ``name`` are read.  Both sides of the join
    have one row per calendar day and window.
    """
    if not windows or min(windows) < 1:
        raise ValueError(f"windows are one day or longer, got {list(windows)}")
    daily = spark.table(name)
    lengths = F.explode(F.array(*map(F.lit, sorted(set(windows))))).alias("days")
    shown = daily.select("dt", lengths)
    parts = shown.select("dt", "days", F.explode(F.sequence(F.date_sub("dt", F.col("days") - 1), "dt")).alias("part"))
    summaries = daily.select(F.col("dt").alias("part"), "visitors")
    merged = parts.join(summaries, "part").groupBy("dt", "days").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.select("dt", "days", F.hll_sketch_estimate("visitors").alias("visitors"))


def active_visitors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors of the day, week and four weeks; lines that came after their day join its stored summary."""
    name = f"{fresh_name('audience')}.daily_visitors"
    ensure_audience_table(spark, name)
    parsed = parsed_log(spark, tables_dir).where("dt IS NOT NULL")
    late = F.to_date("received_at") > F.col("dt")
    add_visitors(parsed.where(~late), name)
    add_visitors(parsed.where(late), name)
    return active_visitors(spark, name)
