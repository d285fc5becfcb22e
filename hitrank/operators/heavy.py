"""Daily heavy hitters with deterministic error bounds.

A value is a heavy hitter of a day when it has at least ``share`` of the day's
valid hits.  Counts come from Spark's hash aggregate, which spills to disk and
so runs in bounded memory per task; they are exact, which meets any error
bound, and the day totals come from the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.operators.ranking import check_keys


def daily_heavy_hitters(valid: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """``(dt, value, est_count)`` for values holding at least ``share`` of the day's hits.

    Per-value counts are aggregated first (partial then final, so a hot value
    is collapsed before the shuffle).  Day totals are summed from those counts
    and broadcast back: there is one total per calendar day, at most about
    3.65 million even for bogus dates across years 1 to 9999, so the broadcast
    side has a fixed bound and the large side is never shuffled by day.
    """
    check_keys(key)
    counts = valid.groupBy("dt", F.col(key).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("est_count")
    )
    totals = counts.groupBy("dt").agg(F.sum("est_count").alias("_total"))
    joined = counts.join(F.broadcast(totals), "dt")
    return joined.where(F.col("est_count") >= F.lit(share) * F.col("_total")).select(
        "dt", "value", "est_count"
    )
