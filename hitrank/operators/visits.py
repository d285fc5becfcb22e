"""Who comes to the site: the daily audience, and the visits behind a visitor's requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A log time's clock and offset: a day without a colon, then :HH:MM:SS, one space and +HHMM or -HHMM.
CLOCK_PATTERN = r"\A[^:]*:([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) ([+-])([01][0-9]|2[0-3])([0-5][0-9])\z"


def daily_audience(valid: DataFrame) -> DataFrame:
    """``dt, visitors, new_visitors``: different visitors of each day, and those never seen on an earlier day.

    Both counts start from the same distinct (visitor, day) pairs, so the
    log is read once and no task holds the visitors of a whole day.
    """
    pairs = valid.groupBy("visitor", "dt").agg(F.lit(1).alias("seen"))
    first = pairs.groupBy("visitor").agg(F.min("dt").alias("dt"))
    marks = pairs.select("dt", F.lit(1).alias("seen"), F.lit(0).alias("new"))
    marks = marks.unionAll(first.select("dt", F.lit(0), F.lit(1)))
    return marks.groupBy("dt").agg(F.sum("seen").alias("visitors"), F.sum("new").alias("new_visitors"))


def _utc_seconds() -> Column:
    """Seconds from 1970 to a request in UTC, or null when its time text has no readable clock."""
    part = [F.regexp_extract("d_time", CLOCK_PATTERN, i).try_cast("bigint") for i in (1, 2, 3, 5, 6)]
    hours, minutes, seconds, offset_hours, offset_minutes = part
    offset = offset_hours * 3600 + offset_minutes * 60
    ahead = F.regexp_extract("d_time", CLOCK_PATTERN, 4) == "+"
    clock = hours * 3600 + minutes * 60 + seconds
    return F.unix_date("dt").cast("bigint") * 86400 + clock - F.when(ahead, offset).otherwise(-offset)


def _instant(seconds: Column) -> Column:
    """``seconds`` since 1970 as a timestamp without a zone, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("timestamp_ntz")
    return day + F.make_dt_interval(secs=F.pmod(seconds, F.lit(86400)))


def visitor_sessions(valid: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``visitor, started_at, ended_at, hits``: requests at most ``gap_seconds`` apart form one visit.

    Times are in UTC.  Requests without a readable clock and offset are left out.

    Time is first cut into slots of ``gap_seconds`` + 1 seconds.  Two requests
    of one visitor in the same slot always belong to the same visit, so each
    slot becomes one row before anything is shuffled.  A crawler with
    millions of requests a day then counts 48 rows a day, and the window that
    joins neighbouring slots into visits stays small for every visitor.
    """
    if gap_seconds < 0:
        raise ValueError(f"the gap between visits can't be negative, got {gap_seconds}")
    timed = valid.select("visitor", _utc_seconds().alias("at")).where("at IS NOT NULL")
    slots = timed.groupBy("visitor", F.floor(F.col("at") / (gap_seconds + 1)).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("hits")
    )
    order = Window.partitionBy("visitor").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(order)
    marked = slots.withColumn("starts", F.when(pause <= gap_seconds, 0).otherwise(1))
    visits = marked.withColumn("visit", F.sum("starts").over(order)).groupBy("visitor", "visit")
    found = visits.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"))
    return found.select("visitor", _instant(F.col("first")).alias("started_at"), _instant(F.col("last")).alias("ended_at"), "hits")
