"""Daily hit counts and dense top-N rankings of request columns.

Rankings are in long format: one row per ``(dt, sort_col, value)`` with its
hit ``count`` and dense rank ``rnk`` (1 = most hits).  Ties share a rank and
all of them are kept, so a day may hold more than N rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitrank import RANKING_COLUMNS, REQUEST_COLUMNS


# Most values of a day share a count of 1; that many tasks share such a count.
COUNT_PARTS = 64


def check_keys(keys: Sequence[str] | str) -> list[str]:
    """Normalise ranking keys to a non-empty list of request column names."""
    names = [keys] if isinstance(keys, str) else list(keys)
    if not names:
        raise ValueError("at least one request column is needed to rank")
    for name in names:
        if name == "dt":
            raise ValueError("dt is the day of the ranking and cannot be ranked itself")
        if name not in REQUEST_COLUMNS:
            raise ValueError(f"unknown request column {name!r}; expected one of {REQUEST_COLUMNS}")
    if len(set(names)) != len(names):
        raise ValueError(f"request columns repeat in {names}")
    return names


def tagged_values(valid: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """``(dt, sort_col, value)``: one row per valid request and ranked column.

    Several columns share one scan: the unpivot is a row expansion, so the
    following count needs a single shuffle for all of them.
    """
    names = check_keys(keys)
    cast = valid.select("dt", *[F.col(k).cast("string").alias(k) for k in names])
    return cast.unpivot("dt", names, "sort_col", "value")


def tag_dimension(valid: DataFrame, keys: Sequence[str] | str = ("visitor", "url")) -> DataFrame:
    """Hit counts per ``(sort_col, dt, value)`` for several request columns, uncut.

    Counting is a partial (map-side) then final hash aggregate, so a hot value
    is collapsed in every task before the shuffle.
    """
    return (
        tagged_values(valid, keys)
        .groupBy("sort_col", "dt", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_hits(valid: DataFrame, key: str = "url") -> DataFrame:
    """``(value, dt, count)``: hits per value of one request column per day."""
    check_keys(key)
    return (
        valid.groupBy(F.col(key).cast("string").alias("value"), "dt")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def count_levels(tallies: DataFrame, n: int | None = None) -> DataFrame:
    """Dense rank of every distinct count within ``(dt, sort_col)``.

    ``tallies`` holds ``dt, sort_col, value, count``.  Only distinct counts are
    ranked, and a day with H hits has fewer than sqrt(2H) of them, so each
    window task stays small however many values a day has.  With ``n`` only
    ranks 1..n are kept; Spark then limits each window group before its shuffle.
    """
    levels = tallies.select("dt", "sort_col", "count").distinct()
    order = Window.partitionBy("dt", "sort_col").orderBy(F.col("count").desc())
    ranked = levels.withColumn("rnk", F.dense_rank().over(order))
    if n is not None:
        ranked = ranked.where(F.col("rnk") <= F.lit(n))
    return ranked


def part_of_value() -> Column:
    """The part, of ``COUNT_PARTS``, in which a value meets what it shares with many others, such as the rank of its count."""
    return F.pmod(F.xxhash64("value"), F.lit(COUNT_PARTS)).cast("int")


def every_part() -> Column:
    """One row for each part, so that every part has all ranks."""
    return F.explode(F.sequence(F.lit(0), F.lit(COUNT_PARTS - 1)))


def rank_tallies(tallies: DataFrame, n: int | None = None) -> DataFrame:
    """Attach dense ranks to daily tallies, keeping ranks 1..n (all when ``n`` is None).

    ``tallies`` holds ``dt, sort_col, value, count``.  With ``n`` a dense-rank
    window over ``(dt, sort_col)`` is filtered at ``rnk <= n``; Spark plans it as
    a group limit on both sides of the shuffle, so each task keeps only its
    local top n counts (with ties) before rows move, and a day's final task sees
    little more than the rows it returns.  Without ``n`` every row is kept, and
    sorting all values of a day in one task would not scale; instead the
    distinct counts are ranked (``count_levels``) and joined back on
    ``(dt, sort_col, count)``, in parts because most values share a few counts.
    """
    if n is not None:
        if n <= 0:
            return tallies.where(F.lit(False)).select(
                "count", "value", F.lit(0).cast("int").alias("rnk"), "dt", "sort_col"
            )
        order = Window.partitionBy("dt", "sort_col").orderBy(F.col("count").desc())
        ranked = tallies.withColumn("rnk", F.dense_rank().over(order))
        return ranked.where(F.col("rnk") <= F.lit(n)).select(*RANKING_COLUMNS)
    levels = count_levels(tallies).select(
        F.col("dt").alias("_dt"), F.col("sort_col").alias("_sc"), F.col("count").alias("_c"), "rnk", every_part().alias("_part")
    )
    # Null-safe keys keep the optimizer from adding not-null filters under one
    # side only, so both sides share the same tally exchange and the input is
    # scanned and parsed once.
    on = (
        tallies["dt"].eqNullSafe(levels["_dt"])
        & tallies["sort_col"].eqNullSafe(levels["_sc"])
        & tallies["count"].eqNullSafe(levels["_c"])
        & (part_of_value() == levels["_part"])
    )
    return tallies.join(levels, on).select(*RANKING_COLUMNS)


def daily_top_n(valid: DataFrame, keys: Sequence[str] | str, n: int) -> DataFrame:
    """Top n values per day of each request column in ``keys``, ties kept."""
    return rank_tallies(tag_dimension(valid, keys), n)


def daily_dense_rank(valid: DataFrame, key: str = "visitor") -> DataFrame:
    """Every value of ``key`` per day with its dense rank by hits, nothing cut."""
    return rank_tallies(tag_dimension(valid, [key]), None)


def top_visitors(valid: DataFrame, n: int = 3) -> DataFrame:
    """Top n visitors per day."""
    return daily_top_n(valid, "visitor", n)


def top_urls(valid: DataFrame, n: int = 3) -> DataFrame:
    """Top n URLs per day."""
    return daily_top_n(valid, "url", n)


def union_rankings(*rankings: DataFrame) -> DataFrame:
    """Bag union of rankings, in table column order ``count, value, rnk, dt, sort_col``."""
    if not rankings:
        raise ValueError("nothing to stack")
    first, *rest = [r.select(*RANKING_COLUMNS) for r in rankings]
    for other in rest:
        first = first.unionByName(other)
    return first
