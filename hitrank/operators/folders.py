"""Which folders of a site draw its traffic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folder(path: Column, depth: Column) -> Column:
    """The first ``depth`` slashes of ``path`` with all text before them; empty for depth 0."""
    return F.when(depth > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/"))).otherwise("")


def busy_url_folders(valid: DataFrame, share: float | str = 0.01) -> DataFrame:
    """``dt, folder, hits, own_hits`` of every folder with at least ``share`` of a day's requests.

    A folder is any start of a URL's path (its text before the first ``?``)
    that ends in a slash.  ``own_hits`` are its hits outside the listed
    folders within it.

    Requests are counted per innermost folder first; only those counts are
    then given to the folders around them.  The empty start of every path
    gathers the day's total in the same pass.
    """
    path = F.substring_index("url", "?", 1)
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    inner = valid.select("dt", slashes.alias("depth"), _folder(path, slashes).alias("path"))
    inner = inner.groupBy("dt", "depth", "path").agg(F.count(F.lit(1)).alias("hits"))
    around = inner.select("dt", "path", "hits", F.explode(F.sequence(F.lit(0), "depth")).alias("level"))
    counts = around.groupBy("dt", _folder(F.col("path"), F.col("level")).alias("folder")).agg(F.sum("hits").alias("hits"))
    # One total for each calendar day, so this side stays small for any log.
    totals = counts.groupBy("dt").agg(F.max(F.when(F.col("folder") == "", F.col("hits"))).alias("total"))
    enough = F.col("hits") >= F.lit(Decimal(str(share))) * F.col("total")
    listed = counts.join(F.broadcast(totals), "dt").where(enough & (F.col("folder") != ""))
    # Every folder around a listed one is listed too, so hits move up by one level only.
    parent = F.regexp_extract("folder", r"(?s)\A(.*/)[^/]*/\z", 1)
    moves = F.array(
        F.struct(F.col("folder"), F.col("hits"), F.col("hits").alias("own_hits")),
        F.struct(parent.alias("folder"), F.lit(0).cast("bigint").alias("hits"), (-F.col("hits")).alias("own_hits")),
    )
    moved = listed.select("dt", F.inline(moves)).where("folder != ''")
    return moved.groupBy("dt", "folder").agg(F.sum("hits").alias("hits"), F.sum("own_hits").alias("own_hits"))
