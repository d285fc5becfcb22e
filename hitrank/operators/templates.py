"""What malformed lines have in common."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.operators.ranking import every_part, part_of_value


def malformed_line_templates(malformed: DataFrame, share: float | str = 0.2) -> DataFrame:
    """``template, lines, example`` of the lines ``str``: their common words, with ``*`` for all others.

    Lines with the same number of words (pieces between single spaces) are
    compared with each other.  A word stays when at least ``share`` of these
    lines have it at the same place.  ``example`` is the first line in
    code-point order.

    Equal lines are counted once with their copies.  Most faulty lines have
    one of a few lengths, so what a length's lines share meets them in many
    tasks.
    """
    bad = malformed.groupBy(F.col("str").alias("value")).agg(F.count(F.lit(1)).alias("copies"))
    bad = bad.withColumn("words", F.split("value", " ", -1)).withColumn("size", F.size("words"))
    at_place = bad.select("size", "copies", F.posexplode("words").alias("place", "value"))
    at_place = at_place.groupBy("size", "place", "value").agg(F.sum("copies").alias("copies"))
    totals = bad.groupBy("size").agg(F.sum("copies").alias("total")).withColumn("part", every_part())
    placed = at_place.withColumn("part", part_of_value()).join(totals, ["size", "part"])
    common = F.when(F.col("copies") >= F.lit(Decimal(str(share))) * F.col("total"), F.col("value"))
    # At most 1 / share words are common at one place; a list is kept for every place, also an empty one.
    kept = placed.groupBy("size", "place").agg(F.collect_list(common).alias("common"))
    kept = kept.groupBy("size").agg(F.array_sort(F.collect_list(F.struct("place", "common"))).alias("kept"))
    lines = bad.withColumn("part", part_of_value()).join(kept.withColumn("part", every_part()), ["size", "part"])
    word = F.transform("words", lambda w, i: F.when(F.array_contains(F.col("kept")[i]["common"], w), w).otherwise("*"))
    return lines.groupBy(F.array_join(word, " ").alias("template")).agg(
        F.sum("copies").alias("lines"), F.min("value").alias("example")
    )
