"""Connected groups of linked ids, found by Spark joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.plans.workspace import shared_folder


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left[i]`` and ``right[i]`` for all i, in place.

    ``labels[x]`` is the smallest member of the group of x, before and after.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Group ids that links connect, directly or through others.

    ``links`` has two bigint columns ``a`` and ``b``.  Returns ``id`` and
    ``component``, the smallest id of the group, for every id linked to
    another one; nulls and links of an id with itself say nothing and are
    ignored.  No links give no rows.

    Two steps alternate until nothing changes: every id hands the larger ids
    next to it its own smallest neighbour, then every id hands its smaller
    neighbours the smallest of them.  Each group ends as a star around its
    smallest id after a number of rounds that grows with the logarithm of
    its width.  Every round cuts its lineage with a checkpoint, so a lost
    executor never costs more than one round.
    """
    shared_folder(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    now = links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    before, state = None, _state(now)
    while state != before and state[0]:
        ends = now.unionAll(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = ends.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("nearest"))
        wide = now.join(nearest, "lo").select("hi", F.least("lo", "nearest").alias("lo")).distinct()
        least = wide.groupBy("hi").agg(F.min("lo").alias("least"))
        moved = wide.join(least, "hi").where(F.col("lo") != F.col("least"))
        now = (
            moved.select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
            .unionAll(least.select("hi", F.col("least").alias("lo")))
            .distinct()
            .checkpoint()
        )
        before, state = state, _state(now)
    return now.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionAll(
        now.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    )
