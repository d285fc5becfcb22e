"""Pairs of 64-bit fingerprints that differ in few bits, shared among Spark tasks.

Two fingerprints within ``max_bits`` bits agree in at least one of
``max_bits + 1`` blocks.  So each fingerprint goes to one group for each block,
and only groups are searched: by a walk over pairs of nodes of their binary
trie, which drops a pair of nodes once their paths differ in too many bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64
# Node pairs held as arrays at a time.
PAIRS_AT_ONCE = 1 << 20
# A group with more fingerprints is dealt to several tasks.
GROUP_ROWS = 20_000
GROUP_KEYS = ("turn", "node", "one", "two")


def deal_groups(values: DataFrame, max_bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``values`` once for each block, with the keys of its group, sorted within it.

    The column ``fingerprint`` becomes ``value``, rotated by ``turn`` bits so
    that the group's block comes first; others stay.  A group with more than
    ``group_rows`` rows is cut into parts, and every two parts make a group of
    their own, so no task has to hold a large one.
    """
    if not 0 <= max_bits < BITS:
        raise ValueError(f"max_bits must be from 0 to {BITS - 1}, got {max_bits}")
    width, more = BITS // (max_bits + 1), [name for name in values.columns if name != "fingerprint"]

    def turned(turn: int):
        value = F.col("fingerprint")
        return value if not turn else F.shiftleft(value, turn).bitwiseOR(F.shiftrightunsigned(value, BITS - turn))

    blocks = F.array(*(F.struct(F.lit(i * width).alias("turn"), turned(i * width).alias("value")) for i in range(max_bits + 1)))
    rows = values.select(F.explode(blocks).alias("row"), *more)
    rows = rows.select("row.turn", F.shiftright("row.value", BITS - width).alias("node"), "row.value", *more)
    hot = rows.groupBy("turn", "node").count().where(F.col("count") > group_rows)
    hot = hot.select("turn", "node", F.ceil(F.col("count") / group_rows).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    return (
        rows.join(hot, ["turn", "node"], "left")
        .withColumn("part", F.pmod(F.xxhash64("value", *more), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("turn", "node", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "value", *more)
        .repartition(*GROUP_KEYS)
        .sortWithinPartitions(*GROUP_KEYS, "value")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], names: tuple[str, ...] = GROUP_KEYS) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows sorted by the columns ``names`` as (rows, starts, ends) of their groups, cut only where a group begins."""
    held: pa.Table | None = None
    for batch in batches:
        fresh = pa.Table.from_batches([batch])
        held = fresh if held is None else pa.concat_tables([held, fresh])
        keys = np.stack([held.column(name).to_numpy().astype(np.int64) for name in names])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if len(cuts):
            bounds = np.concatenate([[0], cuts])
            yield held.slice(0, cuts[-1]), bounds[:-1], bounds[1:]
            held = held.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held, np.array([0]), np.array([held.num_rows])


def _equal_leaves(a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs between the rows of two leaves, or within one."""
    for i, i_end, j, j_end in zip(a.tolist(), a_end.tolist(), b.tolist(), b_end.tolist(), strict=True):
        for left in range(i, i_end):
            right = np.arange(left + 1 if i == j else j, j_end)
            yield np.full(len(right), left), right


def close_pairs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``max_bits`` bits, among the values of one range.

    ``values`` (uint64) is sorted in each range ``starts[i]:ends[i]``, which is
    the root of one trie.  Equal values are a pair too.
    """
    ones: dict[int, np.ndarray] = {}

    def split(low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
        if depth not in ones:
            bit = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        return high - (ones[depth][high] - ones[depth][low])

    roots = np.stack([starts, ends, starts, ends, np.zeros_like(starts)])
    stack = [(0, roots[:, ends - starts > 1])]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():
            left, right = a[leaves], b[leaves]
            near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
            yield left[near], right[near]
            a, a_end, b, b_end, differ = pairs[:, ~leaves]
        if depth == BITS:
            yield from _equal_leaves(a, a_end, b, b_end)
            continue
        if not len(a):
            continue
        a_mid, b_mid, other = split(a, a_end, depth), split(b, b_end, depth), a != b
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, other],
            ],
            axis=1,
        )
        a, a_end, b, b_end, differ = below
        alive = (a < a_end) & (b < b_end) & (differ <= max_bits) & ((a != b) | (a_end - a > 1))
        stack.append((depth + 1, below[:, alive]))
