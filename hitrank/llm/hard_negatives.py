"""Hard negatives: vectors of another label that score almost as high as a positive.

Scores are exact inner products of whole numbers, found by table lookups in
the way of the Four Russians.  Candidates are stored as bit planes: bit k of
eight neighbouring entries makes one byte.  For each group of eight entries
there is a table with the sum of an anchor's entries over every subset of the
eight.  A byte of a plane picks its subset's sum for all anchors at once, and
the sums of the planes, each shifted by its place value, add up to the score.

Anchors are taken in blocks of bounded size.  Each block is sent to all
tasks, which go over the stored planes and keep only the best rows of each
list, so candidates are never shuffled or copied for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitrank.plans.workspace import fresh_path

# Anchors sent to the tasks at a time, on average.
BLOCK = 8192
# Anchors that share tables, and candidates scored against them at a time.
TILE = 512
# Rows that wait before the lists are cut to their best.
WAITING = 1 << 18
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
_LOWEST = np.iinfo(np.int64).min


def bit_planes(x: np.ndarray, planes: int) -> np.ndarray:
    """The lowest ``planes`` bits of whole numbers in two's complement, as (row, plane, group of eight) bytes."""
    return np.stack([np.packbits((x >> plane & 1).astype(np.uint8), axis=1, bitorder="little") for plane in range(planes)], axis=1)


def from_planes(bits: np.ndarray) -> np.ndarray:
    """The numbers of ``bit_planes``, with zeros up to a multiple of eight."""
    ones = np.unpackbits(bits, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(bits.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("rpe,p->re", ones, weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight entries and each byte, the sums of the entries at its set bits: (group, byte, anchor)."""
    sums = np.zeros((anchors.shape[1] // 8, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + anchors.T[bit::8, None]
    return sums


def scores(tables: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) and the anchors of ``tables`` (columns)."""
    top = bits.shape[1] - 1
    found = np.zeros((len(bits), tables.shape[2]), tables.dtype)
    for plane in range(top, -1, -1):
        found <<= 1
        for group, table in enumerate(tables):
            if plane == top:
                found -= table[bits[:, plane, group]]
            else:
                found += table[bits[:, plane, group]]
    return found


class BestRows:
    """The best ``keep`` rows of each of many lists: highest score first, then smallest id."""

    def __init__(self, lists: int, keep: int) -> None:
        self.keep = keep
        # A row below this can't be among the best any more.
        self.floor = np.full(lists, _LOWEST)
        self.rows = [np.zeros((3, 0), np.int64)]
        self.waiting = 0

    def add(self, of: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.rows.append(np.stack([of, score, ids]).astype(np.int64))
        self.waiting += len(of)
        if self.waiting > WAITING:
            self.cut()

    def cut(self) -> np.ndarray:
        """The best rows so far, as (list, score, id)."""
        rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = place == self.keep - 1
        self.floor[rows[0, last]] = rows[1, last]
        self.rows, self.waiting = [rows[:, place < self.keep]], 0
        return self.rows[0]


@dataclass(frozen=True)
class Anchors:
    """A block of anchors, in order of their labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def tiles(self) -> Iterator[tuple[int, np.ndarray]]:
        """Positions of up to ``TILE`` anchors of one label, with the label."""
        for run in np.split(np.arange(len(self.ids)), np.flatnonzero(np.diff(self.labels)) + 1):
            for start in range(0, len(run), TILE):
                yield self.labels[run[0]], run[start : start + TILE]

    def scored(self, batches: Iterator[pa.RecordBatch], same: bool, shape: tuple[int, int]) -> Iterator[tuple]:
        """Scores of all candidates of the same label as the anchor, or of all others.

        Yields (anchor positions, candidate ids, candidate by anchor scores).
        """
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            bits = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(ids), *shape)
            for label, tile in self.tiles():
                wanted = np.flatnonzero((labels == label) == same)
                tables = subset_sums(self.vectors[tile]) if len(wanted) else None
                for start in range(0, len(wanted), TILE):
                    part = wanted[start : start + TILE]
                    yield tile, ids[part], scores(tables, bits[part])


def _lists(best: BestRows) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column) for column in best.cut()], ["list", "score", "id"])


def _merged(rows: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("list").orderBy(F.col("score").desc(), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _positives(rows: DataFrame, anchors: Anchors, shape: tuple[int, int], keep: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(len(anchors.ids), keep)
        for tile, ids, score in anchors.scored(batches, True, shape):
            row, column = np.nonzero((score >= best.floor[tile]) & (ids[:, None] != anchors.ids[tile]))
            best.add(tile[column], score[row, column], ids[row])
        yield _lists(best)

    return _merged(rows.mapInArrow(run, "list bigint, score bigint, id bigint"), keep)


def _negatives(rows: DataFrame, anchors: Anchors, shape: tuple[int, int], low: np.ndarray, high: np.ndarray, keep: int) -> DataFrame:
    """The best rows of each list from ``low`` to ``high``; list ``i * positives + j`` is positive j of anchor i."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(low.size, keep)
        for tile, ids, score in anchors.scored(batches, False, shape):
            for positive in range(low.shape[1]):
                of = tile * low.shape[1] + positive
                least = np.maximum(low[tile, positive], best.floor[of])
                row, column = np.nonzero((score >= least) & (score <= high[tile, positive]))
                best.add(of[column], score[row, column], ids[row])
        yield _lists(best)

    return _merged(rows.mapInArrow(run, "list bigint, score bigint, id bigint"), keep)


def _read_block(rows: DataFrame, shape: tuple[int, int], number: type) -> Anchors:
    """Collect one block of anchors, about ``BLOCK`` rows."""
    found = sorted((row["label"], row["vec_id"], bytes(row["bits"])) for row in rows.select("label", "vec_id", "bits").collect())
    labels, ids, bits = zip(*found, strict=True) if found else ((), (), ())
    planes = np.frombuffer(b"".join(bits), np.uint8).reshape(len(ids), *shape)
    return Anchors(np.array(ids, np.int64), np.array(labels, np.int64), from_planes(planes).astype(number))


def _mine_block(rows: DataFrame, anchors: Anchors, shape: tuple[int, int], positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The hard negatives of one block of anchors, as ``mine`` returns them."""
    # Lists that no positive fills have no score between their limits.
    high, named = np.full((len(anchors.ids), positives), -1), np.zeros((len(anchors.ids), positives), np.int64)
    low = np.zeros_like(high)
    found = _positives(rows, anchors, shape, positives).toPandas()
    at = found["list"], found["rank"] - 1
    high[at], named[at], low[at] = found["score"], found["id"], -(-least_percent * found["score"] // 100)
    lists = pa.table({"list": np.arange(high.size), "anchor_id": np.repeat(anchors.ids, positives), "positive_id": named.ravel(), "positive_score": high.ravel()})
    best = _negatives(rows, anchors, shape, low, high, negatives)
    names = rows.sparkSession.createDataFrame(lists)
    return best.join(F.broadcast(names), "list").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and each of its first positives.

    ``table`` has ``vec_id``, ``label`` and ``vector`` (array of bigint, see
    ``whole_vectors``); ``is_anchor`` is a condition on these that says which
    rows are anchors.  A row's score is its inner product with the anchor.
    Higher scores come first, then smaller ids.  An anchor's positives are the
    first ``positives`` other rows of its label.  Its negatives for one of
    them are the first ``negatives`` rows of other labels that score at most
    as high as the positive, but at least ``least_percent`` per cent of it.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector take no part.  Of rows with the same
    id only one counts, always the same.  Shorter
    vectors go on with zeros.  Without anchors, positives or fitting negatives
    there are no rows.  Scores must fit 62 bits, else ``ValueError``.
    """
    spark = table.sparkSession
    rows = table.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "vector", is_anchor.alias("is_anchor"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null")
    most = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    size, largest = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(most), F.lit(0))).first()
    size = -(-max(size, 1) // 8) * 8
    planes = int(largest).bit_length() + 1
    if (highest := size * int(largest) << planes).bit_length() > 62:
        raise ValueError(f"entries up to {largest} in {size} dimensions give scores beyond 62 bits")
    number = np.int32 if highest.bit_length() < 31 else np.int64

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            x = np.zeros((len(lengths), size), np.int64)
            x[np.arange(size) < lengths[:, None]] = batch.column(2).flatten().to_numpy()
            bits = pa.array([row.tobytes() for row in bit_planes(x, planes)], pa.binary())
            yield pa.record_batch([batch.column(0), batch.column(1), bits, batch.column(3)], ["vec_id", "label", "bits", "is_anchor"])

    packed = rows.mapInArrow(pack, "vec_id bigint, label bigint, bits binary, is_anchor boolean")
    packed = packed.groupBy("vec_id").agg(F.min(F.struct("label", "bits", "is_anchor")).alias("row")).select("vec_id", "row.*")
    path, chosen, result = (fresh_path(spark, name) for name in ("vector-planes", "anchors", "hard-negatives"))
    packed.write.parquet(path)
    packed = spark.read.parquet(path)
    blocks = -(-packed.where("is_anchor").count() // BLOCK)
    if not blocks:
        return spark.createDataFrame([], RESULT)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    packed.where("is_anchor").withColumn("block", block).repartition("block").write.partitionBy("block").parquet(chosen)
    candidates, shape = packed.select("vec_id", "label", "bits"), (planes, size // 8)
    for at in range(blocks):
        anchors = _read_block(spark.read.parquet(chosen).where(F.col("block") == at), shape, number)
        if len(anchors.ids):
            _mine_block(candidates, anchors, shape, positives, negatives, least_percent).write.mode("append").parquet(result)
    return spark.read.schema(RESULT).parquet(result)
