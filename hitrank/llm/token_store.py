"""Token ids of a collection in binary blocks, with document boundaries in Elias-Fano form.

The store is a folder of Parquet files, so it can lie in any file system that
Spark writes to, and a lost or repeated task leaves no half-written file.
Each row is a block of whole documents in order of ``doc_id``:

* ``shard``, ``block``: the order of the blocks;
* ``before``: ids in earlier blocks of the shard;
* ``doc_ids``: the documents of the block;
* ``ids``: their ids one after another, as little-endian unsigned 32-bit integers;
* ``low_bits``, ``low``, ``high``: where each document ends, in Elias-Fano form.

An end is split in two.  Its ``low_bits`` lowest bits stand side by side in
``low``.  The rest is in ``high``, a row of bits in which the i-th 1 (counted
from 0) is at position ``rest + i``.  That takes about two bits and
``log2(ids / documents)`` for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitrank.llm.batches import slices
from hitrank.llm.pieces import ChunkEncoder, Vocabulary, share_file

# A block is closed once it holds this many ids; a longer document has its own.
BLOCK_IDS = 1 << 20
_BLOCK = "shard int, block int, before bigint, doc_ids array<bigint>, ids binary, low_bits int, low binary, high binary"


class _LibraryEncoder(ChunkEncoder):
    def __init__(self, spec: str) -> None:
        super().__init__(Vocabulary.parse(spec))
        self.model = Tokenizer.from_str(spec).model

    def piece(self, piece: str) -> list[int]:
        return [token.id for token in self.model.tokenize(self.spelled(piece))]


@lru_cache(1)
def _encoder(spec: str) -> _LibraryEncoder:
    return _LibraryEncoder(spec)


class EliasFano:
    """A sequence of integers that never falls, in near-minimal space, with access by position."""

    def __init__(self, low_bits: int, low: bytes, high: bytes) -> None:
        self.low_bits, self.low, self.high = low_bits, low, high
        # For select: how many ones stand before each byte of the upper part.
        upper = np.frombuffer(high, np.uint8)
        self._ones = np.concatenate([[0], np.cumsum(np.bitwise_count(upper), dtype=np.int64)])

    @classmethod
    def pack(cls, values: np.ndarray) -> EliasFano:
        """Pack ``values``, which start at 0 or more and never fall."""
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, b"", b"")
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(int(values[-1] >> low_bits) + len(values), np.uint8)
        high[(values >> low_bits) + np.arange(len(values))] = 1
        return cls(low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes())

    def __len__(self) -> int:
        return int(self._ones[-1])

    def select(self, positions: np.ndarray) -> np.ndarray:
        """The values at ``positions``."""
        positions = np.asarray(positions, np.int64)
        upper, low = np.frombuffer(self.high, np.uint8), np.frombuffer(self.low, np.uint8)
        byte = np.searchsorted(self._ones, positions, side="right") - 1
        ranks = np.cumsum(np.unpackbits(upper[byte, None], axis=1, bitorder="little"), axis=1)
        inside = (ranks <= (positions - self._ones[byte])[:, None]).sum(axis=1)
        bits = positions[:, None] * self.low_bits + np.arange(self.low_bits)
        rest = ((low[bits >> 3] >> (bits & 7)) & 1).astype(np.int64) << np.arange(self.low_bits)
        return ((byte * 8 + inside - positions) << self.low_bits) | rest.sum(axis=1, dtype=np.int64)


def write_tokens(docs: DataFrame, vocabulary_path: str, path: str, end_id: int = 1, block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text, end it with ``end_id`` and write the store to the new folder ``path``.

    Rows go to shards by ranges of ``doc_id``, nulls first; rows with the
    same ``doc_id`` stand in order of their texts.  A null or blank text is
    stored as its end id alone.  Other columns are ignored.  No documents
    give a store without blocks.
    """
    spec = share_file(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(spec.value), np.array([end_id], "<u4").tobytes()
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        names, packed, held = [], [], 0

        def block() -> pa.RecordBatch:
            ends = EliasFano.pack(np.cumsum([len(ids) // 4 for ids in packed]))
            row = {"shard": shard, "block": number, "before": before, "doc_ids": names, "ids": b"".join(packed)}
            row |= {"low_bits": ends.low_bits, "low": ends.low, "high": ends.high}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in slices(batches):
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                names.append(name)
                packed.append(encoder.encode(text or "") + end)
                held += len(packed[-1]) // 4
                if held >= block_ids:
                    yield block()
                    number, before = number + 1, before + held
                    names, packed, held = [], [], 0
        if names:
            yield block()

    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _BLOCK).write.parquet(path)


_ARROW = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
    + [("ids", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary())]
)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before it in the whole
    store; ``ids`` are the document's ids as the store has them.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One number for each shard, of which there are as many as writing tasks.
    sizes = blocks.groupBy("shard").agg(F.max(F.col("before") + F.length("ids") / 4).cast("bigint")).orderBy("shard").collect()
    starts = dict(zip([row[0] for row in sizes], accumulate([0] + [row[1] for row in sizes]), strict=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            ends = EliasFano(row["low_bits"], row["low"], row["high"])
            stops = ends.select(np.arange(len(ends)))
            begins = np.concatenate([[0], stops[:-1]])
            ids = [row["ids"][4 * a : 4 * b] for a, b in zip(begins.tolist(), stops.tolist(), strict=True)]
            yield pa.record_batch(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(begins + starts[row["shard"]] + row["before"]),
                    pa.array(stops - begins),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    return blocks.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
