"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

# Rows turned into Python objects at a time, so that a batch of long texts
# never has two full copies in a worker.
SLICE_ROWS = 256


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; a null is an empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


def pack(rows: pa.Table) -> bytes:
    """A table as compressed bytes, which ``pa.ipc.open_stream`` reads."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def packed_slices(docs: DataFrame, slice_bytes: int) -> DataFrame:
    """``docs``, whose second column is the text, as packed ``documents`` with about ``slice_bytes`` of text each.

    ``slice`` is a hash of the packed rows, so slices with the same rows share it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            rows = pack(pa.Table.from_batches(held))
            columns = [pa.array([xxhash.xxh64_intdigest(rows) >> 1]), pa.array([size], pa.int64()), pa.array([rows], pa.binary())]
            return pa.record_batch(columns, ["slice", "n_bytes", "documents"])

        for batch in slices(batches, 64):
            held.append(batch)
            size += sum(map(len, utf8(batch.column(1))))
            if size >= slice_bytes:
                yield packed()
                held, size = [], 0
        if held:
            yield packed()

    return docs.mapInArrow(run, "slice bigint, n_bytes bigint, documents binary")
