"""Remove passages that an earlier document already has, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Every such string has an anchor: the smallest
hash among the short strings inside it.  Equal strings have equal anchors, so

1. anchors that only one document has are put aside;
2. around each of the others, the run of strings that share it is sent to the
   task for that anchor, where a Burrows-Wheeler transform finds equal strings
   and the first document of each.  An anchor with very many runs, such as a
   common phrase, is no group: each of its strings goes to its own;
3. the answers go back to the documents, which drop the covered bytes.

Documents travel in compressed slices.  A slice asks once for a run that many
of its documents have, so a passage in a third of all documents is a small
group everywhere.  Anchors are dealt to parts, and what a slice has to say to a
part, or a part to a slice, is one compressed row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import packed_slices, slices, utf8
from hitrank.llm.prefix_intervals import first_owners
from hitrank.plans.workspace import shared_folder

LENGTH = 50
# Bytes of the strings whose smallest hash is the anchor.
ANCHOR_BYTES = 20
SLICE_BYTES = 1 << 23
# Slices for each part of the anchors: a part then has about as many bytes of runs as so many slices have text.
SLICES_PER_PART = 4
# Bytes of runs that one transform takes.
RUN_BYTES = 1 << 20
# An anchor that occurs more often has a group for each of its strings.
MOST_RUNS = 30_000
_MIX = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 32) - 1)


def _hashes(text: bytes, size: int) -> np.ndarray:
    """A hash of each string of ``size`` bytes, from the eight-byte words that cover it."""
    padded, count = text + bytes(8), len(text) - size + 1

    def words(at: int) -> np.ndarray:
        return np.ndarray(count, "<u8", padded, at, (1,))

    if size < 8:
        found = (words(0) & np.uint64((1 << 8 * size) - 1)) * np.uint64(_MIX)
    else:
        found = words(size - 8) * np.uint64(_MIX)
        for at in range(0, size - 8, 8):
            found ^= found >> np.uint64(29)
            found += words(at)
            found *= np.uint64(_MIX)
    found ^= found >> np.uint64(32)
    return found


def anchors(text: bytes, length: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text from left to right, and where the strings of each start; the last entry is the end.

    The lower half of an anchor is the number of its part, so within a part the
    upper half is enough.  Different strings may have the same anchor; that
    only makes their group larger.
    """
    if len(text) < length:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    size = min(ANCHOR_BYTES, length)
    least, width = _hashes(text, size), 1
    window = length - size + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[starts] & ~_LOW | least[starts] % np.uint64(parts), np.append(starts, len(least))


def _press(strings: list[bytes]) -> tuple[bytes, bytes]:
    """The sizes of some byte strings, and all of them compressed together."""
    return np.array(list(map(len, strings)), np.uint32).tobytes(), pa.compress(b"".join(strings), "zstd", asbytes=True)


def _unpress(sizes: bytes, pressed: bytes) -> list[bytes]:
    ends = np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64).tolist()
    joined = pa.decompress(pressed, ends[-1], "zstd", asbytes=True)
    return [joined[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def _documents(packed: bytes) -> Iterator[tuple[int | None, bytes]]:
    rows = pa.ipc.open_stream(packed).read_all()
    for batch in slices(rows.to_batches()):
        yield from zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True)


def _order(doc_id: int | None) -> int:
    return -(1 << 63) if doc_id is None else doc_id


def _slice_documents(docs: DataFrame) -> DataFrame:
    return packed_slices(docs.select(F.col("doc_id").cast("bigint"), "text"), SLICE_BYTES).select("slice", "documents")


def _pieces(numbers: np.ndarray) -> tuple[list[int], list[tuple[int, int]]]:
    """The different numbers of a sorted array, and where each begins and ends."""
    found, starts = np.unique(numbers, return_index=True)
    return found.tolist(), list(zip(starts.tolist(), [*starts[1:].tolist(), len(numbers)], strict=True)) if len(found) else []


def _repeated_anchors(packed: DataFrame, length: int, parts: int, most_runs: int) -> DataFrame:
    """The anchors of each slice that at least two documents have, and which of them occur over ``most_runs`` times."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            own, uses = zip(*(np.unique(anchors(text, length, parts)[0], return_counts=True) for _, text in _documents(batch.column(1)[0].as_py())), strict=True)
            found, counts = np.unique(np.concatenate(own), return_counts=True)
            times, again = counts.copy(), np.concatenate(uses) - 1
            np.add.at(times, np.searchsorted(found, np.concatenate(own)[again > 0]), again[again > 0])
            part = (found & _LOW).astype(np.int64)
            order = np.argsort(part, kind="stable")
            found, counts, times = (found[order] >> np.uint64(32)).astype(np.uint32), counts[order] > 1, times[order].astype(np.uint32)
            numbers, cuts = _pieces(part[order])
            yield pa.record_batch(
                [
                    pa.array(numbers, pa.int64()),
                    pa.array([batch.column(0)[0].as_py()] * len(numbers), pa.int64()),
                    pa.array([found[a:b].tobytes() for a, b in cuts], pa.binary()),
                    pa.array([np.packbits(counts[a:b]).tobytes() for a, b in cuts], pa.binary()),
                    pa.array([times[a:b].tobytes() for a, b in cuts], pa.binary()),
                ],
                ["part", "slice", "anchors", "twice", "times"],
            )

    def repeats(rows: pa.Table) -> pa.Table:
        found = [np.frombuffer(own, np.uint32) for own in rows.column("anchors").to_pylist()]
        twice = [np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)) for own, bits in zip(found, rows.column("twice").to_pylist(), strict=True)]
        _, which, uses = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        often = np.bincount(which, np.concatenate(twice)) + uses > 1
        times = np.bincount(which, np.frombuffer(b"".join(rows.column("times").to_pylist()), np.uint32))
        cuts = np.cumsum([len(own) for own in found])[:-1]

        def marked(marks: np.ndarray) -> pa.Array:
            return pa.array([own[mark].tobytes() for own, mark in zip(found, np.split(marks[which], cuts), strict=True)], pa.binary())

        return pa.table({"slice": rows.column("slice"), "part": rows.column("part"), "anchors": marked(often), "common": marked(often & (times > most_runs))})

    spread_out = packed.mapInArrow(spread, "part bigint, slice bigint, anchors binary, twice binary, times binary")
    return spread_out.groupBy("part").applyInArrow(repeats, "slice bigint, part bigint, anchors binary, common binary")


def _runs(text: bytes, wanted: np.ndarray, common: np.ndarray, length: int, parts: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The runs of a text whose anchor is in the sorted array ``wanted``: anchors, starts and bytes.

    Where the anchor is also in ``common``, each string is a run of its own.
    """
    found, starts = anchors(text, length, parts)
    own = np.flatnonzero(_among(found, wanted))
    found, begins, ends = found[own], starts[own], starts[own + 1]
    if len(common) and (apart := _among(found, common)).any():
        sizes = np.where(apart, ends - begins, 1)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ends = np.where(np.repeat(apart, sizes), np.repeat(begins, sizes) + place + 1, np.repeat(ends, sizes))
        found, begins = np.repeat(found, sizes), np.repeat(begins, sizes) + place
    return found, begins, [text[a:b] for a, b in zip(begins.tolist(), (ends + length - 1).tolist(), strict=True)]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.searchsorted(known, values).clip(max=len(known) - 1)] == values


def _run_key(run: bytes) -> int:
    return xxhash.xxh64_intdigest(run) - (1 << 63)


def _joined(known: pa.Table, name: str) -> np.ndarray:
    """The anchors in a column of upper halves, one row for each part."""
    parts = zip(known.column("part").to_pylist(), known.column(name).to_pylist(), strict=True)
    found = [np.frombuffer(own, np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(part) for part, own in parts]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


_ASKED = "part bigint, slice bigint, anchors binary, common binary, first binary, last binary, sizes binary, runs binary"
_TOLD = "slice bigint, anchors binary, common binary, run_keys binary, sizes binary, firsts binary"


def _ask(packed: DataFrame, repeated: DataFrame, length: int, parts: int) -> DataFrame:
    """Each different run of a slice once, with the first and last document that has it."""

    def ask(documents: pa.Table, known: pa.Table) -> pa.Table:
        wanted, common, runs = _joined(known, "anchors"), _joined(known, "common"), {}
        for rows in documents.column("documents").to_pylist():
            for doc_id, text in _documents(rows):
                order = _order(doc_id)
                found, _, own = _runs(text, wanted, common, length, parts)
                for anchor, run in zip(found.tolist(), own, strict=True):
                    _, first, last = runs.get(run, (0, order, order))
                    runs[run] = anchor, min(first, order), max(last, order)
        found, first, last = (np.array([own[i] for own in runs.values()], kind) for i, kind in enumerate((np.uint64, np.int64, np.int64)))
        apart, texts = _among(found, common), list(runs)
        part = (found & _LOW).astype(np.int64)
        part[apart] = [_run_key(texts[i]) % parts for i in np.flatnonzero(apart).tolist()]
        order = np.argsort(part, kind="stable")
        numbers, cuts = _pieces(part[order])
        number = documents.column("slice")[0].as_py() if documents.num_rows else 0
        rows = []
        for own_part, (a, b) in zip(numbers, cuts, strict=True):
            own = order[a:b]
            columns = (column[own].tobytes() for column in (found, apart, first, last))
            rows.append((own_part, number, *columns, *_press([texts[i] for i in own.tolist()])))
        return _table(rows, _ASKED)

    return packed.groupBy("slice").cogroup(repeated.groupBy("slice")).applyInArrow(ask, _ASKED)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows as a table of whole numbers and byte strings, as the Spark schema says."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.table([pa.array(column, pa.int64() if kind == "bigint" else pa.binary()) for column, kind in zip(columns, kinds, strict=True)], list(names))


def _numbers(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)


def _answer(asked: DataFrame, length: int) -> DataFrame:
    """For runs with a string that an earlier document has: the first document of each string."""

    def search(texts: list[bytes], group: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[list[int], list[bytes]]:
        different: dict[bytes, int] = {}
        which = np.array([different.setdefault(text, len(different)) for text in texts])
        owners = np.full(len(different), np.iinfo(np.int64).max)
        np.minimum.at(owners, which, first)
        # The only run of a group has its strings to itself, so there is nothing to search for.
        groups = np.empty(len(different), np.int64)
        groups[which] = group
        _, of, runs = np.unique(groups, return_inverse=True, return_counts=True)
        found = [np.full(len(text) - length + 1, owner) for text, owner in zip(different, owners, strict=True)]
        shared, unique = np.flatnonzero(runs[of] > 1), list(different)
        if len(shared):
            for i, own in zip(shared.tolist(), first_owners([unique[i] for i in shared.tolist()], owners[shared], length), strict=True):
                found[i] = own
        told = [i for i, own in enumerate(which.tolist()) if found[own].min() < last[i]]
        return told, [found[which[i]].tobytes() for i in told]

    def answer(rows: pa.Table) -> pa.Table:
        texts = [run for row in zip(rows.column("sizes").to_pylist(), rows.column("runs").to_pylist(), strict=True) for run in _unpress(*row)]
        found, apart, first, last = (_numbers(rows, name, kind) for name, kind in (("anchors", np.uint64), ("common", bool), ("first", np.int64), ("last", np.int64)))
        of = np.repeat(rows.column("slice").to_numpy(), [len(own) // 8 for own in rows.column("anchors").to_pylist()])
        group = found.view(np.int64).copy()
        group[apart] = [_run_key(texts[i]) for i in np.flatnonzero(apart).tolist()]
        order = np.argsort(group, kind="stable")
        ends = np.flatnonzero(np.append(group[order][1:] != group[order][:-1], True)) + 1
        size = np.cumsum([len(texts[i]) for i in order.tolist()])[ends - 1]
        told, firsts, start, done = [], [], 0, 0
        while start < len(order):
            # Whole groups, until they have enough bytes.
            last_group = min(int(np.searchsorted(size, done + RUN_BYTES)), len(ends) - 1)
            own = order[start : ends[last_group]]
            places, answers = search([texts[i] for i in own.tolist()], group[own], first[own], last[own])
            told.append(own[places] if places else own[:0])
            firsts += answers
            start, done = ends[last_group], size[last_group]
        told = np.concatenate(told)
        turn = np.argsort(of[told], kind="stable")
        numbers, cuts = _pieces(of[told][turn])
        out = []
        for number, (a, b) in zip(numbers, cuts, strict=True):
            own = told[turn[a:b]]
            keys = np.array([_run_key(texts[i]) for i in own.tolist()], np.int64)
            out.append((number, found[own].tobytes(), apart[own].tobytes(), keys.tobytes(), *_press([firsts[i] for i in turn[a:b].tolist()])))
        return _table(out, _TOLD)

    return asked.groupBy("part").applyInArrow(answer, _TOLD)


def _cut(packed: DataFrame, answers: DataFrame, length: int, parts: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(documents: pa.Table, told: pa.Table) -> pa.Table:
        found, keys = _numbers(told, "anchors", np.uint64), _numbers(told, "run_keys", np.int64).tolist()
        wanted, common = np.unique(found), np.unique(found[_numbers(told, "common", bool)])
        answered = (own for row in zip(told.column("sizes").to_pylist(), told.column("firsts").to_pylist(), strict=True) for own in _unpress(*row))
        firsts = dict(zip(keys, answered, strict=True))
        rows = []
        for packed_rows in documents.column("documents").to_pylist():
            for doc_id, text in _documents(packed_rows):
                _, starts, runs = _runs(text, wanted, common, length, parts)
                edges = np.zeros(len(text) + 1, np.int64)
                known = [(start, own) for start, run in zip(starts.tolist(), runs, strict=True) if (own := firsts.get(_run_key(run)))]
                if known:
                    sizes = np.array([len(own) // 8 for _, own in known])
                    places = np.repeat(np.array([start for start, _ in known]) - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    places = places[np.frombuffer(b"".join(own for _, own in known), np.int64) < _order(doc_id)]
                    edges[places] += 1
                    edges[places + length] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                rows.append((doc_id, len(text), int(gone.sum()), spans, kept))
        return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)] if rows else [pa.array([], field.type) for field in schema], schema=schema)

    columns = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return packed.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(cut, columns)


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH, most_runs: int = MOST_RUNS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left.

    A null text is empty.  A null ``doc_id`` comes before all others.  Rows
    with the same ``doc_id`` take nothing from each other.  What goes is
    judged on the whole texts, not on what others have left, and ``kept`` may
    end inside a letter.
    """
    if length < 1:
        raise ValueError(f"length must be at least 1, got {length}")
    shared_folder(docs.sparkSession)
    packed = _slice_documents(docs).checkpoint()
    parts = packed.count() // SLICES_PER_PART + 1
    repeated = _repeated_anchors(packed, length, parts, most_runs)
    return _cut(packed, _answer(_ask(packed, repeated, length, parts), length), length, parts)
