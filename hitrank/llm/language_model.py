"""Score documents by how much more they look like target texts than like others.

Two models count words and pairs of neighbouring words over one shared
vocabulary: one in the target documents, one in as many others.  Each gives
every word of a text a loss, given the one before it.  The mean difference of
the two losses is the score; the lower it is, the more the text looks like the
target.

A document that a model was made from is taken out of its counts before it is
scored, or its own words would speak for it.

A small model is sent to every task.  A large one is never in one place: each
slice of documents sends its different grams to parts of the model and gets
their counts back, so texts and grams move once for a whole slice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import packed_slices, slices
from hitrank.plans.workspace import shared_folder

# Runs of letters and digits; other signs, and those of scripts without spaces, stand alone.
WORD = re.compile(r"[^\W\u2e80-\u9fff]+|\S")
# How often each word counts as seen before any text is read, and the weight of word counts beside those after a word.
PRIOR, WORD_WEIGHT = 0.5, 2.0
# Words and pairs seen less often in both models together are left out of them.
LEAST = 2
# A model that may have more rows is not sent to every task.
BROADCAST_ROWS = 12_000_000
# Text that is counted and scored at a time, and slices of it for each part of a large model.
SLICE_BYTES, SLICES_PER_PART = 1 << 23, 4
BROADCAST_IDS = 2_000_000
_MODEL = "gram bigint, target bigint, background bigint"
_SCORES = "doc_id bigint, n_words bigint, target_loss double, background_loss double"
_SCORE_NAMES = ["doc_id", "n_words", "target_loss", "background_loss"]
_ASKED = "part bigint, slice bigint, n bigint, grams binary, target binary, background binary"
_ASKED_NAMES = ["part", "slice", "n", "grams", "target", "background"]
_TOLD = "part bigint, slice bigint, n bigint, target binary, background binary, totals array<bigint>"
_TOLD_NAMES = ["part", "slice", "n", "target", "background", "totals"]


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of all texts in a row: its hash, that of it after the word before, and the number of its text.

    Letters count in lower case.  Hashes of words are even and those of pairs
    odd; the first word of a text has 0 in place of a pair.
    """
    ids: dict[str, int] = {}
    places, sizes = [], []
    for text in texts:
        words = WORD.findall(text.lower())
        places += [ids.setdefault(word, len(ids)) for word in words]
        sizes.append(len(words))
    hashes = np.array([xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) for word in ids], np.uint64)
    of = np.repeat(np.arange(len(texts)), sizes)
    words = hashes[np.array(places, np.int64)] & ~np.uint64(1)
    pairs = np.zeros(len(words), np.uint64)
    mixed = (words[:-1] ^ words[:-1] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    pairs[1:] = np.where(of[1:] == of[:-1], (mixed ^ mixed >> np.uint64(32)) | np.uint64(1), np.uint64(0))
    return words.view(np.int64), pairs.view(np.int64), of


def choose(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and whether a row is ``in_target`` or ``in_background``.

    ``target`` holds the ``doc_id`` of target documents.  The background is
    drawn from all other rows by a hash, about as many as there are targets.
    """
    chosen = target.select("doc_id").distinct().withColumn("in_target", F.lit(True)).checkpoint()
    # Texts only move if there are many ids.
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen
    marked = docs.select(F.col("doc_id").cast("bigint"), "text").join(chosen, "doc_id", "left").withColumn("in_target", F.coalesce("in_target", F.lit(False)))
    own, others = marked.agg(F.count_if("in_target"), F.count_if(~F.col("in_target"))).first()
    place = F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(1 << 30)) / (1 << 30)
    return marked.withColumn("in_background", ~F.col("in_target") & (place < own / max(others, 1)))


def fit(chosen: DataFrame) -> DataFrame:
    """How often each ``gram`` stands in the target and background rows of ``choose``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            words, pairs, of = grams([text or "" for text in batch.column(0).to_pylist()])
            found, where = np.unique(np.concatenate([words, pairs[pairs != 0]]), return_inverse=True)
            inside = own[np.concatenate([of, of[pairs != 0]])]
            both = [np.bincount(where, kind, len(found)).astype(np.int64) for kind in (inside, ~inside)]
            yield pa.record_batch([pa.array(found), *map(pa.array, both)], ["gram", "target", "background"])

    counts = chosen.where("in_target or in_background").select("text", "in_target").mapInArrow(run, _MODEL)
    counts = counts.groupBy("gram").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))
    return counts.where(F.col("target") + F.col("background") >= LEAST)


def _different(words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different grams in rising order, and where each word and then each pair stands among them."""
    return np.unique(np.concatenate([words, pairs[pairs != 0]]), return_inverse=True)


def _per_text(places: np.ndarray, of: np.ndarray) -> np.ndarray:
    """How often each gram stands in its own text, for every place."""
    _, where, counts = np.unique(places + of * (places.max(initial=0) + 1), return_inverse=True, return_counts=True)
    return counts[where]


def losses(
    found: tuple[np.ndarray, np.ndarray, np.ndarray], places: np.ndarray, own: list[np.ndarray], counts: list[np.ndarray], totals: tuple[int, int], size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words of each text, and its mean loss by both models.

    ``found`` are the ``grams`` of the texts and ``places`` where they stand in
    ``counts``, which has for each model how often it saw every gram, 0 if that
    is left out of both.  ``own`` says for each model which texts it was made
    from.  ``totals`` are the words that the models counted, and ``size`` the
    words of the vocabulary.
    """
    words, pairs, of = found
    after, texts = np.flatnonzero(pairs), len(own[0])
    known = (counts[0] + counts[1] > 0)[places]
    of_all = np.concatenate([of, of[after]])
    mine, counted_in = np.zeros(len(places), np.int64), np.flatnonzero((own[0] | own[1])[of_all])
    mine[counted_in] = _per_text(places[counted_in], of_all[counted_in]) * known[counted_in]
    sizes, word_known, out = np.bincount(of, minlength=texts), known[: len(words)], []
    for inside, seen, total in zip(own, counts, totals, strict=True):
        left = seen[places] - mine * inside[of_all]
        uses, runs, before = left[: len(words)], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        runs[after], before[after] = left[len(words) :], uses[after - 1]
        counted = total - inside * np.bincount(of, word_known, texts)
        share = (uses + PRIOR) / (counted + PRIOR * size)[of]
        loss = -np.log((runs + WORD_WEIGHT * share) / (before + WORD_WEIGHT))
        out.append(np.bincount(of, loss, texts) / np.maximum(sizes, 1))
    return sizes, out


def _texts(rows: pa.RecordBatch | pa.Table) -> list[str]:
    return [text or "" for text in rows.column(1).to_pylist()]


def _own(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.array(rows.column(i).to_pylist(), bool) for i in (2, 3)]


def _scored(doc_ids: pa.Array | pa.ChunkedArray, sizes: np.ndarray, found: list[np.ndarray]) -> list:
    return [doc_ids, pa.array(sizes, pa.int64()), *map(pa.array, found)]


def _score_in_tasks(chosen: DataFrame) -> DataFrame:
    """Score with the whole model in every task."""
    model = fit(chosen).checkpoint()
    words = F.col("gram") % 2 == 0
    size, *totals = model.agg(F.count_if(words), *(F.coalesce(F.sum(F.when(words, F.col(name))), F.lit(0)) for name in ("target", "background"))).first()
    table = model.orderBy("gram").toArrow()
    shared = chosen.sparkSession.sparkContext.broadcast([table.column(i).to_numpy() for i in range(3)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found, (known, *counts) = grams(_texts(rows)), shared.value
            once, places = _different(*found[:2])
            at = np.searchsorted(known, once).clip(max=max(len(known) - 1, 0))
            seen = [np.where(known[at] == once, count[at], 0) if len(known) else np.zeros(len(once), np.int64) for count in counts]
            # One more for all words that the models don't know.
            yield pa.record_batch(_scored(rows.column(0), *losses(found, places, _own(rows), seen, totals, size + 1)), _SCORE_NAMES)

    return chosen.mapInArrow(run, _SCORES)


def _press(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed by the place of their bytes, so that leading zeros take no room."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpress(pressed: bytes, count: int) -> np.ndarray:
    data = pa.decompress(pressed, 8 * count, "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(8, count).T.copy().view(np.int64).reshape(count)


def ask_parts(packed: DataFrame, parts: int) -> DataFrame:
    """For each slice and part of the model one row with the slice's different grams there, and how often both models saw them in it."""
    bounds = np.array([(i << 64) // parts - (1 << 63) for i in range(1, parts)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows = pa.ipc.open_stream(batch.column(1)[0].as_py()).read_all()
            words, pairs, of = grams(_texts(rows))
            once, places = _different(words, pairs)
            of_all = np.concatenate([of, of[pairs != 0]])
            counts = [np.bincount(places, own[of_all], len(once)).astype(np.int64) for own in _own(rows)]
            cuts = [0, *np.searchsorted(once, bounds).tolist(), len(once)]
            ranges = list(zip(cuts, cuts[1:]))
            columns = [pa.array([_press(np.diff(once[a:b], prepend=0)) for a, b in ranges], pa.binary())]
            columns += [pa.array([_press(count[a:b]) for a, b in ranges], pa.binary()) for count in counts]
            slice_of = pa.array([batch.column(0)[0].as_py()] * parts, pa.int64())
            yield pa.record_batch([pa.array(range(parts), pa.int64()), slice_of, pa.array([b - a for a, b in ranges], pa.int64()), *columns], _ASKED_NAMES)

    return packed.select("slice", "documents").mapInArrow(run, _ASKED)


def _answer(asked: DataFrame) -> DataFrame:
    """The rows of ``ask_parts`` with the counts of all slices together, and what the part adds to the totals."""

    def run(rows: pa.Table) -> pa.Table:
        sizes = rows.column("n").to_pylist()

        def joined(name: str) -> list[np.ndarray]:
            return [_unpress(own, n) for own, n in zip(rows.column(name).to_pylist(), sizes, strict=True)]

        known, places = np.unique(np.concatenate([np.cumsum(gaps) for gaps in joined("grams")]), return_inverse=True)
        counts = [np.bincount(places, np.concatenate(joined(name)), len(known)).astype(np.int64) for name in ("target", "background")]
        often = counts[0] + counts[1] >= LEAST
        counts, words = [count * often for count in counts], often & (known % 2 == 0)
        cuts = np.cumsum(sizes)[:-1]
        told = [pa.array([_press(own) for own in np.split(count[places], cuts)], pa.binary()) for count in counts]
        totals = pa.array([[int(words.sum()), *(int(count[words].sum()) for count in counts)]] * len(sizes), pa.list_(pa.int64()))
        return pa.table([rows.column("part"), rows.column("slice"), rows.column("n"), *told, totals], names=_TOLD_NAMES)

    return asked.groupBy("part").applyInArrow(run, _TOLD)


def _score_by_parts(packed: DataFrame) -> DataFrame:
    """As ``_score_in_tasks``, but each slice only gets the counts of its own grams."""

    def run(documents: pa.Table, told: pa.Table) -> pa.Table:
        # Slices with the same rows have the same answers.
        answers = {part: rest for part, *rest in zip(*(told.column(name).to_pylist() for name in _TOLD_NAMES if name != "slice"), strict=True)}
        sizes, *counts, totals = zip(*(answers[part] for part in sorted(answers)), strict=True)
        counts = [np.concatenate([_unpress(own, n) for own, n in zip(count, sizes, strict=True)]) for count in counts]
        size, *totals = np.sum(totals, axis=0).tolist()
        rows = pa.ipc.open_stream(documents.column("documents")[0].as_py()).read_all()
        found = grams(_texts(rows))
        scored = _scored(rows.column(0), *losses(found, _different(*found[:2])[1], _own(rows), counts, totals, size + 1))
        return pa.concat_tables([pa.table(scored, names=_SCORE_NAMES)] * documents.num_rows)

    told = _answer(ask_parts(packed, packed.count() // SLICES_PER_PART + 1))
    return packed.groupBy("slice").cogroup(told.groupBy("slice")).applyInArrow(run, _SCORES)


def score(docs: DataFrame, target: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row per row of ``docs``: both mean losses and their ``difference``, target less background.

    A null or empty text has no words and the difference 0.  Without target
    documents both models are empty, and every difference is 0.  Nulls in
    ``target`` and ids that ``docs`` lacks say nothing.  Repeated rows count
    and are scored as often as they stand.
    """
    shared_folder(docs.sparkSession)
    chosen = choose(docs, target)
    packed = packed_slices(chosen, SLICE_BYTES).checkpoint()
    # A model has no more rows than its texts have letters, as it only has what was seen twice.
    small = (packed.agg(F.sum("n_bytes")).first()[0] or 0) <= broadcast_rows
    found = _score_in_tasks(chosen) if small else _score_by_parts(packed)
    return found.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
