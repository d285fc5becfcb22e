"""A text classifier: naive Bayes ratios of n-grams as inputs of a support vector machine.

A text is the set of its n-grams of bytes, by hash.  From all labelled texts
Spark counts how many of each label hold an n-gram.  The logarithm of the ratio
of the two frequencies says how much the n-gram speaks for a label, and stands
in a text's vector wherever the text has the n-gram.  A linear model with hinge
loss is then fitted to the vectors by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import slices, utf8

# Lengths of the n-grams, in bytes.
LENGTHS = (1, 2, 3, 4)
# N-grams are told apart by so many bits of their hash, which bounds the model.
HASH_BITS = 18
# Bytes of a text whose n-grams are held at a time.
BYTES_AT_ONCE = 1 << 18
# Texts of each label to which the linear model is fitted, at most; the ratios come from all rows given.
FIT_ROWS = 5_000
# Labels of each kind that ``draw_labels`` takes, on average at most.
DRAWN_LABELS = 20_000
# Weight of the hinge loss against the size of the model, and rounds over all texts.
COST, ROUNDS = 1.0, 20
# Added to every count, so that an unseen n-gram has a ratio.
SMOOTHING = 1.0
# Stands for a word that repeats the one before it.
AGAIN = b"\0\0"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def marked(text: bytes) -> bytes:
    """``text`` with each word that only repeats the one before it as a mark, so that stuck text has n-grams of its own."""
    words = text.split(b" ")
    if True not in map(eq, words, words[1:]):
        return text
    return b" ".join([words[0], *(AGAIN if word == last else word for last, word in pairwise(words))])


def ngrams(text: bytes) -> np.ndarray:
    """The hashes of all n-grams of a text, each once, in order."""
    text, longest, seen = marked(text), max(LENGTHS), np.zeros(1 << HASH_BITS, bool)
    for start in range(0, len(text), BYTES_AT_ONCE):
        part = np.frombuffer(text[start : start + BYTES_AT_ONCE + longest - 1], np.uint8).astype(np.uint64)
        own = min(len(text) - start, BYTES_AT_ONCE)
        code = np.zeros(len(part), np.uint64)
        for length in range(1, longest + 1):
            if length > len(part):
                break
            code = code[: len(part) - length + 1] << np.uint64(8) | part[length - 1 :]
            if length in LENGTHS:
                seen[(code[:own] << np.uint64(3) | np.uint64(length)) * _MIX >> np.uint64(64 - HASH_BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


def dual_coordinate_descent(rows: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of the linear model with the least hinge loss.

    Row i holds the places of its n-grams; its vector has their ``ratios``,
    scaled to length one, and ``signs[i]`` is its label as 1 or -1.  Each step
    sets the multiplier of one row to its best value, the others being fixed.
    """
    lengths = np.array([np.sqrt((ratios[row] ** 2).sum()) or 1.0 for row in rows])
    weights, offset, multipliers = np.zeros_like(ratios), 0.0, np.zeros(len(rows))
    order, rng = np.arange(len(rows)), np.random.default_rng(0)
    for _ in range(ROUNDS):
        rng.shuffle(order)
        moved = 0.0
        for i in order.tolist():
            row, sign = rows[i], signs[i]
            values = ratios[row] / lengths[i]
            slope = sign * (weights[row] @ values + offset) - 1
            # A vector of length one and the constant input give 2.
            new = min(max(multipliers[i] - slope / 2, 0.0), COST)
            step = (new - multipliers[i]) * sign
            if step:
                weights[row] += step * values
                offset += step
                multipliers[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights * ratios, offset


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model: a weight for each n-gram, their squared ratios, and an offset."""

    weights: np.ndarray
    squares: np.ndarray
    offset: float

    def margin(self, text: bytes) -> float:
        """How far a text lies on the side of label 1."""
        found = ngrams(text)
        return float(self.weights[found].sum() / (np.sqrt(self.squares[found].sum()) or 1.0) + self.offset)

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``score`` from 0 to 1 (higher: label 1 is likelier) and ``predicted`` of every row.

        Only ``text`` matters.  A null or empty text is scored by the offset
        alone; repeated rows stay repeated.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                margins = np.array([self.margin(text) for text in utf8(batch.column(1))])
                found = 1 / (1 + np.exp(-2 * margins))
                yield pa.record_batch([batch.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

        return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double, predicted int")


def draw_labels(labels: DataFrame, rows: int = DRAWN_LABELS) -> DataFrame:
    """About ``rows`` rows of ``labels`` (``doc_id``, ``label``) for each label 0 and 1, or all if there are fewer.

    Rows are drawn by a hash of ``doc_id``, always the same.  What is drawn is
    small however many labels there are, so it can be sent to where the texts
    lie instead of moving all texts for a join.  Null ids are left out.
    """
    rows_of = {row["label"]: row["count"] for row in labels.where("doc_id is not null and label in (0, 1)").groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, rows / rows_of.get(1, 1)).when(F.col("label") == 0, rows / rows_of.get(0, 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / float(1 << 32)
    return labels.where("doc_id is not null").where(draw < share)


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> TextClassifier:
    """Fit a classifier to ``labelled``: ``text`` and ``label``, 0 or 1.

    Rows with another label or none are ignored.  The ratios are counted over
    all rows.  The linear model is fitted in one task to at most ``fit_rows``
    texts of each label, chosen by a hash of the text.  If only one label
    occurs, every text gets it; without any, every score is 0.5.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    places = 1 << HASH_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the texts.
        held = np.zeros((2, places + 1), np.int64)
        for batch in slices(batches):
            for text, label in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                held[label, ngrams(text)] += 1
                held[label, -1] += 1
        seen = np.flatnonzero(held.any(axis=0))
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(held[0, seen]), pa.array(held[1, seen])], ["place", "zeros", "ones"])

    counts = rows.mapInArrow(count, "place int, zeros bigint, ones bigint").groupBy("place").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
    counts = counts.toPandas()
    held = np.zeros((2, places + 1))
    held[:, counts["place"]] = counts[["zeros", "ones"]].to_numpy().T
    texts = held[:, -1]
    if not texts.all():
        return TextClassifier(np.zeros(places), np.zeros(places), float(np.sign(texts[1] - texts[0])) * 10)
    shares = (held[:, :-1] + SMOOTHING) / (texts[:, None] + 2 * SMOOTHING)
    ratios = np.log(shares[1] / shares[0])
    ratios[~held[:, :-1].any(axis=0)] = 0

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {0: [], 1: []}
        for batch in batches:
            for row, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if len(found[label]) < fit_rows:
                    found[label].append(np.frombuffer(row, np.int32))
        signs = np.repeat([-1, 1], [len(found[0]), len(found[1])])
        weights, offset = dual_coordinate_descent(found[0] + found[1], ratios, signs)
        yield pa.record_batch([pa.array([weights.astype(np.float32).tobytes()]), pa.array([offset])], ["weights", "offset"])

    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [ngrams(text).tobytes() for text in utf8(batch.column(0))]
            yield pa.record_batch([pa.array(found, pa.binary()), batch.column(1)], ["places", "label"])

    # A draw below its label's share takes a text.  The test against the larger
    # share needs no label, so Spark can make it before a join with the labels.
    draw = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 32)) / float(1 << 32)
    shares_drawn = fit_rows / texts
    drawn = rows.where(draw < float(shares_drawn.max())).where(draw < F.when(F.col("label") == 1, float(shares_drawn[1])).otherwise(float(shares_drawn[0])))
    sample = drawn.mapInArrow(places_of, "places binary, label int").repartition(1).sortWithinPartitions(F.xxhash64("places"), "label")
    model = sample.mapInArrow(learn, "weights binary, offset double").first()
    return TextClassifier(np.frombuffer(model["weights"], np.float32).astype(np.float64), ratios**2, model["offset"])
