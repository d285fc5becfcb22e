"""The quality classifier on texts made up for the tests, good and bad."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hitrank.llm import quality_classifier
from hitrank.llm.quality_classifier import draw_labels, dual_coordinate_descent, fit, ngrams
from tests.llm.conftest import WORDS

SPOILT = [
    lambda words: " | ".join(words),
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " ".join([words[0]] * len(words)),
]


def made_up(seed: int, count: int) -> list[tuple[str, int]]:
    rng, found = random.Random(seed), []
    for i in range(count):
        words, bad = rng.choices(WORDS, k=rng.randrange(8, 90)), i % 4 == 0
        found.append((rng.choice(SPOILT)(words) if bad else " ".join(words), int(not bad)))
    return found


@pytest.fixture(scope="module")
def model(spark):
    rows = [*made_up(1, 300), ("ignored", None), ("ignored", 2), (None, 1)]
    return fit(spark.createDataFrame(rows, "text string, label int"))


def test_held_out_texts_are_told_apart(spark, model):
    rows = [(i, text, label, "x") for i, (text, label) in enumerate(made_up(2, 200))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int, score string")
    found = {row["doc_id"]: row for row in model.score(docs).collect()}
    assert all(row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1 for row in found.values())
    assert np.mean([found[i]["predicted"] == label for i, _, label, _ in rows]) > 0.97


def test_odd_texts(spark, model, docs, odd_texts, no_docs):
    found = [row["score"] for row in model.score(docs).collect()]
    assert len(found) == len(odd_texts) and all(0 <= score <= 1 for score in found)
    nothing = spark.createDataFrame([(None, None), (None, ""), (1, "")], "doc_id bigint, text string")
    assert len({row["score"] for row in model.score(nothing).collect()}) == 1
    assert model.score(no_docs).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([1, 1], 1), ([0], 0)])
def test_without_two_labels(spark, docs, labels, score):
    known = spark.createDataFrame([("text", label) for label in labels], "text string, label int")
    assert fit(known).score(docs).first()["score"] == pytest.approx(score, abs=1e-6)


def test_drawn_labels_are_few_of_each_kind(spark):
    rows = [(i, int(i % 10 > 0)) for i in range(20_000)] + [(None, 1), (-1, None), (-2, 7)]
    labels = spark.createDataFrame(rows, "doc_id bigint, label int")
    counts = {row["label"]: row["count"] for row in draw_labels(labels, 3000).groupBy("label").count().collect()}
    assert counts[0] == 2000 and 2700 < counts[1] < 3300 and len(counts) == 2
    assert draw_labels(labels.limit(0)).count() == 0


def test_few_texts_are_fitted_but_all_are_counted(spark):
    rows = made_up(3, 400)
    model = fit(spark.createDataFrame(rows, "text string, label int"), fit_rows=30)
    assert np.mean([(model.margin(text.encode()) >= 0) == label for text, label in made_up(4, 200)]) > 0.9


def test_ngrams_of_long_texts_do_not_depend_on_cuts(monkeypatch):
    text = " ".join(random.Random(5).choices(WORDS, k=900)).encode()
    whole = ngrams(text)
    monkeypatch.setattr(quality_classifier, "BYTES_AT_ONCE", 50)
    assert (ngrams(text) == whole).all()


def test_descent_finds_the_least_loss():
    """No small change of the weights lowers the hinge loss plus half the squared size."""
    rng = np.random.default_rng(0)
    rows = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(60)]
    ratios, signs = rng.normal(size=12), rng.choice([-1, 1], 60)
    weights, offset = dual_coordinate_descent(rows, ratios, signs)
    x = np.zeros((60, 13))
    for i, row in enumerate(rows):
        x[i, row] = ratios[row] / (np.sqrt((ratios[row] ** 2).sum()) or 1)
        x[i, 12] = 1

    def loss(w):
        return w @ w / 2 + np.maximum(0, 1 - signs * (x @ w)).sum()

    best = np.append(weights / ratios, offset)
    assert all(loss(best) <= loss(best + rng.normal(size=13) * size) + 0.02 for size in (0.001, 0.01, 0.1, 1) for _ in range(50))
