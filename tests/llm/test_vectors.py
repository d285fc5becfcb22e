"""Hard negatives and whitening against plain NumPy, over vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitrank.llm import hard_negatives
from hitrank.llm.vectors import whole_vectors
from hitrank.llm.whitening import fit, refined_eigenvectors

VECTORS = "vec_id bigint, label int, vector array<bigint>, list string"


def table(spark, rows):
    """Rows with a column whose name the operators use themselves."""
    return spark.createDataFrame([(*row, "other") for row in rows], VECTORS)


def test_whole_vectors_leave_out_what_is_not_finite(spark):
    entries = [[0.5, -0.26], None, [1.0, None], [float("nan"), 0.0], [float("-inf"), 0.0], []]
    found = whole_vectors(spark.createDataFrame(list(enumerate(entries)), "vec_id bigint, embedding array<float>"), 10)
    assert {row["vec_id"]: row["vector"] for row in found.collect()} == {0: [5, -3], 5: []}


def brute_force(rows, positives=5, negatives=5):
    rows = sorted({row[0]: row for row in rows if None not in row}.values())
    size = max(len(vector) for _, _, vector in rows)
    x = np.array([vector + [0] * (size - len(vector)) for _, _, vector in rows])
    found = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        score = (x @ (vector + [0] * (size - len(vector)))).tolist()
        order = sorted(range(len(rows)), key=lambda i: (-score[i], rows[i][0]))
        for positive in [i for i in order if rows[i][1] == label and rows[i][0] != anchor][:positives]:
            fitting = [i for i in order if rows[i][1] != label and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            for rank, i in enumerate(fitting[:negatives], 1):
                found.add((anchor, rows[positive][0], rank, rows[i][0], score[positive], score[i]))
    return found


@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (6, 11))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.integers(-9, 9, 11)).tolist()) for i in range(300)]
    # Many equal vectors under two labels, short and empty ones, nulls, and rows that come twice.
    rows += [(i, i % 2, centres[0].tolist()) for i in range(300, 420)]
    rows += [(500, 1, [3, -2]), (510, 2, []), (520, None, [1]), (530, 1, None), *rows[:20]]
    got = hard_negatives.mine(table(spark, rows), F.col("vec_id") % 10 == 0)
    found = [tuple(row) for row in got.collect()]
    assert set(found) == brute_force(rows)
    assert len(found) == len(set(found)) > 500


def test_hard_negatives_of_few_rows(spark):
    every = F.lit(True)
    assert hard_negatives.mine(table(spark, []), every).count() == 0
    assert hard_negatives.mine(table(spark, [(1, 1, [5])]), every).count() == 0
    assert hard_negatives.mine(table(spark, [(1, 1, [5]), (2, 1, [5]), (3, 2, [5])]), F.lit(False)).count() == 0
    with pytest.raises(ValueError, match="62 bits"):
        hard_negatives.mine(table(spark, [(1, 1, [1 << 40])]), every)


def test_scores_by_tables_are_inner_products():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-128, 128, (9, 24)), rng.integers(-128, 128, (13, 24))
    planes = hard_negatives.bit_planes(b, 8)
    assert (hard_negatives.from_planes(planes) == b).all()
    assert (hard_negatives.scores(hard_negatives.subset_sums(a), planes) == b @ a.T).all()


@pytest.mark.parametrize("values", [np.linspace(1, 9, 40), [3, 3 + 1e-9, 3 + 2e-9, 3 + 1e-6, 1, 2], [2, 2, 2, 1, 0, 0], [7]])
def test_refined_eigenvectors(values):
    """Also where eigenvalues lie closer together than single precision can tell."""
    values = np.sort(np.array(values, np.longdouble))[::-1]
    rng, one = np.random.default_rng(1), np.eye(len(values), dtype=np.longdouble)
    turn = np.linalg.qr(rng.normal(size=one.shape))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (1.5 * one - 0.5 * turn.T @ turn)
    found, vectors = refined_eigenvectors((turn * values) @ turn.T)
    assert np.abs(found - values).max() < 1e-15 * max(values)
    assert np.abs(vectors.T @ vectors - one).max() < 1e-14
    assert np.abs((turn * values) @ turn.T @ vectors - vectors * values).max() < 1e-14
    for i in range(len(values)):
        gap = min(abs(np.delete(values, i) - values[i]), default=1)
        if gap > 0:
            assert 1 - abs(vectors[:, i] @ turn[:, i]) < 1e-15 + (1e-17 / gap) ** 2


def test_whitening_far_from_zero(spark):
    """The middle of the entries is 10^9 times their spread, which plain sums of squares would not survive."""
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50).astype(np.int64) + 10**11
    x[:, 5] = 7
    rows = [(i, None, vector) for i, vector in enumerate(x.tolist())] + [(None, None, x[0].tolist())] * 3
    vectors = table(spark, rows)
    fitted = fit(vectors, components=4)
    x = np.array([row[2] for row in rows])
    n, centred = len(x), x - x.mean(axis=0)
    centred -= centred.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    assert fitted.n == n and len(fitted.values) == 4
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum(), rtol=1e-6)
    assert fitted.identity_error(vectors) < 1e-9
    found = {row["vec_id"]: row for row in fitted.apply(vectors).collect()}
    assert len(found) == 401 and fitted.apply(vectors).count() == n
    want = centred @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i]["whitened"] for i in range(400)])
    assert np.allclose(np.abs(got), np.abs(want[:400]), atol=1e-5)
    exact = [sum((n * int(entry) - int(total)) ** 2 for entry, total in zip(row, x.sum(axis=0), strict=True)) for row in x[:400]]
    assert [int(found[i]["deviation"]) for i in range(400)] == exact


def test_whitening_of_few_rows(spark):
    assert fit(table(spark, [])).apply(table(spark, [])).count() == 0
    same = table(spark, [(1, 1, [4, 4]), (2, 1, [4, 4])])
    assert [row["whitened"] for row in fit(same).apply(same).collect()] == [[], []]
    assert fit(same).identity_error(same) == 0
    with pytest.raises(ValueError, match="one length"):
        fit(table(spark, [(1, 1, [4, 4]), (2, 1, [4])]))
