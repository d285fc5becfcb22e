"""Quality rules: documents far from the usual text of their language and source.

Counts over each text become a vector of four numbers.  For every language
and source, the minimum covariance determinant gives a centre and a
covariance that bad documents can't pull away: it fits them to the most
compact part of the group.  Both are drawn towards those of the language, the
more the fewer documents the group has.  A document is rejected if its Mahalanobis
distance from that centre is beyond what a clean one reaches by chance.

The fit takes concentration steps: measure the distance of every document,
then take mean and covariance of the nearest ones.  Each step sums the
documents by distance class in Spark, so a group of any size ends in a few
hundred rows before it reaches one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import slices, utf8
from hitrank.llm.text_stats import NAMES, text_stats
from hitrank.plans.workspace import shared_folder

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# The part of a group that its centre and covariance are fitted to.
CORE_SHARE = 0.75
STEPS = 4
# How rarely a clean document should be rejected by chance.
CHANCE = 1e-6
# How many documents of its own the fit of the language counts for in that of a source.
PRIOR_DOCUMENTS = 20
# Differences that say nothing about quality: logarithm of the mean word
# length, root of the share of symbols, share of repeated words, logarithm of
# repeated lines.  Their squares are added to the variances.
TOLERANCE = (0.05, 0.05, 0.1, 0.3)
_DIMENSIONS = len(TOLERANCE)
_PAIRS = [(i, j) for i in range(_DIMENSIONS) for j in range(i, _DIMENSIONS)]


def _beyond(x: float, degrees: int) -> float:
    """The chance that a chi-square value with an even number of degrees is over ``x``."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def _limit(chance: float, degrees: int = _DIMENSIONS) -> float:
    """The value that a chi-square value exceeds with ``chance``."""
    low, high = 0.0, 1e4
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _beyond(middle, degrees) > chance else (low, middle)
    return high


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every whole text; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = np.array([text_stats(text) for text in utf8(batch.column(3))], np.int64).T
            yield pa.record_batch([*batch.columns[:3], *map(pa.array, counts)], ["doc_id", "lang", "source", *NAMES])

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    return source.mapInArrow(run, "doc_id bigint, lang string, source string, " + ", ".join(f"{name} bigint" for name in NAMES))


def _vector() -> list:
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    parts = (F.log(letters / words), F.sqrt(F.col("n_symbols") / letters), F.col("n_repeat_words") / words, F.log1p("n_dup_lines"))
    # On a grid, so that a median needs a table of values, not all rows.
    return [(F.round(part * 256) / 256).alias(f"x{i}") for i, part in enumerate(parts)]


def _distance():
    """The squared Mahalanobis distance of x0, x1, ... under the centre m0, ... and the inverse covariance p0, ..."""
    away = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(_DIMENSIONS)]
    return sum((1 if i == j else 2) * F.col(f"p{k}") * away[i] * away[j] for k, (i, j) in enumerate(_PAIRS))


_FIT = "stratum string, language string, " + ", ".join(f"m{i} double" for i in range(_DIMENSIONS)) + ", " + ", ".join(f"p{k} double" for k in range(len(_PAIRS)))


def _refit(core_share: float, prior_documents: float):
    """A function that fits one group to its nearest documents, given sums by distance class.

    With columns of the language's fit, it is drawn towards that one.
    """
    limit = _limit(1 - core_share)
    # The nearest documents vary less than all; this makes up for it.
    spread = core_share / (1 - _beyond(limit, _DIMENSIONS + 2))

    def fit(classes: pd.DataFrame) -> pd.DataFrame:
        classes = classes.sort_values("class")
        counts = classes["n"].to_numpy()
        core = classes[np.cumsum(counts) - counts < core_share * counts.sum()]
        n = core["n"].sum()
        mean = np.array([core[f"s{i}"].sum() / n for i in range(_DIMENSIONS)])
        covariance = np.zeros((_DIMENSIONS, _DIMENSIONS))
        for k, (i, j) in enumerate(_PAIRS):
            value = spread * (core[f"q{k}"].sum() / n - mean[i] * mean[j])
            covariance[i, j] += value
            covariance[j, i] += value * (i != j)
        covariance += np.diag(np.square(TOLERANCE))
        if "language_m0" in classes:
            known, wide = classes.iloc[0], np.empty((_DIMENSIONS, _DIMENSIONS))
            for k, (i, j) in enumerate(_PAIRS):
                wide[i, j] = wide[j, i] = known[f"language_p{k}"]
            weight = prior_documents / (prior_documents + counts.sum())
            mean += weight * (np.array([known[f"language_m{i}"] for i in range(_DIMENSIONS)]) - mean)
            covariance += weight * (np.linalg.inv(wide) - covariance)
        inverse = np.linalg.inv(covariance)
        return pd.DataFrame([[classes["stratum"].iloc[0], classes["language"].iloc[0], *mean, *(inverse[i, j] for i, j in _PAIRS)]], columns=_COLUMNS)

    return fit


_COLUMNS = [part.split()[0] for part in _FIT.split(", ")]


def _fit(rows: DataFrame, core_share: float, steps: int, prior_documents: float, languages: DataFrame | None = None) -> DataFrame:
    """Centre and inverse covariance of every ``stratum`` of ``rows``, drawn towards those in ``languages``."""
    start = [F.percentile(f"x{i}", 0.5).alias(f"m{i}") for i in range(_DIMENSIONS)]
    scale = [F.lit(TOLERANCE[i] ** -2 if i == j else 0.0).alias(f"p{k}") for k, (i, j) in enumerate(_PAIRS)]
    fit = rows.groupBy("stratum", "language").agg(*start).select("*", *scale)
    sums = [F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(_DIMENSIONS))]
    sums += [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"q{k}") for k, (i, j) in enumerate(_PAIRS)]
    for _ in range(steps):
        near = F.floor(16 * F.log2(_distance() + 0.01)).alias("class")
        classes = rows.join(fit.drop("language"), "stratum").groupBy("stratum", "language", near).agg(*sums)
        if languages is not None:
            classes = classes.join(languages.select("language", *(F.col(name).alias(f"language_{name}") for name in _COLUMNS[2:])), "language")
        fit = classes.groupBy("stratum").applyInPandas(_refit(core_share, prior_documents), _FIT)
    return fit.checkpoint()


def judge(docs: DataFrame, core_share: float = CORE_SHARE, chance: float = CHANCE, steps: int = STEPS, prior_documents: float = PRIOR_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs`` with its counts and the verdict ``kept``.

    ``base_failed`` marks texts under 20 words and texts of which over 30 %
    are repeated passages; they are never kept.  The others are kept unless
    their ``distance`` (squared) from their group is beyond the limit for
    ``chance``.  A null text has no words.  A null language or source counts
    as an empty one.  The fit of the language counts for ``prior_documents``
    documents in that of each of its sources.  Repeated rows are judged and counted as often as they
    stand; no documents give no rows.
    """
    shared_folder(docs.sparkSession)
    counts = text_counts(docs).checkpoint()
    language, source = F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit(""))
    rows = counts.select("doc_id", *NAMES, language.alias("language"), F.concat_ws("\x00", language, source).alias("stratum"), *_vector()).checkpoint()
    languages = _fit(rows.withColumn("stratum", F.col("language")), core_share, steps, prior_documents)
    fit = _fit(rows, core_share, steps, prior_documents, languages).drop("language")

    words = F.col("n_words")
    failed = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * words)
    return (
        rows.join(fit, "stratum")
        .select("doc_id", *NAMES, failed.alias("base_failed"), _distance().alias("distance"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= _limit(chance)))
    )
