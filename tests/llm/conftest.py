"""Documents for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

WORDS = [a + b + c for a in ("ka", "lo", "mi", "re") for b in ("", "na", "tu") for c in ("s", "n", "r", "t", "")]
DOCS = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Random prose with copies, near copies and repeated lines, and texts that break simple code."""
    rng = random.Random(4)
    lines = [" ".join(rng.choices(WORDS, k=rng.randrange(3, 40))) for _ in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(80)]
    texts += [text.replace(" ", "  ", 1) for text in texts[:9]] + [text.rpartition(" ")[0] for text in texts[9:30]] + texts[:5]
    return [*texts, None, "", " \n\t\n", "é" * 40_000, "one\x00two \x1c", "ΑΣ ΣΑΣ <|endoftext|> x", "a b " * 3000]


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The texts with ids, a null id, and a column whose name operators use themselves."""
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("fingerprint", F.lit("other")).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
