"""Counts over one text that the quality rules use."""

from __future__ import annotations

import numpy as np

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
WINDOW_WORDS = 8
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``window`` words that occurs again in the text."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    # Number the runs of 2, 4, ... words: equal runs get equal numbers.
    size, distinct = 1, len(numbers)
    if distinct == len(words):
        return 0
    while size < window:
        step = min(size, window - size)
        runs = runs[: len(runs) - step] * distinct + runs[step:]
        size += step
        found, runs = np.unique(runs, return_inverse=True)
        distinct = len(found)
        if distinct == len(runs):
            return 0
    again = np.bincount(runs, minlength=distinct)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:count] += again
    edges[window:] -= again
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_stats(text: bytes) -> tuple[int, int, int, int, int]:
    """The counts of ``NAMES`` for a text in UTF-8."""
    words = text.split()
    continued = len(text) - len(text.decode())
    letters = sum(map(len, words)) - continued
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(words), letters, symbols, len(lines) - len(set(lines)), repeated_words(words)
