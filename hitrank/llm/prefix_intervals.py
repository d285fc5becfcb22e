"""Equal strings of a given length among many texts, from their Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def _sorted_suffixes(text: np.ndarray, owner: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the suffixes of all texts start, in order; 0 ends a text, and equal rests go by text."""
    size, padded = len(text), np.concatenate([text, np.zeros(8, text.dtype)])
    key, open_ = np.zeros(size, np.uint64), np.ones(size, bool)
    for i in range(8):
        letter = padded[i : i + size]
        key = key << np.uint64(8) | np.where(open_, letter, 0).astype(np.uint64)
        open_ &= letter != 0
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    # A suffix ranks by the place of the first one that looks like it so far.
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    rank, step = np.empty(size, np.int64), 8
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while len(tied):
        rows = order[tied]
        after = rows + step
        inside = after <= ends[owner[rows]]
        rest = np.where(inside, rank[np.minimum(after, size - 1)], owner[rows])
        both = rank[rows] * np.int64(size) + rest
        turn = np.argsort(both, kind="stable")
        order[tied] = rows = rows[turn]
        both = both[turn]
        fresh = np.concatenate([[True], both[1:] != both[:-1]])
        rank[rows] = np.maximum.accumulate(np.where(fresh, tied, 0))
        tied, step = tied[~(fresh & np.append(fresh[1:], True))], 2 * step
    return order


def first_owners(texts: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text and each place in it, the smallest owner of a text with the same ``length`` bytes there.

    Rows of the sorted suffixes start as one interval for each first letter.
    Each step extends all intervals by one letter to the left: two suffixes
    fall apart if the rests after their first letter already have.  So the
    common prefixes are found by increasing length, and the search stops at
    ``length``, when all suffixes of an interval begin alike that far.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(sizes) - 1
    letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8) + np.uint8(1)
    letters[ends] = 0
    owner = np.repeat(np.arange(len(texts)), sizes)
    suffixes = _sorted_suffixes(letters, owner, ends)
    transform = letters[suffixes - 1]
    # Row i holds the suffix that the letter at ``before[i]`` of the transform extends.
    before = np.argsort(transform, kind="stable").astype(np.int32)
    first = transform[before]
    apart = np.concatenate([[True], first[1:] != first[:-1]])
    apart[: len(texts) + 1] = True
    open_ = np.flatnonzero(~apart).astype(np.int32)
    upper, lower = before[open_ - 1], before[open_]
    for _ in range(length - 1):
        interval = np.cumsum(apart, dtype=np.int32)
        split = interval[upper] != interval[lower]
        if not split.any():
            break
        apart[open_[split]] = True
        open_, upper, lower = open_[~split], upper[~split], lower[~split]
    starts = np.flatnonzero(apart)
    smallest = np.minimum.reduceat(owners[owner[suffixes]], starts)
    found = np.empty(len(letters), np.int64)
    found[suffixes] = np.repeat(smallest, np.diff(np.append(starts, len(letters))))
    return [found[end + 1 - size : end + 1 - length] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
