"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

In an encoding, every prefix of a piece that ends at a token has exactly one
possible last token: the one that fits the last token of the rest.  So one
pass stores the last token of every prefix.  An automaton over all tokens
gives those that end at a position, and a test on pairs says whether two
tokens can stand side by side or would have merged differently.  Following
the stored tokens back from the end gives the ids that merging pairs in
order of rank would give, in time that does not depend on the order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import slices
from hitrank.llm.pieces import ChunkEncoder, Vocabulary, share_file

# Letters that end a piece are moved here, so that a token with the
# end-of-word mark is one letter per byte like any other.
_FINAL = 0xF0000
# Pairs of tokens whose fit is remembered.
_PAIRS = 1 << 19
_ID_BITS = 24
_NEVER = 1 << 62


class Encoder(ChunkEncoder):
    """Finds the ids of a piece by its prefixes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary)
        parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[int, int] = {}
        for rank, (left, right) in enumerate(vocabulary.merges):
            pair = vocabulary.ids[left], vocabulary.ids[right]
            self.merges[pair[0] << _ID_BITS | pair[1]] = rank
            parts[vocabulary.ids[left + right]] = pair
        self.left_edge = {token: self._edge(parts, token, 0) for token in vocabulary.ids.values()}
        self.right_edge = {token: self._edge(parts, token, 1) for token in vocabulary.ids.values()}
        self.tokens = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        for token, n in vocabulary.ids.items():
            spelling = self._final(token.removesuffix(vocabulary.suffix)) if token.endswith(vocabulary.suffix) else token
            self.tokens.add_word(spelling, (len(spelling), n))
        self.tokens.make_automaton()
        self.fits: dict[int, bool] = {}

    @staticmethod
    def _final(letters: str) -> str:
        return letters[:-1] + chr(_FINAL + ord(letters[-1]))

    def _edge(self, parts: dict[int, tuple[int, int]], token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one edge of ``token`` while it grew, with the rank of the merge that took each in."""
        found = [(token, _NEVER)]
        while token in parts:
            left, right = parts[token]
            token = (left, right)[side]
            found.append((token, self.merges[left << _ID_BITS | right]))
        return found

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        It does not if two tokens at the common border have a merge of lower
        rank than those that took them in.  Equal merges go from left to right.
        """
        merges, right_side = self.merges, self.left_edge[right]
        for a, a_taken in self.right_edge[left]:
            a <<= _ID_BITS
            for b, b_taken in right_side:
                merge = merges.get(a | b)
                if merge is not None and merge < a_taken and merge <= b_taken:
                    return False
        return True

    def piece(self, piece: str) -> list[int]:
        """The ids of one piece."""
        word = self._final(self.spelled(piece))
        fits = self.fits
        if len(fits) > _PAIRS:
            fits.clear()
        # For every prefix: its last token and where that starts; -1 is unreached.
        last, starts = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for end, (size, token) in self.tokens.iter(word):
            end += 1
            if last[end] >= 0:
                continue
            if start := end - size:
                if (before := last[start]) < 0:
                    continue
                pair = before << _ID_BITS | token
                if (fit := fits.get(pair)) is None:
                    fit = fits[pair] = self._fit(before, token)
                if not fit:
                    continue
            last[end], starts[end] = token, start
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]


@lru_cache(1)
def _encoder(spec: str) -> Encoder:
    return Encoder(Vocabulary.parse(spec))


@lru_cache(1)
def _spellings(spec: str) -> pa.Array:
    vocabulary = Vocabulary.parse(spec)
    known = {n: token for token, n in (vocabulary.ids | vocabulary.special).items()}
    return pa.array([known.get(n) for n in range(max(known) + 1)])


def _joined(ids: pa.ListArray, spec: str) -> pa.Array:
    """The tokens of each list of ids, joined by a space; a null list has none."""
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, _spellings(spec).take(ids.flatten())), " ")


def encode(docs: DataFrame, vocabulary_path: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every whole text.

    A null or blank text has no ids.  Rows with a null or repeated ``doc_id``
    are encoded like others, and other columns are ignored.  One document is
    encoded in one task; nothing is shuffled.  With ``decoded`` the ids are
    also decoded, as ``decode`` does it, without a second set of workers.
    """
    spec = share_file(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in slices(batches):
            packed = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0] + [len(ids) // 4 for ids in packed])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            columns = {"doc_id": batch.column(0), "token_ids": ids}
            yield pa.record_batch(columns | ({"decoded": _joined(ids, spec.value)} if decoded else {}))

    source = docs.select(F.col("doc_id").cast("bigint"), "text")
    return source.mapInArrow(run, "doc_id bigint, token_ids array<int>" + ", decoded string" * decoded)


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the tokens of ``token_ids``, joined by a space.

    Special tokens are kept.  Null or empty ``token_ids`` give an empty text;
    an id beyond the vocabulary is an error.
    """
    spec = share_file(encoded.sparkSession, vocabulary_path)

    @F.arrow_udf("string")
    def spell(ids: pa.Array) -> pa.Array:
        return _joined(ids, spec.value)

    return encoded.withColumn("decoded", spell("token_ids"))
