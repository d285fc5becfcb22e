"""Near duplicates by SimHash, found by walking pairs of nodes of a binary trie.

The fingerprints form a binary trie, one level per bit.  Its self-join walks
pairs of nodes together: two nodes of a pair stand for two sets of
fingerprints, and the pair carries the number of bits in which their paths
differ.  A pair that differs in more than the allowed bits is dropped with
everything below it.

To share the walk among tasks there is one trie for each of ``max_bits + 1``
rotations of the fingerprint.  Two fingerprints within ``max_bits`` bits agree
in at least one of as many blocks, so in that block's trie, where it comes
first, both lie below the same node.  Each such node is a unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import slices, utf8
from hitrank.llm.hamming import BITS, GROUP_ROWS, close_pairs, deal_groups, whole_groups
from hitrank.llm.links import connected_components, merge_labels
from hitrank.plans.workspace import shared_folder

HASH_SEED = 42
# Hashes held at a time, and those whose bits a byte can count.
HASHES_AT_ONCE = 1 << 16
RUN = 255


def bit_counts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many hashes of each run have each bit, lowest first; a run has up to ``RUN`` hashes.

    Eight bits are counted at once, in the bytes of one number.
    """
    lanes, counts = np.uint64(0x0101010101010101), np.empty((len(starts), 8, 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, starts)
        counts[:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    return counts.reshape(-1, BITS)


def majority(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers whose bits are those that over half of ``sizes`` hashes have."""
    return np.packbits(2 * counts.astype(np.int64) > sizes[:, None], axis=1, bitorder="little").view("<u8").ravel()


def simhash(words: list[bytes], shingle_words: int) -> int:
    """The fingerprint of a word sequence; its bits are those set in over half the shingle hashes.

    A sequence shorter than a shingle counts as one; no words give zero.
    """
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    ones, shingles = np.zeros(BITS, np.int64), len(words) - size + 1
    for start in range(0, shingles, HASHES_AT_ONCE):
        part = words[start : start + HASHES_AT_ONCE + size - 1]
        runs = zip(*(part[i:] for i in range(size)), strict=False)
        hashes = np.frombuffer(b"".join([digest(b" ".join(run), HASH_SEED) for run in runs]), ">u8").astype(np.uint64)
        ones += bit_counts(hashes, np.arange(0, len(hashes), RUN)).sum(axis=0, dtype=np.int64)
    return int(majority(ones[None], np.array([shingles]))[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row of ``docs``.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [simhash(text.lower().split(), shingle_words) for text in utf8(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    source = docs.select(F.col("doc_id").cast("bigint"), "text")
    return source.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def trie_links(values: DataFrame, max_bits: int = 3, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``max_bits`` bits.

    ``values`` holds each fingerprint once.  A task returns a star for each
    connected set it finds, not all pairs, so the result grows with the
    number of fingerprints.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts, ends in whole_groups(batches):
            value, turn = rows.column("value").to_numpy().view(np.uint64), rows.column("turn").to_numpy().astype(np.uint64)
            own = np.arange(len(value))
            labels = own.copy()
            for left, right in close_pairs(value, starts, ends, max_bits):
                merge_labels(labels, left, right)
            linked = np.flatnonzero(labels != own)
            plain = np.where(turn == 0, value, (value >> turn) | (value << (BITS - turn) % BITS)).view(np.int64)
            yield pa.record_batch([pa.array(plain[linked]), pa.array(plain[labels[linked]])], ["a", "b"])

    return deal_groups(values.select("fingerprint"), max_bits, group_rows).mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_bits`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id``
    reachable over links.  Documents without words share the fingerprint
    zero.  A null ``doc_id`` is kept and names a group only if all its ids
    are null; repeated rows stay repeated.  No documents give no rows.

    Copies meet as one fingerprint before any join, so a group of exact
    copies costs one trie leaf however large it is.
    """
    shared_folder(docs.sparkSession)
    found = fingerprints(docs, shingle_words).checkpoint()
    leaves = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(trie_links(leaves, max_bits)).withColumnRenamed("id", "fingerprint")
    named = groups.join(leaves, "fingerprint")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    reach = leaves.join(groups, "fingerprint", "left").join(names, "component", "left")
    reach = reach.select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return found.join(reach, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
