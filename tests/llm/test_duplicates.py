"""Near duplicates, repeated lines and repeated passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from hitrank.llm import line_dedup, passage_dedup, simhash
from hitrank.llm.links import connected_components
from tests.llm.conftest import DOCS, WORDS


def _groups(size, linked):
    """The smallest member of each item's group, by joining all linked pairs."""
    names = list(range(size))
    for i in range(size):
        for j in range(i + 1, size):
            if linked(i, j) and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if name == high else name for name in names]
    return names


def _plain_simhash(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain_and_a_star(spark):
    chain, star = [(i, i + 1) for i in range(0, 60)], [(1000, i) for i in range(1001, 1100)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 7)], "a bigint, b bigint")
    found = {row["id"]: row["component"] for row in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1100)}
    assert connected_components(links.limit(0)).count() == 0


def test_near_duplicates(docs, no_docs, odd_texts):
    prints = [_plain_simhash(text) for text in odd_texts]
    want = _groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    found = {row["doc_id"]: row for row in simhash.near_duplicates(docs).collect()}
    assert [int(found[i]["fingerprint"], 16) for i in range(len(prints))] == prints
    assert [found[i]["component_id"] for i in range(len(prints))] == want
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("max_bits,group_rows", [(0, 20), (3, 20_000), (3, 9), (6, 50)])
def test_trie_links_reach_all_close_fingerprints(spark, max_bits, group_rows):
    rng = random.Random(max_bits)
    values = sorted({base ^ rng.getrandbits(9) << 20 for base in (rng.getrandbits(64) for _ in range(9)) for _ in range(20)})
    names = _groups(len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= max_bits)
    rows = [(int(value),) for value in np.array(values, np.uint64).view(np.int64)]
    links = simhash.trie_links(spark.createDataFrame(rows, "fingerprint bigint"), max_bits, group_rows)
    groups: dict[int, set] = {}
    for row in connected_components(links).collect():
        groups.setdefault(row["component"], set()).add(row["id"] % (1 << 64))
    want = [{values[i] for i, name in enumerate(names) if name == own} for own in set(names)]
    assert sorted(map(sorted, groups.values())) == sorted(sorted(group) for group in want if len(group) > 1)


def test_repeated_lines(docs, no_docs, odd_texts):
    places: dict[str, list] = {}
    for i, text in enumerate(odd_texts):
        for number, line in enumerate(line_dedup.normal_lines(text or "")):
            if line:
                places.setdefault(line, []).append((i, number))
    lines = list(places)
    names = _groups(len(lines), lambda i, j: line_dedup.similar(lines[i], lines[j], 0.8))
    kept = {places[lines[name]][0] for name in names}
    filled = {place for found in places.values() for place in found}
    for row in line_dedup.drop_repeated_lines(docs).collect():
        text = odd_texts[row["doc_id"]]
        if text is None:
            assert row["text"] is None
            continue
        parts = text.split("\n")
        left = [part for number, part in enumerate(parts) if (row["doc_id"], number) in kept or (row["doc_id"], number) not in filled]
        assert row["text"] == "\n".join(left)
        assert row["n_dropped"] == len(parts) - len(left)
        assert row["fingerprint"] == "other"
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_lines_with_changed_words_are_repeats(spark):
    rng = random.Random(5)
    rows = []
    for i in range(200):
        words = rng.choices(WORDS, k=rng.randrange(8, 60))
        changed = list(words)
        for at in rng.sample(range(len(words)), len(words) // 8):
            changed[at] = rng.choice(WORDS)
        rows += [(2 * i, " ".join(words), None, None), (2 * i + 1, " ".join(changed), None, None)]
    want = {b[0] for a, b in zip(rows[::2], rows[1::2], strict=True) if line_dedup.similar(a[1], b[1], 0.8)}
    found = {row["doc_id"] for row in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).where("n_dropped = 1").collect()}
    assert found == want and len(want) > 150


def test_scattered_edits_are_mostly_found(spark):
    """Up to one letter in 20 changed anywhere leaves few strings whole; at least 9 of 10 similar pairs are still found."""
    rng = random.Random(8)
    rows = []
    for i in range(300):
        line = " ".join(rng.choices(WORDS, k=rng.randrange(4, 60)))
        letters = list(line)
        for at in rng.sample(range(len(letters)), int(len(letters) * rng.uniform(0, 0.05))):
            letters[at] = rng.choice(["", "x", letters[at] + "q"])
        rows += [(2 * i, line, None, None), (2 * i + 1, "".join(letters), None, None)]
    want = {b[0] for a, b in zip(rows[::2], rows[1::2], strict=True) if line_dedup.similar(*(line_dedup.normal_lines(row[1])[0] for row in (a, b)), 0.8)}
    found = {row["doc_id"] for row in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).where("n_dropped = 1").collect()}
    assert found <= want and len(found) >= 0.9 * len(want) > 250


def test_a_large_group_of_lines_is_dealt_to_tasks(spark):
    """Lines with a common start, in pairs of similar ones; every pair is found although their group is cut."""
    rng, rows = random.Random(9), []
    for i in range(60):
        line = "all of these lines have the very same words to begin with, " * 3 + " ".join(rng.choices(WORDS, k=30))
        rows += [(2 * i, line, None, None), (2 * i + 1, line + " end", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    whole = {row["line_key"] for row in line_dedup._near_lines(docs, 0.8, 4096).collect()}
    rows_at_once = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows_at_once)
    spark.conf.set(rows_at_once, 8)
    try:
        passed = line_dedup._meetings(line_dedup._blocks_of(docs, 0.8), 0.8, 16)
        assert passed.where("crowded").select("line_key").distinct().count() > 60
        assert {row["line_key"] for row in line_dedup._near_lines(docs, 0.8, 16).collect()} == whole and len(whole) == 120
    finally:
        spark.conf.set(rows_at_once, before)


def test_other_white_space_counts_as_blank(spark):
    # A made-up text with line ends of two signs and a line of one wide space.
    rows = [(1, "the same words\r\n\r\n\u3000", None, None), (2, "the same words\r\n\r\n\u3000", None, None)]
    found = {row["doc_id"]: row for row in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [(found[i]["n_lines"], found[i]["n_dropped"]) for i in (1, 2)] == [(1, 0), (1, 1)]


def test_edit_distance():
    rng = random.Random(1)

    def slow(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    for _ in range(500):
        a, b = ("".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(2))
        assert line_dedup.edit_distance(a, b) == slow(a, b)
        spaced = a.replace("c", " "), b.replace("c", " ")
        assert line_dedup.most_edits(*spaced) >= slow(*spaced)
        assert all((line_dedup.edit_distance(a, b, most) <= most) == (slow(a, b) <= most) for most in range(6))


def test_many_pairs_of_lines_are_told_apart_at_once():
    """The quick bound never drops a similar pair, and drops nearly all pairs of unlike lines."""
    rng, lines = random.Random(4), []
    for _ in range(600):
        line = "".join(rng.choices("abcdefgh ", k=rng.randrange(1, 400)))
        letters = list(line)
        for at in rng.choices(range(len(letters)), k=int(len(letters) * rng.uniform(0, 0.3))):
            letters[at] = rng.choice(["", "x", letters[at] + "q"])
        lines += sorted((line, "".join(letters) or "a"), key=len)
    unlike = ["".join(rng.choices("abcdefghijklmnop", k=300)) for _ in range(200)]
    lines += unlike
    sizes = np.array([len(line) for line in lines])
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32) % line_dedup.LETTER_CLASSES
    first = np.arange(0, len(lines), 2)
    found = line_dedup.may_be_similar(codes, np.cumsum(sizes) - sizes, sizes, first, first + 1, 0.8)
    want = np.array([line_dedup.similar(lines[i], lines[i + 1], 0.8) for i in first])
    assert want.sum() > 300 and found[want].all() and not found[600:].any()


def test_many_pairs_of_lines_are_compared_exactly_at_once():
    """Lines of one to many words of 64 letters, on both sides of the limit, are judged as one pair at a time would be."""
    rng, lines = random.Random(7), []
    for _ in range(1500):
        line = "".join(rng.choices("abcdefgh ", k=rng.choice([rng.randrange(1, 70), rng.randrange(120, 140), rng.randrange(300, 330), rng.randrange(630, 650)])))
        cut = rng.randrange(len(line) + 1)
        letters = list(line[cut:] + line[:cut] if rng.random() < 0.1 else line[rng.randrange(1 + len(line) // 6) :])
        for at in rng.choices(range(len(letters)), k=int(len(letters) * rng.uniform(0.05, 0.3))):
            letters[at] = rng.choice(["", "x", letters[at] + "q"])
        lines += sorted((line, "".join(letters) or "a"), key=len)
    sizes = np.array([len(line) for line in lines])
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32) % line_dedup.LETTER_CLASSES
    first = np.arange(0, len(lines), 2)
    found, compared = line_dedup._compare(codes, np.cumsum(sizes) - sizes, sizes, first, first + 1, 0.8)
    want = np.array([line_dedup.similar(lines[i], lines[i + 1], 0.8) for i in first])
    assert (found == want)[compared].all() and found[want].all()
    assert compared.sum() > 1400 and 300 < want[compared].sum() < 1200


def test_letters_that_share_a_number_are_told_apart():
    """Lines of many scripts' letters; the rare ones share a number, so only their texts tell such lines apart."""
    letters = [chr(0x4E00 + i) for i in range(300)]
    rng, texts = random.Random(3), []
    for _ in range(40):
        line = rng.choices(letters, k=60)
        texts += ["".join(line), "".join(line[:55] + rng.choices(letters, k=5)), "".join(rng.choices(letters, k=60))]
    sizes, starts = np.full(len(texts), 60), np.arange(0, len(texts), 3)
    found = line_dedup.similar_groups(texts, starts, starts + 3, np.zeros(len(texts), np.uint64), sizes, 0.8)
    assert found.tolist() == [name for i in range(0, len(texts), 3) for name in (i, i, i + 2)]


def test_a_common_phrase_makes_no_large_group(spark):
    rng = random.Random(6)
    phrase = "this phrase is in every one of the texts"
    texts = [" ".join([*rng.choices(WORDS, k=20), phrase, *rng.choices(WORDS, k=20)]) for _ in range(300)]
    packed = passage_dedup._slice_documents(spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], DOCS)).checkpoint()
    asked = passage_dedup._ask(packed, passage_dedup._repeated_anchors(packed, 50, 2, 40), 50, 2)
    groups: dict[int | bytes, set] = {}
    for row in asked.collect():
        runs = passage_dedup._unpress(row["sizes"], row["runs"])
        anchors, common = np.frombuffer(row["anchors"], np.uint64).tolist(), np.frombuffer(row["common"], bool).tolist()
        for run, anchor, alone in zip(runs, anchors, common, strict=True):
            assert len(run) == 50 or not alone
            groups.setdefault(run if alone else anchor, set()).add(run)
    assert len(groups) > 300 and max(map(len, groups.values())) <= 40


@pytest.mark.parametrize("length,most_runs", [(7, 30_000), (50, 30_000), (50, 3)])
def test_repeated_passages(docs, no_docs, odd_texts, length, most_runs, monkeypatch):
    monkeypatch.setattr(passage_dedup, "SLICE_BYTES", 9000)
    monkeypatch.setattr(passage_dedup, "SLICES_PER_PART", 1)
    texts = [(text or "").encode() for text in odd_texts]
    first: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at : at + length], i)
    found = {row["doc_id"]: row for row in passage_dedup.drop_repeated_passages(docs, length, most_runs).collect()}
    for i, text in enumerate(texts):
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at : at + length] = b"\1" * length
        spans = len(bytes(gone).replace(b"\0", b" ").split())
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"]) == (len(text), sum(gone), spans)
        assert bytes(found[i]["kept"]) == bytes(byte for byte, away in zip(text, gone, strict=True) if not away)
    assert passage_dedup.drop_repeated_passages(no_docs, length).count() == 0
