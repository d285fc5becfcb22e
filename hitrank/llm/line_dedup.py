"""Keep one of each line that repeats, exactly or nearly, across a collection.

Lines are normalised (lower case, single spaces).  Each has a SimHash of its
strings of four letters.  By the pigeonhole principle, few edits leave some
block of a line's text whole, so similar lines share one of the blocks chosen
by their hashes.  Lines meet in a group for each block.  Those within a few
bits of SimHash then show their texts, and similar ones are linked.  Of each
connected set of lines, and of each line that only has exact copies, the
first occurrence stays.

Blocks are taken from the text because blocks of the fingerprint can't do it:
lines with an edit similarity of 0.8 differ in up to 16 of 64 bits, so the
blocks sure to agree would be 3 bits wide.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitrank.llm.batches import slices
from hitrank.llm.hamming import whole_groups
from hitrank.llm.links import connected_components
from hitrank.llm.simhash import RUN, bit_counts, majority
from hitrank.plans.workspace import shared_folder

SIMILARITY = 0.8
# Lines from so many letters on have blocks of so many letters.
BLOCK_LETTERS = {0: 2, 10: 3, 20: 6, 48: 12, 160: 24}
# Blocks of a line that others can meet it by.  A line under 20 letters has no more than 18.
BLOCKS, SHORT_BLOCKS, SHORT_LETTERS = 6, 18, 20
# Bits in which the fingerprints of similar lines may differ.  A short line has too few strings for a steady one.
MAX_BITS, STEADY_LETTERS = 16, 48
# Pairs of lines that are compared at a time, and words of 64 letters that a step of it works on.
PAIRS_AT_ONCE, WORDS_AT_ONCE = 1 << 13, 1 << 13
# Fewer pairs for each word of a step are faster one by one.
FEW_PAIRS = 8
# Letters are numbered by how common they are; all from the last number on share it.
LETTER_CLASSES = 64
# Letters whose strings are hashed at a time.
LETTERS_AT_ONCE = 1 << 17
# Lines of a group that one task compares; a larger group is dealt to several.
GROUP_ROWS = 4096
# A smaller table of documents is sent to the texts instead of moving all texts.
BROADCAST_ROWS = 500_000
# A character that is no white space, so its line isn't blank.
FILLED = r"[^\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def normal_lines(text: str) -> list[str]:
    """The lines of a text in lower case with single spaces; blank ones are empty."""
    return [" ".join(line.lower().split()) for line in text.split("\n")]


def _key(line: str) -> int:
    return xxhash.xxh64_intdigest(line) - (1 << 63)


def _both(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, for all pairs at once."""
    found = (a ^ a >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + b
    found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(29)


def _string_hashes(text: str) -> dict[int, np.ndarray]:
    """Hashes of all strings of each length in use, by where they start."""
    one = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found = {2: _both(one[:-1], one[1:])}
    found[3] = _both(found[2][:-1], one[2:])
    found[4] = _both(found[2][:-2], found[2][2:])
    for size in (3, 6, 12):
        found[2 * size] = _both(found[size][:-size], found[size][size:])
    return found


def _fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of lines of ``sizes`` letters in a row, given the hashes of all strings of four letters."""
    found, counts = np.zeros(len(sizes), np.uint64), np.maximum(sizes - 3, 0)
    runs, ends = -(-counts // RUN), np.cumsum(sizes)
    if not runs.any():
        return found
    firsts = np.cumsum(runs) - runs
    begins = np.repeat(ends - sizes, runs) + RUN * (np.arange(runs.sum()) - np.repeat(firsts, runs))
    cuts = np.stack([begins, np.minimum(begins + RUN, np.repeat(ends - 3, runs))], axis=1)
    # Strings that reach into the next line lie between the runs and are left out.
    parts = bit_counts(np.append(hashes ^ hashes >> np.uint64(32), np.uint64(0)), cuts.ravel())[::2]
    lines = np.flatnonzero(runs)
    found[lines] = majority(np.add.reduceat(parts.astype(np.int64), firsts[lines]), counts[lines])
    return found


def line_blocks(lines: list[str], similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers of lines, a block of each and its SimHash; a line near the next length class has blocks of both."""
    begins = list(BLOCK_LETTERS)
    classes = list(zip(begins, [*begins[1:], float("inf")], BLOCK_LETTERS.values(), strict=True))
    start = 0
    while start < len(lines):
        end, size = start + 1, len(lines[start])
        while end < len(lines) and size + len(lines[end]) <= LETTERS_AT_ONCE:
            size += len(lines[end])
            end += 1
        sizes = np.array([len(line) for line in lines[start:end]])
        hashes, at, of, blocks = _string_hashes("".join(lines[start:end])), 0, [], []
        for number, letters in enumerate(sizes.tolist(), start):
            most = SHORT_BLOCKS if letters < SHORT_LETTERS / similarity else BLOCKS
            for low, high, length in classes:
                if similarity * low <= letters < high and letters >= length:
                    own = hashes[length][at : at + letters - length + 1]
                    own = np.partition(own, 2 * most)[: 2 * most] if len(own) > 2 * most else own
                    own = sorted(set(own.tolist()))[:most]
                    of += [number] * len(own)
                    blocks += own
            at += letters
        if of:
            yield np.array(of), np.array(blocks, np.uint64), _fingerprints(hashes[4], sizes)[np.array(of) - start]
        start = end


def edit_distance(a: str, b: str, most: float = float("inf")) -> int:
    """How many letters to insert, delete or replace to turn ``a`` into ``b``.

    A whole column of the distance table is kept as bits of two numbers.  Once
    the distance is sure to be over ``most``, some number over it is returned.
    """
    start, shorter = 0, min(len(a), len(b))
    while start < shorter and a[start] == b[start]:
        start += 1
    end = 0
    while end < shorter - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    full, distance = (1 << len(a)) - 1, len(a)
    # Where the table grows or falls by one from a row to the next.
    grows, falls = full, 0
    for left, letter in zip(range(len(b) - 1, -1, -1), b, strict=True):
        same = places.get(letter, 0)
        across = (((same & grows) + grows) ^ grows) | same
        more, less = falls | (full & ~(across | grows)), grows & across
        distance += (more >> len(a) - 1 & 1) - (less >> len(a) - 1 & 1)
        if distance - left > most:
            return distance - left
        more, less = more << 1 | 1, less << 1
        grows, falls = full & (less | ~(same | falls | more)), full & more & (same | falls)
    return distance


def most_edits(a: str, b: str, most: float = float("inf")) -> int:
    """An upper bound of the edit distance, often equal to it: common words in the same order stay, the text between them is edited.

    Once the bound is sure to be over ``most``, some number over it is returned.
    """
    # Both get a space at the end, so that every word has one after it.
    a, b, places, at = a + " ", b + " ", {}, 0
    for word in a[:-1].split(" "):
        places[word] = -1 if word in places else at
        at += len(word) + 1
    # The longest run of common words in rising order of their places, kept as chains.
    tops, chains, at = [], [], 0
    for word in b[:-1].split(" "):
        if (place := places.get(word, -1)) >= 0:
            rank = bisect_left(tops, place)
            chain = (place, at, len(word) + 1, chains[rank - 1] if rank else None)
            tops[rank : rank + 1], chains[rank : rank + 1] = [place], [chain]
        at += len(word) + 1
    edits, a_end, b_end, chain = 0, len(a), len(b), chains[-1] if chains else None
    while chain and edits <= most:
        place, at, size, chain = chain
        left, right = a[place + size : a_end], b[at + size : b_end]
        if left != right:
            edits += edit_distance(left, right)
        a_end, b_end = place, at
    return edits if edits > most else edits + edit_distance(a[:a_end], b[:b_end], most - edits)


def similar(a: str, b: str, similarity: float) -> bool:
    """Whether the edit distance is at most ``1 - similarity`` of the longer line."""
    allowed = (1 - similarity) * max(len(a), len(b)) + 1e-9
    if abs(len(a) - len(b)) > allowed:
        return False
    return most_edits(a, b, allowed) <= allowed or edit_distance(a, b, allowed) <= allowed


def _near(prints: np.ndarray, sizes: np.ndarray, i, j, similarity: float) -> np.ndarray:
    """Whether lines i and j, the shorter one first, are of similar length and SimHash."""
    bits = np.bitwise_count(prints[i] ^ prints[j])
    return (sizes[i] >= similarity * sizes[j] - 1e-6) & ((bits <= MAX_BITS) | (sizes[i] < STEADY_LETTERS))


def _letter_classes(text: str) -> np.ndarray:
    """The letters of a text as numbers below ``LETTER_CLASSES``; only the rarest share one, the last."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.bincount(letters)
    classes = np.full(len(counts), LETTER_CLASSES - 1, np.uint8)
    common = np.argsort(-counts, kind="stable")[: LETTER_CLASSES - 1]
    classes[common] = np.arange(len(common))
    return classes[letters]


def _letter_counts(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each class of letters stands in each line; the lines are in a row."""
    found, start = np.zeros((len(sizes), LETTER_CLASSES), np.int16), 0
    for line, size in enumerate(sizes.tolist()):
        found[line] = np.minimum(np.bincount(codes[start : start + size], minlength=LETTER_CLASSES), 1 << 14)
        start += size
    return found


def _alike_in_letters(counts: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines i and j, the shorter one first, have few enough letters that the other one lacks.

    Each letter that only one of them has needs an edit, so others are sure to be different.
    """
    found = np.zeros(len(i), bool)
    for at in range(0, len(i), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        lacking = np.maximum(counts[j[part]] - counts[i[part]], 0).sum(axis=1, dtype=np.int64)
        found[part] = lacking <= (1 - similarity) * sizes[j[part]] + 1e-9
    return found


def _edits(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Edit distances of lines i and j, the shorter one first; some number over ``most`` where the distance is.

    All distance tables advance together, each column as bits like in
    ``edit_distance``, in words of 64 rows.  Lines within ``most`` edits never
    leave a band along the diagonal, so only its words are worked out.  All
    lines i need as many words; both lines get the same letters at the end to
    fill the last one, which changes no distance.
    """
    one, top, words = np.uint64(1), np.uint64(63), int(-(-sizes[i].max() // 64))
    longer, rows = sizes[j] - sizes[i], np.arange(len(i)) * LETTER_CLASSES
    ends = 64 * words + longer

    def padded(lines: np.ndarray, width: int) -> np.ndarray:
        at = np.arange(width)[:, None]
        return np.where(at < sizes[lines], codes[np.minimum(starts[lines] + at, len(codes) - 1)], 0)

    # For each word, pair and class of letters the bits where the shorter line has them.
    places = np.zeros((words, len(i) * LETTER_CLASSES), np.uint64)
    shorter, word = padded(i, 64 * words).reshape(words, 64, -1) + rows, np.arange(words)[:, None]
    for bit in range(64):
        places[word, shorter[:, bit]] |= np.uint64(1 << bit)
    above, below = int(((most + longer) // 2).max()), int(((most - longer) // 2).max())
    grows, falls = np.full((words, len(i)), ~np.uint64(0)), np.zeros((words, len(i)), np.uint64)
    last, found = min(below // 64, words - 1), np.zeros(len(i), np.int64)
    # The distance at the lower end of the band's last word.
    distance = np.full(len(i), 64 * (last + 1))
    for column, letters in enumerate(padded(j, int(ends.max())) + rows, 1):
        if last < min((column + below - 1) // 64, words - 1):
            last += 1
            distance += 64
        more, less = np.ones(len(i), np.uint64), np.zeros(len(i), np.uint64)
        for n in range(max(column - above - 1, 0) // 64, last + 1):
            same, up, down = places[n][letters], grows[n], falls[n]
            kept = same | down
            same |= less
            across = (((same & up) + up) ^ up) | same
            rise, fall = down | ~(across | up), up & across
            left, right = rise << one | more, fall << one | less
            more, less = rise >> top, fall >> top
            grows[n], falls[n] = right | ~(kept | left), left & kept
        distance += more.view(np.int64) - less.view(np.int64)
        if column >= 64 * words:
            found = np.where(ends == column, distance, found)
    return found


def _compare(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """As ``may_be_similar``, and whether that was worked out from the letters; a few long lines are only compared in length."""
    most = ((1 - similarity) * sizes[j] + 1e-9).astype(np.int64)
    found, compared = sizes[j] - sizes[i] <= most, np.zeros(len(i), bool)
    wanted = np.flatnonzero(found)
    wanted = wanted[np.argsort(sizes[i[wanted]], kind="stable")]
    words = -(-sizes[i[wanted]] // 64)
    # Lines of similar length go together.
    for same in np.split(wanted, np.flatnonzero(np.diff(np.ceil(4 * np.log2(words)))) + 1):
        if len(same):
            band = int(most[same[-1]]) // 64 + 2
            step = max(WORDS_AT_ONCE // band, 1)
            for at in range(0, len(same), step):
                part = same[at : at + step]
                if len(part) >= FEW_PAIRS * band:
                    found[part] = _edits(codes, starts, sizes, i[part], j[part], most[part]) <= most[part]
                    compared[part] = True
    return found, compared


def may_be_similar(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines i and j, the shorter one first, can be similar; if not, they are sure to be different.

    ``codes`` are the letters of all lines as numbers below ``LETTER_CLASSES``.
    """
    return _compare(codes, starts, sizes, i, j, similarity)[0]


def similar_groups(texts: list[str], starts: np.ndarray, ends: np.ndarray, prints: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """For each text the first one that similar texts of its group link it to.

    Groups are the ranges ``starts`` to ``ends``, each from short to long
    texts.  In each turn one text of every group, or more where groups are
    few, meets those after it that it isn't linked to yet.
    """
    sizes, labels = sizes.astype(np.int64), np.arange(len(texts))
    codes = _letter_classes("".join(texts))
    counts = _letter_counts(codes, sizes)
    # Whether a line has letters that share a number.
    rare = counts[:, -1] > 0
    letters = np.cumsum(sizes) - sizes
    at, ends = starts.copy(), ends.copy()
    while len(at):
        found, met = [], 0
        while len(at) and met < PAIRS_AT_ONCE:
            at, ends = at[at + 1 < ends], ends[at + 1 < ends]
            others = ends - at - 1
            i = np.repeat(at, others)
            j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(others) - others, others)
            near = np.flatnonzero((labels[i] != labels[j]) & _near(prints, sizes, i, j, similarity))
            near = near[_alike_in_letters(counts, sizes, i[near], j[near], similarity)]
            found.append((i[near], j[near]))
            met, at = met + len(near), at + 1
        i, j = (np.concatenate(side) for side in zip(*found, strict=True))
        left, compared = _compare(codes, letters, sizes, i, j, similarity)
        i, j = i[left], j[left]
        unsure = (rare[i] & rare[j]) | ~compared[left]
        for a, b, ask in zip(i.tolist(), j.tolist(), unsure.tolist(), strict=True):
            if labels[a] != labels[b] and (not ask or similar(texts[a], texts[b], similarity)):
                low, high = sorted((labels[a], labels[b]))
                # No text before the first one of a group, or after its last, has its labels.
                labels[high:][labels[high:] == high] = low
    return labels


def _with_partner(groups: np.ndarray, prints: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """The rows with a near line in their group; groups are in one piece, from short to long lines."""
    paired, step = np.zeros(len(groups), bool), 1
    left = np.flatnonzero(groups[1:] == groups[:-1])
    while len(left):
        near = _near(prints, sizes, left, left + step, similarity)
        paired[left[near]] = paired[left[near] + step] = True
        step += 1
        left = left[left + step < len(groups)]
        left = left[groups[left] == groups[left + step]]
    return np.flatnonzero(paired)


def _occurrences(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            of, at, keys = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                found = [(number, _key(line)) for number, line in enumerate(normal_lines(text or "")) if line]
                of += [row] * len(found)
                at += [number for number, _ in found]
                keys += [key for _, key in found]
            own = [column.take(pa.array(of, pa.int32())) for column in batch.columns[:2]]
            yield pa.record_batch([*own, pa.array(at, pa.int32()), pa.array(keys, pa.int64())], ["doc_id", "doc_key", "line_no", "line_key"])

    return docs.select("doc_id", "doc_key", "text").mapInArrow(run, "doc_id bigint, doc_key bigint, line_no int, line_key bigint")


_MEETING = "node bigint, size int, fingerprint bigint, line_key bigint"


def _blocks_of(docs: DataFrame, similarity: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = list(dict.fromkeys(line for text in batch.column(0).to_pylist() for line in normal_lines(text or "") if line))
            keys, sizes = np.array([_key(line) for line in lines], np.int64), np.array([len(line) for line in lines], np.int32)
            for of, blocks, prints in line_blocks(lines, similarity):
                columns = [blocks.view(np.int64), sizes[of], prints.view(np.int64), keys[of]]
                yield pa.record_batch([pa.array(column) for column in columns], ["node", "size", "fingerprint", "line_key"])

    return docs.select("text").mapInArrow(run, _MEETING)


def _meetings(rows: DataFrame, similarity: float, group_rows: int) -> DataFrame:
    """The lines with a near one in their group, as ``rows`` has them, and whether their group is ``crowded``.

    A group with more than ``group_rows`` rows is crowded: its rows pass as they
    are, a few at a time.  All others take their smallest ``line_key`` as ``node``.
    Lines that share many blocks then meet once, and not once for each block.
    """

    def paired(rows: pa.Table) -> pa.RecordBatch:
        node, size, prints, keys = (column.to_numpy() for column in rows.columns)
        fresh = np.append(True, (node[1:] != node[:-1]) | (keys[1:] != keys[:-1]))
        node, size, prints, keys = node[fresh], size[fresh], prints[fresh], keys[fresh]
        at = _with_partner(node, prints.view(np.uint64), size, similarity)
        node, keys = node[at], keys[at]
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1])) if len(at) else at
        names = np.repeat(np.minimum.reduceat(keys, starts), np.diff(np.append(starts, len(at)))) if len(at) else keys
        return _record(names, size[at], prints[at], keys, False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowded = None, None
        for batch in batches:
            fresh = pa.Table.from_batches([batch])
            held = fresh if held is None else pa.concat_tables([held, fresh])
            node = held.column(0).to_numpy()
            if crowded is not None:
                more = int(np.searchsorted(node, crowded, "right"))
                yield _record(*(column.to_numpy() for column in held.slice(0, more).columns), True)
                held, node = held.slice(more), node[more:]
            if len(node):
                last = int(np.searchsorted(node, node[-1]))
                if last:
                    yield paired(held.slice(0, last))
                    held, node = held.slice(last), node[last:]
                if len(node) > group_rows:
                    crowded = node[0]
                    yield _record(*(column.to_numpy() for column in held.columns), True)
                    held = held.slice(len(node))
        if held is not None and held.num_rows:
            yield paired(held)

    ordered = rows.repartition("node").sortWithinPartitions("node", "size", "line_key")
    return ordered.mapInArrow(run, f"{_MEETING}, crowded boolean")


def _record(node: np.ndarray, size: np.ndarray, prints: np.ndarray, keys: np.ndarray, crowded: bool) -> pa.RecordBatch:
    columns = [node, size, prints, keys, np.full(len(node), crowded)]
    return pa.record_batch([pa.array(column) for column in columns], ["node", "size", "fingerprint", "line_key", "crowded"])


def _near_lines(docs: DataFrame, similarity: float, group_rows: int) -> DataFrame:
    """Groups of lines in which every line has a near one: ``node, size, fingerprint, line_key``."""
    found = _meetings(_blocks_of(docs, similarity), similarity, group_rows).checkpoint()
    large = found.where("crowded").drop("crowded").distinct()
    # Every two parts of a large group make a group of their own, of at most about ``group_rows`` rows.
    parts = large.groupBy("node").agg(F.ceil(2.5 * F.count("*") / group_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("line_key"), F.col("parts")).cast("int")
    dealt = large.join(parts, "node").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    node = F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other"))
    again = _meetings(dealt.select(node.alias("node"), "size", "fingerprint", "line_key"), similarity, 1 << 30)
    return found.where("not crowded").unionByName(again).drop("crowded").distinct()


def _join_texts(docs: DataFrame, some: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to ``some`` on ``doc_key``; texts only move if ``some`` has many rows."""
    some = some.checkpoint()
    return docs.join(F.broadcast(some) if some.count() <= BROADCAST_ROWS else some, "doc_key", how)


def line_links(lines: DataFrame, docs: DataFrame, similarity: float, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between the keys of similar lines.

    ``lines`` has each different line once: ``line_key`` and ``first``, where
    it stands.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts, ends in whole_groups(batches, ("node",)):
            keys, sizes, prints = (rows.column(name).to_numpy() for name in ("line_key", "size", "fingerprint"))
            labels = similar_groups(rows.column("line").to_pylist(), starts, ends, prints.view(np.uint64), sizes, similarity)
            linked = np.flatnonzero(labels != np.arange(len(keys)))
            yield pa.record_batch([pa.array(keys[linked]), pa.array(keys[labels[linked]])], ["a", "b"])

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, found = [], []
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                lines = normal_lines(text)
                found += [lines[number] for number in wanted]
                keys += [_key(lines[number]) for number in wanted]
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(found, pa.string())], ["line_key", "line"])

    near = _near_lines(docs, similarity, group_rows).checkpoint()
    places = lines.join(near.select("line_key").distinct(), "line_key", "left_semi")
    places = places.groupBy("first.doc_key").agg(F.collect_list("first.line_no").alias("wanted"))
    sources = _join_texts(docs.select("doc_key", "text"), places, "inner").select("text", "wanted")
    texts = sources.mapInArrow(texts_of, "line_key bigint, line string").dropDuplicates(["line_key"])
    # Groups are small in bytes but take long, so Spark must not put many into one task.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = near.join(texts, "line_key").repartition(parts, "node").sortWithinPartitions("node", "size", "line_key")
    return groups.mapInArrow(compare, "a bigint, b bigint")


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    Documents are taken in order of ``doc_id``, nulls first, then of a hash
    of their text; rows equal in both are one document and come out alike.
    Blank lines stay and are not counted.  A null text stays null.  All other
    columns pass through, except that ``n_lines`` and ``n_dropped`` replace
    columns of those names.
    """
    shared_folder(docs.sparkSession)
    rest = [name for name in docs.columns if name not in ("text", "n_lines", "n_dropped")]
    named = docs.select(F.struct(*rest).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    keyed = named.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    found = _occurrences(keyed).checkpoint()
    place = F.struct("doc_id", "doc_key", "line_no")
    lines = found.groupBy("line_key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    lines = lines.checkpoint()
    groups = connected_components(line_links(lines, keyed, similarity)).withColumnRenamed("id", "line_key")
    linked = lines.join(groups, "line_key").groupBy("component").agg(F.min("first").alias("kept"))
    kept = lines.join(groups.join(linked, "component"), "line_key", "left").select("line_key", "n", "first", "kept")
    kept = kept.where((F.col("n") > 1) | F.col("kept").isNotNull()).select("line_key", F.coalesce("kept", "first").alias("kept"))

    spare = found.join(kept, "line_key").where(~place.eqNullSafe(F.col("kept")))
    spare = spare.groupBy("doc_key").agg(F.collect_set("line_no").alias("spare"))
    numbered = F.transform(F.split("text", "\n"), lambda line, at: F.struct(line.alias("line"), at.alias("at")))
    left = F.filter(numbered, lambda part: ~F.array_contains("spare", part["at"]))
    text = F.when(F.col("spare").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda part: part["line"]), "\n"))
    filled = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(FILLED)))
    out = _join_texts(keyed, spare, "left")
    columns = [text.alias("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns if name in ("text", *rest)]
    return out.select(*columns, F.coalesce(filled, F.lit(0)).alias("n_lines"), F.coalesce(F.size("spare"), F.lit(0)).alias("n_dropped"))
