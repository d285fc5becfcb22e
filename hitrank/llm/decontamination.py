"""Find benchmark items that leaked into documents, also with small changes.

A window of the item's own length is compared with the item in three steps:

1. Documents that share one of an item's rarest runs of five words are
   searched for windows that hold enough of the item's runs, in any order.
   No similar window is left out.
2. SimHash fingerprints of windows and items meet in an index of eight
   blocks.  Two fingerprints within the allowed bits differ in at most
   ``bits // 8`` bits of some block; the index has every such value, so no
   pair within that distance is lost.
3. The exact similarity decides: shared five-word runs over all, both
   counted as often as they occur.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitrank.plans.workspace import shared_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MAX_BITS = 23
BLOCKS, BLOCK_BITS = 8, 8
# Keeps products such as 0.8 * 15 from being rounded up to the next whole number.
ROUNDING = 1e-9
# A larger set of benchmark runs is joined by a shuffle instead of being sent to every task.
BROADCAST_ROWS = 2_000_000


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _with_runs(texts: DataFrame) -> DataFrame:
    """``texts`` with ``runs``: a hash for each run of five words, or one for all words of a shorter text."""
    words = texts.withColumn("words", _words("text"))
    count = F.size("words") - SHINGLE_WORDS
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.greatest(count, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    run = F.transform(starts, lambda at: F.xxhash64(*(F.get("words", at + i) for i in range(SHINGLE_WORDS))))
    return words.withColumn("runs", run).drop("words", "text")


def _fingerprint(runs: str) -> Column:
    """The SimHash of an array of hashes: the bits that over half of them have."""

    def bit_of(value: Column, bit: Column) -> Column:
        return F.call_function("shiftrightunsigned", value, bit).bitwiseAND(F.lit(1))

    def add(result: Column, bit: Column) -> Column:
        ones = F.size(F.filter(runs, lambda run: bit_of(run, bit) == 1))
        value = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        return result.bitwiseOR(F.when(2 * ones > F.size(runs), value).otherwise(F.lit(0).cast("bigint")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), add)


def _block(fingerprint: Column, block: int) -> Column:
    return F.shiftrightunsigned(fingerprint, block * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def _shared(a: str, b: str) -> Column:
    """How many hashes two arrays share, counting repeats."""

    def times(array: str, value: Column) -> Column:
        return F.size(array) - F.size(F.array_remove(array, value))

    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda sum_, run: sum_ + F.least(times(a, run), times(b, run)))


def _rare_runs(items: DataFrame, similarity: float) -> DataFrame:
    """``run, item_key``: for each item its rarest runs, so many that every similar text has one of them.

    A similar text shares at least ``similarity`` of the item's runs, so it
    can't lack more than the rest of them.
    """
    runs = items.select("item_key", "length", F.explode("item_runs").alias("run"))
    counted = runs.join(runs.groupBy("run").agg(F.count(F.lit(1)).alias("times")), "run")
    order = F.row_number().over(Window.partitionBy("item_key").orderBy("times", "run"))
    spare = F.col("length") - F.ceil(similarity * F.col("length") - ROUNDING)
    return counted.withColumn("order", order).where(F.col("order") <= spare + 1).select("run", "item_key").distinct()


def _starts(similarity: float) -> Column:
    """Where the windows of ``runs`` start that can be similar to ``item_runs``.

    A window that starts with a run the item lacks is no better than the next
    one, so only the item's own runs start one, besides the last window.  It
    must hold as many of the item's runs as the similarity asks for.
    """
    size, length = F.size("runs"), F.col("length")
    own = F.filter(F.transform("runs", lambda run, at: F.when(F.array_contains("item_runs", run), at)), lambda at: at.isNotNull())
    last = F.greatest(size - length, F.lit(0))
    need = F.ceil(similarity * (F.least(size, length) + length) / (1 + similarity) - ROUNDING).cast("int")

    def windows(own: Column) -> Column:
        def start(first: Column, order: Column) -> Column:
            begin = F.least(first, last)
            return F.when(F.get(own, order + need - 1) < begin + length, begin)

        return F.array_distinct(F.filter(F.transform(own, start), lambda at: at.isNotNull()))

    # The one-element array names the positions, so that they are found once.
    return F.flatten(F.transform(F.array(own), windows))


def leaked_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, max_bits: int = MAX_BITS) -> DataFrame:
    """``text_key`` and ``item_id`` of every benchmark item found in a text.

    ``text_key`` is ``xxhash64(text)``: copies of a text are searched once.
    ``benchmark`` has ``item_id`` and ``text``.  Case and punctuation do not
    count.  Items under five words can't be told from ordinary language within
    a text, and are found where they are all of it.  Nothing is found in null
    or empty texts.
    """
    shared_folder(docs.sparkSession)
    items = _with_runs(benchmark.select("item_id", "text").distinct()).withColumn("fingerprint", _fingerprint("runs"))
    items = items.withColumns({"length": F.size("runs"), "item_key": F.xxhash64("runs")}).checkpoint().where(F.col("length") > 0)
    unique = items.select("item_key", "length", F.col("runs").alias("item_runs")).dropDuplicates(["item_key"])
    places = _rare_runs(unique, similarity).checkpoint()
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where(F.col("text").isNotNull())
    # The outer form keeps Spark from testing for empty arrays first, which
    # would split every text once more for each of its words.
    runs = _with_runs(texts).select("text_key", F.explode_outer("runs").alias("run"))
    pairs = runs.join(places, "run").select("text_key", "item_key").distinct().checkpoint()
    hit = texts.join(pairs, "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
    hit = _with_runs(hit).checkpoint()
    starts = hit.join(pairs, "text_key").join(unique, "item_key").select("text_key", "length", F.explode(_starts(similarity)).alias("start"))
    found = starts.distinct().groupBy("text_key").agg(F.collect_list(F.struct("start", "length")).alias("windows"))
    windows = (
        hit.join(found, "text_key")
        .select("text_key", "runs", F.explode("windows").alias("window"))
        .select("text_key", "window.length", F.slice("runs", F.col("window.start") + 1, F.col("window.length")).alias("runs"))
    )
    windows = windows.withColumn("fingerprint", _fingerprint("runs")).checkpoint()

    reach = max_bits // BLOCKS
    changes = [sum(1 << bit for bit in bits) for n in range(reach + 1) for bits in combinations(range(BLOCK_BITS), n)]
    blocks = F.array(*(F.struct(F.lit(i).alias("block"), _block(F.col("fingerprint"), i).alias("value")) for i in range(BLOCKS)))
    index = (
        items.select("item_id", "length", F.col("runs").alias("item_runs"), F.col("fingerprint").alias("item_print"), F.explode(blocks).alias("at"))
        .withColumn("change", F.explode(F.array(*map(F.lit, changes))))
        .withColumns({"block": F.col("at.block"), "value": F.col("at.value").bitwiseXOR(F.col("change"))})
        .drop("at", "change")
    )
    probes = windows.select("*", F.explode(blocks).alias("at")).select("*", "at.block", "at.value").drop("at")
    differ = F.col("fingerprint").bitwiseXOR(F.col("item_print"))
    # A pair may meet in several blocks; the first one speaks for it.
    first = reduce(Column.__and__, ((F.col("block") <= i) | (F.bit_count(_block(differ, i)) > reach) for i in range(BLOCKS)))
    shared = _shared("runs", "item_runs")
    alike = shared >= similarity * (F.size("runs") + F.size("item_runs") - shared)
    near = probes.join(index, ["length", "block", "value"]).where(first & (F.bit_count(differ) <= max_bits))
    return near.where(alike).select("text_key", "item_id").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``contaminated`` and ``item_ids``, the items found, in order.

    See :func:`leaked_items` for what counts.  A clean document has an empty
    list; so has every document if the benchmark is empty.
    """
    leaks = leaked_items(docs, benchmark, similarity, max_bits)
    leaks = leaks.groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    items = F.coalesce("item_ids", F.array().cast(leaks.schema["item_ids"].dataType))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(leaks, "text_key", "left")
    return rows.select("doc_id", (F.size(items) > 0).alias("contaminated"), items.alias("item_ids"))
