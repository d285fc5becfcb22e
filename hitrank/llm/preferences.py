"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with are rendered once, as the
prompt.  What follows is rendered for each, with the spans that training
may learn from: the assistant's own words and the mark that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|{role}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    before, after = BEGIN.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _tail(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(_head(turn), _tail(turn))), "")


def _learned(turns: Column) -> Column:
    """Where the learned spans of the rendered turns start and end, in characters."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(_tail(turn))
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == LEARNED_ROLE, F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: ``prompt``, ``chosen``, ``rejected`` and the learned spans of both.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``.  Turns are taken in order of ``turn``; repeated rows
    count once, and of different turns with one number, each stands, in order
    of role and text.  A null role or text is an empty one.  A pair without
    rows on one side has an empty completion there; if one conversation begins
    with all of the other, the other's completion is empty.  Rows of another
    or no side, or without a pair, belong to no conversation.
    """
    part = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = {side: F.sort_array(F.collect_set(F.when(F.col("side") == side, part))) for side in ("chosen", "rejected")}
    known = turns.where(F.col("side").isin(*sides) & F.col("pair_id").isNotNull())
    pairs = known.groupBy("pair_id").agg(*(turns_.alias(side) for side, turns_ in sides.items()))

    def same(at: Column) -> Column:
        one, two = F.get("chosen", at), F.get("rejected", at)
        return (one["role"] == two["role"]) & (one["text"] == two["text"])

    longest = F.least(F.size("chosen"), F.size("rejected"))
    places = F.when(longest > 0, F.sequence(F.lit(0), longest - 1)).otherwise(F.array().cast("array<int>"))
    apart = F.coalesce(F.get(F.filter(places, lambda at: ~same(at)), F.lit(0)), longest)
    split = pairs.withColumn("shared", apart)
    rest = {side: F.slice(side, F.col("shared") + 1, F.greatest(F.size(side), F.lit(1))) for side in sides}
    return split.select(
        "pair_id",
        F.col("shared").alias("n_prompt_turns"),
        _render(F.slice("chosen", F.lit(1), F.col("shared"))).alias("prompt"),
        *(_render(turns_).alias(side) for side, turns_ in rest.items()),
        *(_learned(turns_).alias(f"{side}_spans") for side, turns_ in rest.items()),
    )
