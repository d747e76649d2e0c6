"""Preference pairs as training text.

Two conversations answer the same request, one preferred to the other. Their
longest common run of first turns is rendered once as the prompt. What follows
in each is its completion, with the spans that a model is to learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conversations(turns: DataFrame, name: str) -> DataFrame:
    """One array of turns per pair_id, ordered by turn, then role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("pair_id").agg(F.array_sort(F.collect_list(turn)).alias(name))


def rendered(turns: str, head: str, tail: str) -> str:
    return f"array_join(transform({turns}, t -> concat({head}, t.text, {tail})), '')"


def format_preferences(chosen: DataFrame, rejected: DataFrame, start: str = "<|", stop: str = "|>\n",
                       end: str = "<|end|>\n", learn: str = "assistant") -> DataFrame:
    """Prompt and completions of every pair in both ``chosen`` and
    ``rejected`` (pair_id, turn, role, text).

    A turn is rendered as start, role, stop, text, end. One row per pair_id:
    prompt, prompt_turns, chosen, rejected, and chosen_spans and
    rejected_spans, arrays of (start, length) in characters of the completion.
    Spans cover the text and end mark of the turns by ``learn``; all else is
    masked.

    Turns are equal if role and text are; their numbers only set the order. A
    null role or text is empty. Equal conversations have empty completions,
    and a conversation that continues the other leaves that one empty. Pairs
    with one side only, or a null pair_id, give no row.
    """
    head, tail = (f"concat('{start}', t.role, '{stop}')", f"'{end}'")
    both = conversations(chosen, "a").join(conversations(rejected, "b"), "pair_id")
    same = "zip_with(a, b, (x, y) -> coalesce(x.role = y.role AND x.text = y.text, false))"
    both = both.withColumn("n", F.expr(f"array_position(array_append({same}, false), false) - 1").cast("int"))
    rest = {"chosen": "slice(a, n + 1, size(a))", "rejected": "slice(b, n + 1, size(b))"}
    both = both.select("pair_id", "n", "a", *(F.expr(x).alias(f"{k}_turns") for k, x in rest.items()))

    def spans(turns: str) -> str:
        size = f"length(concat({head}, t.text, {tail}))"
        before = f"aggregate(slice({turns}, 1, i), 0, (s, t) -> s + {size})"
        span = f"IF(t.role = '{learn}', struct({before} + length({head}) AS start, length(t.text) + length({tail}) AS length), NULL)"
        return f"filter(transform({turns}, (t, i) -> {span}), s -> s IS NOT NULL)"

    return both.select("pair_id", F.expr(rendered("slice(a, 1, n)", head, tail)).alias("prompt"),
                       F.col("n").alias("prompt_turns"),
                       *(F.expr(rendered(f"{k}_turns", head, tail)).alias(k) for k in rest),
                       *(F.expr(spans(f"{k}_turns")).alias(f"{k}_spans") for k in rest))
