"""Benchmark decontamination by winnowing.

Benchmark items and documents are reduced to fingerprints: of every window of
consecutive word k-grams, the smallest hash is kept. Equal passages have equal
fingerprints, so with k-grams of ``GRAM`` words and windows of
``span - GRAM + 1`` grams, every shared passage of ``span`` words has one in
common. Documents whose fingerprints join with those of the benchmark are
looked at again: each hit is extended word by word to both sides, and counts
if it reaches ``span`` words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.llm.text import shared_table

# Everything that is no word character: ASCII other than digits and a-z.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 5
# Fingerprint rows of the benchmark up to which they are sent to every executor (about 200 bytes each).
BROADCAST_ROWS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: str) -> str:
    """SQL for the 64-bit hashes of a text's words, in order; a null text has none."""
    words = f"split(translate({text}, '{UPPER}', '{LOWER}'), r'{NO_WORD}')"
    return f"array_remove(transform(coalesce({words}, array('')), w -> xxhash64(w)), xxhash64(''))"


def grams(gram: int) -> str:
    """SQL for the hashes of all ``gram`` consecutive words in the array ``h``."""
    words = ", ".join(f"get(h, i + {k})" for k in range(gram))
    return f"IF(size(h) >= {gram}, transform(sequence(0, size(h) - {gram}), i -> xxhash64({words})), array())"


def winnowed(gram: int, span: int) -> str:
    """SQL for the distinct smallest hashes of the windows of grams in ``h``.
    Windows at the end of a text are shorter."""
    others = "".join(f", get(g, i + {k})" for k in range(1, span - gram + 1))
    least = f"transform(g, (x, i) -> least(x{others}))" if others else "g"
    return f"flatten(transform(array({grams(gram)}), g -> array_distinct({least})))"


def located(rows: DataFrame, key: list[str], gram: int, span: int) -> DataFrame:
    """Where the grams of the array ``prints`` stand in ``h``, one row each.

    ``print`` is the gram and ``at`` its first word. ``left`` has the hashes of
    the words before it, nearest first, and ``right`` those from it on, as far
    as a passage of ``span`` words over the gram can reach.
    """
    reach = span - gram
    entry = (f"named_struct('print', g[i], 'at', i, "
             f"'left', reverse(slice(h, greatest(i - {reach}, 0) + 1, least(i, {reach}))), "
             f"'right', slice(h, i + 1, {span}))")
    places = "filter(transform(g, (x, i) -> IF(array_contains(prints, x), i, -1)), i -> i >= 0)"
    return rows.select(*key, F.inline(F.expr(
        f"flatten(transform(array({grams(gram)}), g -> transform({places}, i -> {entry})))")))


def equal_run(a: str, b: str) -> Column:
    """How many leading entries two arrays share."""
    return F.expr(f"array_position(array_append(zip_with({a}, {b}, (x, y) -> x <=> y), false), false) - 1")


def survey(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> tuple[DataFrame, DataFrame]:
    """What documents (doc_id, text) share with benchmark items (item_id, text).

    A passage is ``span`` consecutive words of an item, or the whole item if it
    has fewer words. Texts and items without words share nothing.

    Returns the number of words of each document (doc_id, text_key, n_words, a
    row for each row of ``docs``) and the distinct documents that hold a
    passage: doc_id, text_key (a hash of the text), n_hit (words inside
    passages) and items (the ids of the items they come from).
    """
    key = ["doc_id", "text_key"]
    items = benchmark.select("item_id", F.expr(word_hashes("text")).alias("h"))
    # The whole of a short item is one gram; there are fewer than ``span`` such lengths.
    short = [n for (n,) in items.where(F.size("h").between(1, span - 1)).select(F.size("h")).distinct().collect()]
    forms = [(GRAM, span, F.size("h") >= span), *((n, n, F.size("h") == n) for n in sorted(short))]
    known = reduce(DataFrame.union, (
        located(items.where(of_size).withColumn("prints", F.expr(winnowed(gram, wide))), ["item_id"], gram, wide)
        .withColumn("gram", F.lit(gram)).withColumn("span", F.lit(wide)) for gram, wide, of_size in forms))
    known = shared_table(known.drop("at").distinct(), "benchmark-prints")

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if known_rows <= BROADCAST_ROWS else df

    known_rows = known.count()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.expr(word_hashes("text")).alias("h"))
    prints = ", ".join(winnowed(gram, wide) for gram, wide, _ in forms)
    # A row without a print stands for each document; the others are hits.
    found = (rows.select(*key, F.size("h").cast("long").alias("n_words"),
                         F.explode(F.expr(f"concat(array(CAST(NULL AS BIGINT)), {prints})")).alias("print"))
             .join(small(known.select("print", F.lit(True).alias("hit")).distinct()), "print", "left")
             .where("hit OR print IS NULL"))
    found = shared_table(found, "document-prints")
    likely = shared_table(found.where("hit").groupBy(*key).agg(F.collect_set("print").alias("prints")), "likely")
    again = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
             .join(likely.withColumnRenamed("doc_id", "likely_id"),
                   F.expr("doc_id <=> likely_id") & (F.xxhash64("text") == likely["text_key"]))
             .select("doc_id", likely["text_key"], "prints", F.expr(word_hashes("text")).alias("h")))
    passages = []
    for gram, wide, _ in forms:
        theirs = known.where(F.col("gram") == gram).where(F.col("span") == wide).select(
            "item_id", "print", F.col("left").alias("item_left"), F.col("right").alias("item_right"))
        passages.append(located(again, key, gram, wide).join(small(theirs), "print")
                        .withColumn("back", equal_run("left", "item_left"))
                        .withColumn("ahead", equal_run("right", "item_right"))
                        .where(F.col("back") + F.col("ahead") >= wide)
                        .select(*key, "item_id", F.expr("sequence(at - back, at + ahead - 1)").alias("words")))
    shared = reduce(DataFrame.union, passages).groupBy(*key).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("words")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    return found.where("print IS NULL").drop("print", "hit"), shared


def contamination_report(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """One row for every row of ``docs``: doc_id, n_words, n_hit and items, as
    in ``survey``; 0 and no items where nothing is shared."""
    rows, shared = survey(docs, benchmark, span)
    shared = shared.withColumnRenamed("doc_id", "shared_id")
    return (rows.join(shared, F.expr("doc_id <=> shared_id") & (rows["text_key"] == shared["text_key"]), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array()).alias("items")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """The documents that share no passage with the benchmark, unchanged.

    The keys of the others are written first, so that Spark knows their size
    when it chooses the join.
    """
    _, shared = survey(docs, benchmark, span)
    shared = shared_table(shared.select(F.col("doc_id").alias("shared_id"), "text_key"), "contaminated")
    return docs.join(shared, docs["doc_id"].eqNullSafe(shared["shared_id"])
                     & (F.xxhash64(docs["text"]) == shared["text_key"]), "left_anti")
