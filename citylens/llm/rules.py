"""Quality rules by distribution divergence.

Each document is reduced to two histograms: characters by class, and the most
common words of its language against all other words. A language's reference
is the median share of each class over its documents. A document fails if the Jensen-Shannon
distance to its reference is too large, or if it breaks one of the plain rules
on length and repetition. Short documents have noisy histograms, so they are
judged by the plain rules only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.llm.text import shared_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
# Everything but letters and white space.
MARKS = r"[^\p{L}\x20\x09-\x0D]+"

# The most common words of each language, as they stand in running text.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}

MIN_WORDS = 10
MAX_REPEATED = 20  # per cent of the words
GUARD_WORDS = 40  # fewer words: histograms are not compared
GUARD_REFERENCE = 2_000  # words a language needs for a reference
MAX_CHARACTER_DISTANCE = 0.18
MAX_WORD_DISTANCE = 0.45


def repeated_words(words: str, window: int = 5) -> str:
    """SQL for how many words lie in windows that occur twice or more.

    Windows are compared by a 64-bit hash. Only texts with a repeated window
    sort their windows to find the places.
    """
    hashed = f"transform({words}, w -> xxhash64(w))"
    gram = ", ".join(f"get(h, i + {k})" for k in range(window))
    grams = f"transform(sequence(0, size(h) - {window}), i -> xxhash64({gram}))"
    order = "sort_array(transform(g, (x, i) -> struct(x AS x, i AS i)))"
    twice = ("sort_array(transform(filter(s, (e, k) -> coalesce(e.x = get(s, k - 1).x, false) "
             "OR coalesce(e.x = get(s, k + 1).x, false)), e -> e.i))")
    # Each place covers its window up to the next place.
    cover = f"aggregate(transform(p, (x, k) -> least({window}, coalesce(get(p, k + 1) - x, {window}))), 0, (a, x) -> a + x)"
    places = f"transform(array({order}), s -> transform(array({twice}), p -> {cover})[0])[0]"
    counted = f"transform(array({grams}), g -> IF(size(array_distinct(g)) = size(g), 0, {places}))[0]"
    return f"transform(array({hashed}), h -> IF(size(h) < {window}, 0, {counted}))[0]"


def without(pattern: str) -> Column:
    """The length of the text without what matches ``pattern``."""
    return F.length(F.regexp_replace("text", pattern, ""))


def distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of counts."""
    p, q = (f"transform({x}, v -> v / greatest(aggregate({x}, 0D, (a, v) -> a + v), 1D))" for x in (p, q))
    half = "aggregate(zip_with({0}, {1}, (x, y) -> IF(x > 0, x * log2(2 * x / (x + y)), 0D)), 0D, (a, v) -> a + v)"
    return F.expr(f"sqrt(greatest(0D, {half.format(p, q)} + {half.format(q, p)}) / 2)")


def features(docs: DataFrame, common_words: dict[str, list[str]]) -> DataFrame:
    """Counts for the rules, one row for each row of ``docs`` (doc_id, text,
    lang): doc_id, text_key, language, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, and the histograms ``characters`` (capitals,
    symbols, other marks, white space, other letters) and ``common`` (each
    common word, other words). A null text has no words. Languages without a
    word list are judged together, by their characters only."""
    text = F.coalesce("text", F.lit(""))
    lists = [F.when(F.col("lang") == k, F.array(*map(F.lit, v))) for k, v in common_words.items()]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"),
                       F.when(F.col("lang").isin(*common_words), F.col("lang")).otherwise("").alias("language"),
                       F.coalesce(*lists, F.array().cast("array<string>")).alias("top"),
                       F.expr(f"array_remove(split(coalesce(text, ''), r'{SPACE}'), '')").alias("words"))
    rows = rows.select(
        "doc_id", "text_key", "language", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - without(SYMBOLS)).cast("long").alias("n_symbols"),
        F.expr(r"""transform(array(filter(split(text, '\n'), x -> x rlike r'[^\x20\x09-\x0D]')),
                             x -> size(x) - size(array_distinct(x)))[0]""").cast("long").alias("n_dup_lines"),
        F.expr(repeated_words("words")).cast("long").alias("n_repeat_words"),
        F.length("text").alias("size"), (F.length("text") - without(r"\p{Lu}+")).alias("capitals"),
        (F.length("text") - without(MARKS)).alias("marks"),
        F.expr("""transform(array(filter(words, w -> array_contains(top, w))),
                            c -> array_append(transform(top, t -> size(filter(c, w -> w = t))), size(words) - size(c)))[0]
               """).cast("array<double>").alias("common"))
    return rows.withColumn("characters", F.expr(
        "array(capitals, n_symbols, marks - n_symbols, size - word_chars, word_chars - marks - capitals)")
        .cast("array<double>")).drop("size", "capitals", "marks")


def judge(docs: DataFrame, common_words: dict[str, list[str]] = COMMON_WORDS) -> DataFrame:
    """Features of every row of ``docs`` with base_failed, character_distance,
    word_distance and kept.

    base_failed: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEATED`` per
    cent of them in repeated windows. The distances are null where a guard
    applies: the document or its language's reference has too few words.
    """
    found = shared_table(features(docs, common_words), "rule-features")
    width = max([1, *(len(v) + 1 for v in common_words.values())])

    def usual(column: str, total: str, n: int) -> Column:
        share = [F.percentile_approx(F.get(column, F.lit(i)) / F.greatest(F.lit(1), total), 0.5) for i in range(n)]
        return F.filter(F.array(*share), lambda x: x.isNotNull())

    long = found.where(F.col("n_words") >= GUARD_WORDS)
    reference = long.groupBy("language").agg(
        F.sum("n_words").alias("reference_words"),
        usual("characters", F.expr("aggregate(characters, 0D, (a, v) -> a + v)"), 5).alias("usual_characters"),
        usual("common", F.col("n_words"), width).alias("usual_common"))
    judged = (F.col("n_words") >= GUARD_WORDS) & (F.col("reference_words") >= GUARD_REFERENCE)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    # A row per language that has a word list, and one for the others.
    return (found.join(F.broadcast(reference), "language", "left")
            .withColumn("base_failed", failed)
            .withColumn("character_distance", F.when(judged, distance("characters", "usual_characters")))
            .withColumn("word_distance", F.when(judged, distance("common", "usual_common")))
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, unchanged."""
    bad = judge(docs).where("NOT kept").select(F.col("doc_id").alias("bad_id"), "text_key").distinct()
    bad = shared_table(bad, "rule-rejects")
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"])
                     & (F.xxhash64(docs["text"]) == bad["text_key"]), "left_anti")
