"""Language-model scores from a hashed maximum-entropy model.

The softmax over all words is factored: given the tokens before it, a token's
class is chosen, and then its leaf within that class. Each of the most frequent
words has a leaf of its own. The others share leaves by their ending, and within
a shared leaf the smoothed counts decide. Together this is a distribution over all
words, with one unknown word per leaf.

Each choice is a softmax over hashed features: the word before, the two words
before as a pair, and the second word before alone (a skip), each together with
the class chosen so far. Their weights correct the frequencies of the branches.
Rare words before are seen by their ending. The number of feature slots grows with
the corpus.

Training documents are counted and learned from in full. Each task takes
gradient steps over its own documents; between rounds the tasks' weights are
averaged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.llm.text import hash_strings, mix, shared_table, slices, split_words

BRANCHES = 16  # choices at each class
LEVELS = 2
LEAVES = BRANCHES ** LEVELS
OWN_LEAF = LEAVES // 2  # frequent words with a leaf of their own; the last leaf is the end of a text
BLOCK = 1024  # feature slots in a row of weights
ROUNDS = 2
BATCH = 4096
SMOOTHING = 0.1
# Words with at least this share of all tokens are known to every task, so they are at most its inverse.
FREQUENT_SHARE = 1 / 50_000
END = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the distinct words of all texts and of their endings, with
    the end of a text last; which of them each token is (words, then one end for
    each text); and where texts start."""
    words = split_words(texts)
    word = np.append(hash_strings(words.vocab), END)
    ending = np.append(hash_strings(pc.utf8_slice_codeunits(words.vocab, -2)) if len(word) > 1 else word[:0], END)
    codes = words.codes if len(words.codes) else np.zeros(0, np.int64)
    return (word, ending, np.insert(codes, words.starts[1:], len(word) - 1),
            words.starts + np.arange(len(words.starts)))


def lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in the sorted ``table``, and whether it is there."""
    at = np.minimum(np.searchsorted(table, values), max(0, len(table) - 1))
    return at, table[at] == values if len(table) else np.zeros(len(values), bool)


@dataclass
class Vocabulary:
    """Counts of the training tokens. ``words`` (sorted hashes) and ``counts``
    are the frequent ones, ``own`` the most frequent, which have a leaf of their
    own; ``table`` has all (word, ending, n)."""

    table: DataFrame
    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    total: int
    distinct: int
    leaf_log: np.ndarray

    @property
    def log_total(self) -> float:
        return float(np.log10(self.total + SMOOTHING * (self.distinct + 1)))

    @property
    def slots(self) -> int:
        """Feature slots for a corpus of this size. They grow with the cube root of
        the tokens, so the weights that tasks send stay below their input."""
        return BLOCK * math.ceil(128 * self.total ** (1 / 3) / BLOCK + 1)


def as_context(frequent: np.ndarray, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """What each word is as context: itself if frequent, otherwise its ending."""
    return np.where(lookup(frequent, word)[1] | (word == END), word, ending)


def leaves(own: np.ndarray, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """The leaf of each word."""
    out = OWN_LEAF + (mix(ending) % np.uint64(LEAVES - OWN_LEAF - 1)).astype(np.int64)
    at, there = lookup(own, word)
    out[there] = at[there]
    out[word == END] = LEAVES - 1
    return out


def count_words(docs: DataFrame) -> Vocabulary:
    """Count the tokens of all ``docs`` (text)."""
    def count(batches):
        for batch in slices(batches):
            word, ending, codes, _ = tokens(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending.view(np.int64)),
                                              pa.array(np.bincount(codes, minlength=len(word)))], ["word", "ending", "n"])

    counted = shared_table(docs.select("text").mapInArrow(count, "word long, ending long, n long")
                           .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counted.where(F.col("n") >= max(1, total * FREQUENT_SHARE)).select("word", "n").toArrow()
    words, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.lexsort((words, -counts))
    own = np.sort([w for w in words[order[:OWN_LEAF + 1]] if w != END][:OWN_LEAF]).astype(np.uint64)
    order = np.argsort(words)

    def by_leaf(batches):
        for batch in batches:
            word, ending, n = (batch.column(c).to_numpy() for c in ("word", "ending", "n"))
            of = leaves(own, word.view(np.uint64), ending.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEAVES)),
                                              pa.array(np.bincount(of, n, LEAVES).astype(np.int64)),
                                              pa.array(np.bincount(of, minlength=LEAVES))], ["leaf", "n", "words"])

    by = counted.mapInArrow(by_leaf, "leaf long, n long, words long").groupBy("leaf").agg(
        F.sum("n").alias("n"), F.sum("words").alias("words")).toPandas().set_index("leaf")
    by = by.reindex(range(LEAVES), fill_value=0)
    return Vocabulary(counted, words[order], counts[order], own, total, distinct,
                      np.log10(by["n"].to_numpy() + SMOOTHING * (by["words"].to_numpy() + 1)))


def context_keys(seen: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The context of each token, one array per kind of feature; ``seen`` is what
    each token is as context."""
    one = np.concatenate([[END], seen[:-1]])[:len(seen)]
    two = np.concatenate([[END], one[:-1]])[:len(seen)]
    two[starts[:-1]] = END
    return [mix(one), mix(one * np.uint64(3) + two), mix(two + np.uint64(7))]


def usual_choices(leaf_log: np.ndarray) -> np.ndarray:
    """Log probabilities of the branches by counts alone, a row for each class,
    level by level."""
    share, rows = 10 ** (leaf_log - leaf_log.max()), []
    for _ in range(LEVELS):
        share = share.reshape(-1, BRANCHES)
        rows.append(np.log(share / share.sum(1, keepdims=True)))
        share = share.sum(1)
    return np.concatenate(rows[::-1]).astype(np.float32)


def choices(keys: list[np.ndarray], leaf: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The choices on the way to the leaf of each token, all of the first level
    first: the class each is made in, the slots of its features, a row per kind,
    and the branch taken."""
    kind = np.uint16 if slots <= 1 << 16 else np.int32  # 16-bit numbers sort fastest
    within, seen, taken = [], [], []
    for level in range(LEVELS):
        within.append(leaf // BRANCHES ** (LEVELS - level) + (BRANCHES ** level - 1) // (BRANCHES - 1))
        path = mix(within[-1] + 1)
        seen.append([((((key ^ path) * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(32)) * np.uint64(slots)
                      >> np.uint64(32)).astype(kind) for key in keys])
        taken.append(leaf // BRANCHES ** (LEVELS - level - 1) % BRANCHES)
    return np.concatenate(within), np.concatenate(seen, 1), np.concatenate(taken)


def odds(usual: np.ndarray, weights: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Log odds of the branches, a row per choice. The features' weights correct
    the ``usual`` ones in place. They are bounded, so that no sum of their powers overflows."""
    x = usual
    for slots in seen:
        x += weights.take(slots, 0)
    return np.clip(x, -40, 40, out=x)


def learn(usual: np.ndarray, weights: np.ndarray, steps: np.ndarray, keys: list[np.ndarray],
          leaf: np.ndarray) -> None:
    """One pass of gradient steps. ``steps`` counts how often each feature was
    seen; frequent features take smaller steps."""
    ones = np.ones(BRANCHES, np.float32)  # a product with it sums short rows fastest
    rows = weights.view(f"V{weights.itemsize * BRANCHES}").ravel()  # each row as one value, to write it at once
    for a in range(0, len(leaf), BATCH):
        within, seen, taken = choices([key[a:a + BATCH] for key in keys], leaf[a:a + BATCH], len(weights))
        miss = np.exp(odds(usual.take(within, 0), weights, seen))
        miss *= (-1 / (miss @ ones))[:, None]
        miss[np.arange(len(taken)), taken] += 1
        for slots in seen:
            order = np.argsort(slots, kind="stable")
            slots = slots[order]
            first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
            slots, times = slots[first].astype(np.intp), np.diff(np.append(first, len(order)))
            change = miss.take(order[first], 0)
            again = times > 1  # most slots are seen once in a batch and need no sum
            if again.any():
                n = times[again]
                change[again] = np.add.reduceat(miss.take(order[np.repeat(again, times)], 0), np.cumsum(n) - n)
            now = steps.take(slots) + times.astype(np.float32)
            steps[slots] = now
            change *= (1 / np.sqrt(4 * now + 20))[:, None]
            change += weights.take(slots, 0)
            rows[slots] = change.view(rows.dtype).ravel()


def log_choices(usual: np.ndarray, weights: np.ndarray, keys: list[np.ndarray], leaf: np.ndarray) -> np.ndarray:
    """The log probability of each token's leaf, given its context."""
    out, ones = np.empty(len(leaf)), np.ones(BRANCHES, np.float32)
    for a in range(0, len(leaf), BATCH):
        within, seen, taken = choices([key[a:a + BATCH] for key in keys], leaf[a:a + BATCH], len(weights))
        x = odds(usual.take(within, 0), weights, seen)
        out[a:a + BATCH] = (x[np.arange(len(taken)), taken] - np.log(np.exp(x) @ ones)).reshape(LEVELS, -1).sum(0)
    return out


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Branch weights by feature slot, learned from all ``docs`` (text) in rounds;
    each document is used in one of them."""
    own, frequent, blocks = vocabulary.own, vocabulary.words, vocabulary.slots // BLOCK
    usual = usual_choices(vocabulary.leaf_log)
    start = np.zeros((vocabulary.slots, BRANCHES), np.float32)
    for turn in range(ROUNDS):
        def task(batches, start=start):
            weights, steps = start.copy(), np.zeros(len(start), np.float32)
            for batch in slices(batches):
                word, ending, codes, starts = tokens(batch.column("text"))
                learn(usual, weights, steps, context_keys(as_context(frequent, word, ending)[codes], starts),
                      leaves(own, word, ending)[codes])
            if steps.any():
                part = TaskContext.get().partitionId()
                # Weighted by what the task saw of each feature.
                sums = np.concatenate([weights * steps[:, None], steps[:, None]], 1).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(blocks)), pa.array(np.full(blocks, part)),
                     pa.array([sums[k * BLOCK:(k + 1) * BLOCK].tobytes() for k in range(blocks)], pa.binary())],
                    ["block", "part", "sums"])

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in table["sums"])
            return pa.table({"block": table["block"][:1], "part": table["part"][:1],
                             "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

        kind = "block long, part long, sums binary"
        chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        sums = chosen.mapInArrow(task, kind)
        # Added up in two steps, so that no task gets the weights of all tasks.
        for group in (F.expr("part % 64"), F.lit(0).cast("long")):
            sums = sums.withColumn("part", group).groupBy("block", "part").applyInArrow(add, kind)
        new = sums.orderBy("block").toArrow()["sums"].to_pylist()
        if new:
            total = np.concatenate([np.frombuffer(x, np.float32).reshape(BLOCK, BRANCHES + 1) for x in new])
            start = np.where(total[:, -1:] > 0, total[:, :-1] / np.maximum(total[:, -1:], 1), start).astype(np.float32)
    return start


def score_texts(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text): doc_id, n_tokens,
    n_known (tokens seen in training), base_score and score, the log10
    probabilities of the text by smoothed word counts alone and by the model.

    A null or empty text is one token, the end. Counts of frequent words are
    known to every task; other words are joined with the table of counts.
    """
    frequent, own, leaf_log = vocabulary.words, vocabulary.own, vocabulary.leaf_log
    logs, usual = np.log10(vocabulary.counts + SMOOTHING), usual_choices(leaf_log)

    def score(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            word, ending, codes, starts = tokens(batch.column("text"))
            leaf = leaves(own, word, ending)[codes]
            context = log_choices(usual, weights, context_keys(as_context(frequent, word, ending)[codes], starts), leaf)
            context = context / np.log(10) - leaf_log[leaf]
            at, there = lookup(frequent, word)
            known = np.where(there, logs[at] if len(logs) else 0.0, 0.0)[codes]
            word, there = word[codes], there[codes]
            n = batch.num_rows
            rows = np.repeat(np.arange(n), np.diff(starts))
            sums = [np.add.reduceat(x, starts[:-1]) for x in (known, context, there.astype(np.int64))]
            rare = mix(word[~there]) ^ rows[~there].astype(np.uint64)  # one id for each word of a text
            _, first, times = np.unique(rare, return_index=True, return_counts=True)
            ids, none = row + np.arange(n), pa.nulls
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), batch.column("doc_id"), none(n, pa.int64()), pa.array(np.diff(starts)),
                 pa.array(sums[2]), pa.array(sums[0]), pa.array(sums[1])], names)
            m = len(first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows[~there][first]]), none(m, batch.column("doc_id").type),
                 pa.array(word[~there][first].view(np.int64)), pa.array(times), none(m, pa.int64()),
                 none(m, pa.float64()), none(m, pa.float64())], names)
            row += n

    names = ["row", "doc_id", "word", "n_tokens", "n_known", "known", "context"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = shared_table(docs.select("doc_id", "text").mapInArrow(
        score, f"row long, doc_id {kind}, word long, n_tokens long, n_known long, known double, context double"), "scored")
    rare = (found.where("word IS NOT NULL").select("row", "word", F.col("n_tokens").alias("times"))
            .join(vocabulary.table.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                                F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare")))
    counts = F.col("known") + F.coalesce("rare", F.lit(0.0))
    return (found.where("word IS NULL").drop("word").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (counts - F.col("n_tokens") * vocabulary.log_total).alias("base_score"),
        (counts + F.col("context")).alias("score")))
