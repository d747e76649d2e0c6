"""Toxicity by a classifier chain.

The chain predicts one category after another and overall toxicity last. Each
model sees the words of a text and the probabilities that the models before it
gave. In training those probabilities come from models that did not see the
row, so that later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from citylens.llm.licenses import PUNCTUATION
from citylens.llm.quality import hinge_fit, labelled_sample, logistic_curve
from citylens.llm.text import hash_strings, mix, slices, split_words, unique_per_row

BITS = 20
LABELLED_ROWS = 10_000
LEAST_DOCUMENTS = 8  # labelled documents that a word must stand in
CHANCE = 30.0  # chi-square of word and mark below which a word is left out
FOLDS = 3
COPY = 0.8  # similarity of word sets from which texts are near copies

# A toxic document belongs to a category if it has one of its words.
CATEGORIES = {
    "insult": ["idiot", "moron", "loser", "clown", "scum", "fool", "jerk"],
    "contempt": ["stupid", "worthless", "pathetic", "trash", "disgusting", "garbage"],
}


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, word id) of the distinct words of each text."""
    words = split_words(texts)
    plain = hash_strings(pc.utf8_trim(words.vocab, PUNCTUATION)) >> np.uint64(64 - BITS)
    return unique_per_row(words.rows, plain[words.codes] if len(words.codes) else plain, BITS)


@dataclass
class Link:
    """One model of the chain: weights of words, of earlier probabilities, and
    the curve from margin to probability."""

    name: str
    weights: np.ndarray
    earlier: np.ndarray
    bias: float
    curve: tuple[float, float]

    def probability(self, rows: np.ndarray, ids: np.ndarray, before: np.ndarray) -> np.ndarray:
        margin = np.bincount(rows, self.weights[ids], minlength=len(before)) + before @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(self.curve[0] * margin + self.curve[1], -500, 500)))


def telling(sets: list[np.ndarray], marked: np.ndarray) -> np.ndarray:
    """Which words go with the mark, or against it, beyond chance."""
    def documents(rows: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate([*(sets[i] for i in rows), np.zeros(0, int)]).astype(int), minlength=1 << BITS)

    n, m = len(sets), marked.sum()
    every, both = documents(np.arange(n)).astype(float), documents(np.flatnonzero(marked))
    spread = np.maximum(every * (n - every) * m * (n - m), 1)
    return (every >= LEAST_DOCUMENTS) & (n * (n * both - every * m) ** 2 >= CHANCE * spread)


def fit_link(name: str, sets: list[np.ndarray], before: np.ndarray, marked: np.ndarray) -> Link:
    """Fit one linear model; a fifth of the rows sets its curve. With one class
    only, every text gets the share of marked rows."""
    n = before.shape[1]
    if marked.all() or not marked.any():
        share = (marked.sum() + 1) / (len(marked) + 2)
        return Link(name, np.zeros(1 << BITS, np.float32), np.zeros(n), 0.0, (0.0, float(np.log(share / (1 - share)))))
    words = telling(sets, marked)
    sets = [x[words[x]] for x in sets]
    tail = (1 << BITS) + np.arange(n + 1)
    samples = [(np.concatenate([x, tail]), np.concatenate([np.ones(len(x)), p, [1.0]])) for x, p in zip(sets, before)]
    kept = np.arange(len(marked)) % 5 != 0
    weights = hinge_fit([x for x, k in zip(samples, kept) if k], np.where(marked[kept], 1, -1), (1 << BITS) + n + 1, cost=1.0)
    margins = np.array([weights[i] @ v for (i, v), k in zip(samples, kept) if not k])
    return Link(name, weights[:1 << BITS].astype(np.float32), weights[tail[:-1]], float(weights[-1]),
                logistic_curve(margins, marked[~kept]))


def fit_chain(sets: list[np.ndarray], marks: dict[str, np.ndarray]) -> list[Link]:
    """Fit the chain to word id sets and the marks of each category, in order."""
    fold, before, chain = np.arange(len(sets)) // 5 % FOLDS, np.zeros((len(sets), 0)), []
    for name, marked in marks.items():
        chain.append(fit_link(name, sets, before, marked))
        if name == list(marks)[-1]:
            break
        unseen = np.zeros(len(sets))
        for k in range(FOLDS):
            rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            link = fit_link(name, [sets[i] for i in rest], before[rest], marked[rest])
            rows = np.repeat(np.arange(len(own)), [len(sets[i]) for i in own])
            unseen[own] = link.probability(rows, np.concatenate([*(sets[i] for i in own), np.zeros(0, int)]).astype(int), before[own])
        before = np.column_stack([before, unseen])
    return chain


def without_copies(sets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Rows to learn from: near copies with the same label count once.

    Otherwise the words of one toxic text with many copies would look toxic.
    Equal smallest hashes, three at a time in four ways, only suggest a copy. It
    is one if the two word sets have a similarity of ``COPY`` or more.
    """
    seen, kept = defaultdict(list), []
    seeds = np.arange(1, 13, dtype=np.uint64)[:, None] << np.uint64(40)
    for k, x in enumerate(sets):
        least = mix(seeds + x.astype(np.uint64)).min(1) if len(x) else np.zeros(12, np.uint64)
        keys = [(bool(toxic[k]), i, least[i:i + 3].tobytes()) for i in range(0, 12, 3)]
        if not any(similar(x, sets[j]) for j in {j for key in keys for j in seen[key]}):
            kept.append(k)
            for key in keys:
                seen[key].append(k)
    return np.array(kept, int)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of distinct ids share ``COPY`` of all their ids."""
    if min(len(a), len(b)) < COPY * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both >= COPY * (len(a) + len(b) - both)


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, list[str]] = CATEGORIES,
                 max_rows: int = LABELLED_ROWS) -> list[Link]:
    """Fit on up to ``max_rows`` of the documents that ``labels`` (doc_id,
    toxic) marks. Words are extracted on the executors; the bounded sample of
    word id sets comes to the driver."""
    def extract(batches):
        for batch in slices(batches):
            rows, ids = word_ids(batch.column("text"))
            cuts = np.searchsorted(rows, np.arange(1, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.int32()),
                 pa.array([x.astype(np.int32).tobytes() for x in np.split(ids, cuts)], pa.binary())],
                ["doc_id", "label", "words"])

    sample = labelled_sample(docs, labels, "toxic", max_rows)
    kind = sample.schema["doc_id"].dataType.simpleString()
    table = (sample.mapInArrow(extract, f"doc_id {kind}, label int, words binary")
             .groupBy("doc_id").agg(F.first("label").alias("label"), F.min("words").alias("words"))
             .orderBy("doc_id").toArrow())
    sets = [np.frombuffer(x.as_py(), np.int32) for x in table["words"]]
    toxic = table["label"].to_numpy() > 0
    kept = without_copies(sets, toxic)
    sets, toxic = [sets[i] for i in kept], toxic[kept]
    marks = {k: toxic & np.array([np.isin(word_ids(pa.array([" ".join(v)]))[1], x).any() for x in sets], bool)
             for k, v in categories.items()}
    return fit_chain(sets, marks | {"toxic": toxic})


def score_toxicity(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """doc_id of every row of ``docs`` with a probability for each category of
    the chain, toxic last. A null text scores like an empty one."""
    def score(batches):
        for batch in slices(batches):
            rows, ids = word_ids(batch.column("text"))
            before = np.zeros((batch.num_rows, 0))
            for link in chain:
                before = np.column_stack([before, link.probability(rows, ids, before)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, before.T.copy())],
                                             ["doc_id", *(x.name for x in chain)])

    return docs.select("doc_id", "text").mapInArrow(
        score, StructType([docs.schema["doc_id"], *(StructField(x.name, DoubleType()) for x in chain)]))
