"""Quality classifier: naive Bayes features in a support vector machine.

A text becomes the set of its n-grams. Two kinds of grams are hashed into one
space: single lower-cased words, and one to three consecutive word shapes. A
shape keeps punctuation and case but no letters (``Word,`` is ``Aa,``), and a
word equal to the one before it has the shape ``=``. Each indicator is scaled
by its log-count ratio between the classes, and a linear hinge-loss model is
fitted to the scaled indicators by dual coordinate descent.

The model is fitted on a bounded sample of labelled documents
(``max_rows``); every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from citylens.llm.text import hash_strings, mix, slices, split_words, unique_per_row

BITS = 18
LABELLED_ROWS = 12_000

# Letters and digits by their shape, applied in this order.
SHAPES = [(r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{Lm}\p{Lt}\p{M}]+", "a"), (r"\p{N}+", "0")]


def gram_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, gram id) of every distinct gram of each text."""
    words = split_words(texts, lower=False)
    shape = words.vocab
    for pattern, sign in SHAPES:
        shape = pc.replace_substring_regex(shape, pattern, sign)
    rows = words.rows
    one = hash_strings(shape)[words.codes] if len(rows) else np.zeros(0, np.uint64)
    again = np.zeros(len(rows), bool)
    again[1:] = (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
    one = np.where(again, np.uint64(61), one)
    two = mix(one[:-1] * np.uint64(3) + one[1:])
    three = mix(two[:-1] * np.uint64(5) + one[2:])
    plain = hash_strings(pc.ascii_lower(words.vocab))[words.codes] if len(rows) else one
    ids = np.concatenate([mix(plain + np.uint64(1)), mix(one), two[rows[1:] == rows[:-1]],
                          three[rows[2:] == rows[:-2]]])
    at = np.concatenate([rows, rows, rows[1:][rows[1:] == rows[:-1]], rows[2:][rows[2:] == rows[:-2]]])
    return unique_per_row(at, ids >> np.uint64(64 - BITS), BITS)


@dataclass
class QualityModel:
    """Weights by gram id and the logistic curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        rows, ids = gram_ids(texts)
        return self.bias + np.bincount(rows, self.weights[ids], minlength=len(texts))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is of good quality."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -500, 500)))


def hinge_fit(samples: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, width: int,
              cost: float = 0.1, epochs: int = 15) -> np.ndarray:
    """Linear hinge-loss weights by dual coordinate descent.

    ``samples`` holds (ids, values) of each row and ``signs`` its class, 1 or
    -1. Costs are balanced, so that both classes weigh the same in total.
    """
    weights = np.zeros(width)
    norms = np.array([v @ v for _, v in samples])
    limit = np.where(signs > 0, cost * len(signs) / max(1, 2 * (signs > 0).sum()),
                     cost * len(signs) / max(1, 2 * (signs < 0).sum()))
    dual = np.zeros(len(signs))
    random = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for i in random.permutation(len(signs)):
            ids, values = samples[i]
            if norms[i] == 0:
                continue
            gap = signs[i] * (weights[ids] @ values) - 1
            new = min(max(dual[i] - gap / norms[i], 0.0), limit[i])
            if new != dual[i]:
                weights[ids] += (new - dual[i]) * signs[i] * values
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3 * cost:
            break
    return weights


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities (Newton steps on
    smoothed targets, so that separable classes keep a finite slope)."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones(len(margins))])
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(b @ x, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (target - p) - 1e-3 * b)
        b += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(b[0]), float(b[1])


def fit_grams(grams: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit the model to gram id sets and their classes.

    A fifth of the rows is held back for the logistic curve. With one class
    only, or no rows, every text gets the share of good rows as its score.
    """
    width = 1 << BITS
    if not len(good) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(width, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    count = {c: 1 + np.bincount(np.concatenate([g for g, y in zip(grams, good) if y == c]), minlength=width)
             for c in (True, False)}
    ratio = np.log(count[True] / good.sum()) - np.log(count[False] / (~good).sum())
    ratio[count[True] + count[False] < 2 + 3] = 0  # seen in fewer than three documents
    ratio = np.append(ratio, 1.0)
    samples = []
    for g in grams:
        ids = np.append(g[ratio[g] != 0], width)
        samples.append((ids, ratio[ids]))
    kept = np.arange(len(good)) % 5 != 0
    weights = hinge_fit([s for s, k in zip(samples, kept) if k], np.where(good[kept], 1, -1), width + 1)
    weights = weights * ratio
    margins = np.array([weights[ids].sum() for (ids, _), k in zip(samples, kept) if not k])
    slope, shift = logistic_curve(margins, good[~kept])
    return QualityModel(weights[:width].astype(np.float32), float(weights[width]), slope, shift)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled documents (doc_id, text, label), chosen by
    a hash of doc_id. A doc_id with several labels takes the smallest; one
    with several texts takes any one of them."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on up to ``max_rows`` of the documents that ``labels`` marks.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is no label). Grams
    are extracted on the executors; the bounded sample of gram sets comes to
    the driver, which fits the linear model.
    """
    def extract(batches):
        for batch in slices(batches):
            rows, ids = gram_ids(batch.column("text"))
            cuts = np.searchsorted(rows, np.arange(1, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.int32()),
                 pa.array([x.astype(np.int32).tobytes() for x in np.split(ids, cuts)], pa.binary())],
                ["doc_id", "label", "grams"])

    sample = labelled_sample(docs, labels, "quality", max_rows)
    kind = sample.schema["doc_id"].dataType.simpleString()
    table = (sample.mapInArrow(extract, f"doc_id {kind}, label int, grams binary")
             .groupBy("doc_id").agg(F.first("label").alias("label"), F.min("grams").alias("grams"))
             .orderBy("doc_id").toArrow())
    good = table["label"].to_numpy() > 0
    return fit_grams([np.frombuffer(x.as_py(), np.int32) for x in table["grams"]], good)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row of ``docs`` with ``quality_score``, from 0 (bad) to 1 (good).

    A null text scores like an empty one. A column of that name is replaced.
    """
    docs = docs.drop("quality_score")

    def score(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.scores(batch.column("text")), pa.float64())],
                [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))
