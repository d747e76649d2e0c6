"""Ranked search for the words of given items, without an index of the documents.

All terms of the items form one Aho-Corasick automaton. Every term has a blank
on both sides, and every sign between words is read as a blank, so only whole
words match. The automaton runs over the texts themselves: a first scan counts
the documents of each term, a second one counts the occurrences in each
document and adds up the scores of the items that a term belongs to. A task
keeps no more than the best documents of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.llm.text import slices

# Bytes of item texts that are searched for at once; more items take more scans.
BLOCK_BYTES = 2 << 20
# Scores of documents for items that a task holds at once.
BLOCK_SCORES = 4 << 20
# ASCII letters in lower case; other ASCII characters but digits end a word.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split(b" ")


@dataclass
class Terms:
    """The distinct terms of some items, and the items of each term."""

    terms: list[bytes]
    items: np.ndarray  # items of all terms in a row
    starts: np.ndarray  # where the items of each term start

    @classmethod
    def of(cls, texts: list[str | None], item: list[int]) -> Terms:
        pairs = sorted({(w, i) for t, i in zip(texts, item) for w in words(t) if w})
        sizes = Counter(w for w, _ in pairs)  # in the order of the pairs
        starts = np.cumsum([0, *sizes.values()], dtype=np.int64)
        return cls(list(sizes), np.array([i for _, i in pairs], np.int64), starts)

    def __getstate__(self):
        return self.terms, self.items, self.starts

    def __setstate__(self, state):
        self.terms, self.items, self.starts = state

    @cached_property
    def automaton(self):
        """Built once in each task; bytes are written as characters 0 to 255."""
        import ahocorasick

        found = ahocorasick.Automaton()
        for k, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", k)
        found.make_automaton()
        return found

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of words of each text, and for every term in it the row
        of the text, the term and its occurrences."""
        raw = [b"", *pc.fill_null(texts, "").cast(pa.binary()).to_pylist(), b""]
        plain = b" ".join(raw).translate(PLAIN)
        stops = np.cumsum([len(x) + 1 for x in raw[:-1]])  # the blank after each text ends it
        inside = np.frombuffer(plain, np.uint8) != 32
        before = np.concatenate([[0], np.cumsum(inside[1:] & ~inside[:-1])])
        n = np.diff(before[stops - 1])
        if not self.terms:
            none = np.zeros(0, np.int64)
            return n, none, none, none
        hits = np.fromiter(chain.from_iterable(self.automaton.iter(plain.decode("latin-1"))), np.int64).reshape(-1, 2)
        row = np.searchsorted(stops, hits[:, 0]) - 1
        key, tf = np.unique(row * len(self.terms) + hits[:, 1], return_counts=True)
        return n, key // len(self.terms), key % len(self.terms), tf


def corpus_counts(docs: DataFrame, terms: Terms) -> tuple[int, int, np.ndarray]:
    """The documents that have words, all their words, and the documents of
    each term."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms.terms) + 2, np.int64)
        for batch in slices(batches):
            n, _, term, _ = terms.count(batch.column("text"))
            total += np.concatenate([np.bincount(term, minlength=len(terms.terms)), [(n > 0).sum(), n.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["what", "n"])

    rows = docs.select("text").mapInArrow(counted, "what long, n long").groupBy("what").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms.terms) + 2, np.int64)
    total[rows["what"].to_numpy()] = rows["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def best(found: pa.Table, top: int) -> pa.Table:
    """The first ``top`` rows of each item: highest score, then smallest doc_id."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    item = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < top))


def scorer(terms: Terms, items: int, top: int, documents: int, length: int, weight: np.ndarray) -> Callable:
    """A function from batches of documents to the best of them for each item."""
    sizes = np.diff(terms.starts)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, least = None, np.zeros(items)
        rows = max(1, BLOCK_SCORES // max(1, items))
        for batch in (x.slice(k, rows) for x in slices(batches) for k in range(0, len(x), rows)):
            n, row, term, tf = terms.count(batch.column("text"))
            norm = 50 + 50 * n * documents // max(1, length)
            value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[row]))
            size = sizes[term]
            at = np.arange(size.sum()) + np.repeat(terms.starts[term] - (np.cumsum(size) - size), size)
            # Sums stay below 2 ** 53, where doubles are exact.
            score = np.bincount(np.repeat(row, size) * items + terms.items[at], np.repeat(value, size), len(n) * items)
            score = score.reshape(len(n), items)
            doc, item = np.nonzero((score > 0) & (score >= least))
            new = pa.table({"item": item, "doc_id": batch.column("doc_id").take(pa.array(doc)),
                            "score": score[doc, item].astype(np.int64)})
            held = best(new if held is None else pa.concat_tables([held, new]), top)
            full, place = np.unique(held["item"].to_numpy(), return_counts=True)
            last = np.cumsum(place) - 1
            least[full[place == top]] = held["score"].to_numpy()[last[place == top]]
        if held is not None:
            yield from held.combine_chunks().to_batches()

    return scored


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` highest-scoring ``docs`` (doc_id, text) of each of ``items``
    (item_id, text): item_id, rank (from 1), doc_id and score.

    Words are runs of ASCII letters, digits and any characters beyond ASCII;
    only A to Z are lower-cased. A word that few documents have counts more, a
    further occurrence counts less, and so does one in a long document:

        weight = floor(1000 ln((2 N + 2) / (2 df + 1)))
        score  = sum of weight * (10^9 tf div (1000 tf + 20 (50 + 50 n N div L)))

    with N documents that have words, L words in all, n in the document, df
    documents with the term and tf occurrences. Equal scores are ordered by
    doc_id, null last. Documents that share no term with an item, or only terms
    of weight 0, are not among its results; null texts have no terms. Items
    with one item_id are one item. Repeated documents are found each time.
    """
    texts = items.select("item_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().to_pydict()
        ids = list(dict.fromkeys(part["item_id"]))
        number = {x: k for k, x in enumerate(ids)}
        terms = Terms.of(part["text"], [number[x] for x in part["item_id"]])
        documents, length, df = corpus_counts(docs, terms)
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
        scored = scorer(terms, len(ids), top, documents, length, weight)
        rows = docs.select("doc_id", "text").mapInArrow(scored, f"item long, doc_id {kind}, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = items.sparkSession.createDataFrame(
            list(enumerate(ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        rows = (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        found = rows if found is None else found.union(rows)
    return found
