"""Best-fit packing: documents placed whole into sequences with little padding.

A sequence has several capacities: tokens, documents, and attention cost (the
sum of squared piece lengths). A piece goes into the open sequence that it fits
under every capacity and that it leaves with the smallest weighted norm of
what remains. Long pieces are placed first.

Every task packs its own documents in rounds, so nothing is shuffled. Sequences
with room left stay open for the next round. What a task leaves open at its
end is its last few sequences, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from citylens.llm.encoders import encode
from citylens.llm.text import slices

# Tokens whose pieces are placed together, longest first.
ROUND_TOKENS = 1 << 23


class Sequences:
    """The open sequences of a task and what is left of their capacities."""

    def __init__(self, capacity: Iterable[int], weights: Iterable[float]):
        self.capacity = np.array(list(capacity), np.int64)
        self.scale = np.array(list(weights)) / self.capacity
        self.left = np.zeros((0, len(self.capacity)), np.int64)
        self.id = np.zeros(0, np.int64)
        self.opened = 0

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of each piece."""
        sequence, offset = np.zeros_like(lengths), np.zeros_like(lengths)
        order = np.argsort(-lengths, kind="stable")
        for pieces in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(pieces):
                sequence[pieces], offset[pieces] = self.place_equal(int(lengths[pieces[0]]), len(pieces))
        still = (self.left > 0).all(1)
        self.left, self.id = self.left[still], self.id[still]
        return sequence, offset

    def place_equal(self, length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places for ``count`` pieces of one length. The best sequence stays
        the best for the next piece as long as that fits, so each is filled
        before the next one is used."""
        need = np.array([length, 1, length * length])
        room = (self.left // need).min(1)
        fits = np.flatnonzero(room)
        norm = (((self.left[fits] - need) * self.scale) ** 2).sum(1)
        best = fits[np.argsort(norm, kind="stable")]
        each = int((self.capacity // need).min())
        new = max(0, -(-(count - int(room.sum())) // each))
        if new:
            best = np.append(best, np.arange(len(self.id), len(self.id) + new))
            room = np.append(room, np.full(new, each))
            self.left = np.concatenate([self.left, np.tile(self.capacity, (new, 1))])
            self.id = np.append(self.id, np.arange(self.opened, self.opened + new))
            self.opened += new
        stops = np.cumsum(room[best])
        at = np.searchsorted(stops, np.arange(count), side="right")
        into = best[at]
        earlier = np.arange(count) - (stops - room[best])[at]
        offset = self.capacity[0] - self.left[into, 0] + earlier * length
        self.left -= np.bincount(into, minlength=len(self.id))[:, None] * need
        return self.id[into], offset


def cut(tokenizer: str, batch: pa.RecordBatch, sequence_tokens: int, end_id: int) -> pa.Table:
    """The pieces of a slice of documents. Only documents longer than a
    sequence have several; the first takes what full pieces leave."""
    ids, stops = encode(tokenizer, batch.column("text"), end_id)
    size = np.diff(stops)
    count = -(-size // sequence_tokens)
    row = np.repeat(np.arange(len(size)), count)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    last = size[row] - (count[row] - 1 - piece) * sequence_tokens
    start = np.maximum(last - sequence_tokens, 0)
    raw = ids.astype("<u4", copy=False).view(np.uint8)
    return pa.table({
        "doc_id": batch.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": start,
        "length": last - start,
        "ids": pa.array([raw[4 * a:4 * b].tobytes() for a, b in zip(stops[row] + start, stops[row] + last)], pa.binary())})


def pack_whole(docs: DataFrame, tokenizer: str, sequence_tokens: int = 2048, sequence_documents: int | None = None,
               attention_cost: int | None = None, weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
               end_id: int = 0) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text), packed into few sequences.

    Each document is its ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Only a document of more than ``sequence_tokens`` is cut,
    into full pieces after a first one that may be shorter. A repeated row is
    packed again. No documents give no rows; other columns are ignored.

    A sequence holds at most ``sequence_tokens`` tokens, ``sequence_documents``
    pieces and a sum of squared piece lengths of ``attention_cost``, which a
    full piece must fit. Without the last two, only tokens limit a sequence.
    ``weights`` are those of the three capacities in the norm.

    One row per piece: doc_id, piece (from 0), start (its document's ids before
    it), length, ids (little-endian unsigned 32 bit), sequence_id and offset
    (its place, without gaps). A task holds one round of pieces in memory, or
    one whole text if that is longer.
    """
    capacity = (sequence_tokens, sequence_documents or sequence_tokens, attention_cost or sequence_tokens ** 2)
    if capacity[2] < sequence_tokens ** 2:
        raise ValueError("a full piece costs more attention than a sequence may")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, open_ones = TaskContext.get().partitionId() << 33, Sequences(capacity, weights)
        waiting, tokens = [], 0

        def close() -> Iterator[pa.RecordBatch]:
            pieces = pa.concat_tables(waiting)
            sequence, offset = open_ones.place(pieces["length"].to_numpy())
            yield from (pieces.append_column("sequence_id", pa.array(sequence + first))
                        .append_column("offset", pa.array(offset)).to_batches())

        for batch in slices(batches):
            waiting.append(cut(tokenizer, batch, sequence_tokens, end_id))
            tokens += int(waiting[-1]["length"].to_numpy().sum())
            if tokens >= ROUND_TOKENS:
                yield from close()
                waiting, tokens = [], 0
        if waiting:
            yield from close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        placed, f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")
