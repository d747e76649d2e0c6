"""Packing: documents concatenated and cut into training sequences.

Two passes give every token its place in one long stream. The first encodes
the documents and numbers the tokens within each partition. The totals of the
partitions, one row each, are summed up to global offsets. The second pass cuts
the stream at multiples of the sequence length. Only the last sequence can be
shorter than the others, so there is no padding elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.llm.encoders import encode
from citylens.llm.text import shared_table, slices

# Tokens in a stored run; longer documents take several runs.
RUN_TOKENS = 1 << 14


def encoded_runs(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The documents as runs of token ids (little-endian unsigned 32 bit).

    ``run_part`` is the partition that encoded the run, ``run_first`` the
    number of tokens before it there, ``start`` the tokens before it in its
    document.
    """
    def runs(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, stops = encode(tokenizer, batch.column("text"), end_id)
            size = np.diff(stops)
            count = (size + RUN_TOKENS - 1) // RUN_TOKENS
            row = np.repeat(np.arange(len(size)), count)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * RUN_TOKENS
            a = stops[row] + start
            b = np.minimum(a + RUN_TOKENS, stops[row + 1])
            raw = ids.astype("<u4", copy=False).view(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(size[row]), pa.array(start),
                 pa.array([raw[4 * x:4 * y].tobytes() for x, y in zip(a, b)], pa.binary()),
                 pa.array(np.full(len(row), part, np.int64)), pa.array(before + a)],
                ["doc_id", "doc_tokens", "start", "ids", "run_part", "run_first"])
            before += int(stops[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        runs, f"doc_id {kind}, doc_tokens long, start long, ids binary, run_part long, run_first long")


def pack(docs: DataFrame, tokenizer: str, sequence_tokens: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text), packed into sequences.

    Each document is its ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. A repeated row is packed again. One row per piece:
    doc_id, doc_tokens, start and length (the piece within its document), ids
    (little-endian unsigned 32 bit), sequence_id and offset (its place). The
    pieces of a sequence leave no gap. No documents give no rows.
    """
    runs = shared_table(encoded_runs(docs, tokenizer, end_id), "packing-runs")
    # One row per partition of the first pass.
    totals = runs.groupBy("run_part").agg(F.max(F.col("run_first") + F.length("ids") / 4).cast("long").alias("total"))
    bases = totals.select("run_part", (F.sum("total").over(Window.orderBy("run_part")) - F.col("total")).alias("base"))
    first = F.col("base") + F.col("run_first")
    size = F.lit(sequence_tokens)
    return (runs.join(F.broadcast(bases), "run_part")
            .withColumn("first", first)
            .withColumn("last", F.col("first") + (F.length("ids") / 4).cast("long") - 1)
            .withColumn("sequence_id", F.explode(F.expr(
                f"sequence(first div {sequence_tokens}, last div {sequence_tokens})")))
            .withColumn("from", F.greatest(F.col("sequence_id") * size, "first"))
            .withColumn("length", F.least((F.col("sequence_id") + 1) * size - 1, "last") - F.col("from") + 1)
            .select("doc_id", "doc_tokens", (F.col("start") + F.col("from") - F.col("first")).alias("start"), "length",
                    F.substring("ids", ((F.col("from") - F.col("first")) * 4 + 1).cast("int"),
                                (F.col("length") * 4).cast("int")).alias("ids"),
                    "sequence_id", (F.col("from") - F.col("sequence_id") * size).alias("offset")))


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from ``pack``: sequence_id, ids, and the starts of the
    pieces in them (``bounds``), for masks between documents."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, X'', (a, x) -> a || x.ids)").alias("ids"),
                    F.col("parts.offset").alias("bounds")))
