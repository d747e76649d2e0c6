"""N-gram Jaccard join with vertical partitioning.

Documents are sets of hashed word n-grams. All grams have one global order:
by hash, with very frequent ones last. Two sets as similar as asked share some
of their first grams in that order, so only documents that meet there are
compared.

Documents that may be similar are brought together under one of the first grams
they share, each text once per gram and not once per pair. There the order is
cut into fragments; overlaps are counted in each fragment on its own, and the
counts are summed for each pair. A gram that many documents start with is
handled in pairs of blocks. Only links that connect each block are returned.

Equal sets are one node, so exact copies are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylens.llm.components import connected_components
from citylens.llm.text import hash_strings, mix, shared_table, slices, split_words
from citylens.session import BROADCAST_ROW_LIMIT

FREQUENT = 500_000  # grams that are put last, at most
SHARED = 3  # first grams that a pair must share
CROWD = 64  # nodes above which the nodes of a gram are compared in blocks
BLOCK_GRAMS, BLOCK_NODES = 400_000, 800
FRAGMENT_GRAMS = 2048


def gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams; a text with
    fewer words is one gram."""
    words = split_words(texts)
    code = hash_strings(words.vocab)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    gram = np.full(max(0, len(code) - n + 1), n, np.uint64)
    for k in range(n):
        gram = mix(gram * np.uint64(31) + code[k:k + len(gram)])
    for a, b in zip(words.starts, words.starts[1:]):
        if b - a >= n:
            x = np.sort(gram[a:b - n + 1])
            yield x[np.append(True, x[1:] != x[:-1])]
        elif b > a:
            h = np.uint64([b - a])
            for k in range(a, b):
                h = mix(h * np.uint64(31) + code[k:k + 1])
            yield h
        else:
            yield np.zeros(0, np.uint64)


def node_of(grams: np.ndarray) -> int | None:
    """A hash of a set; null if it is empty."""
    return int(np.bitwise_xor.reduce(mix(grams + np.uint64(len(grams)))).view(np.int64)) if len(grams) else None


def frequent_grams(docs: DataFrame, n: int) -> np.ndarray:
    """Grams that stand in several documents of one slice, the most frequent
    first to be kept. They only set the order, which any gram may have."""
    def counts(batches):
        for batch in slices(batches):
            gram, count = np.unique(np.concatenate([*gram_sets(batch.column("text"), n)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram[count > 1].view(np.int64)), pa.array(count[count > 1])], ["gram", "n"])

    top = (docs.select("text").mapInArrow(counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram").toArrow())
    return np.sort(top["gram"].to_numpy().view(np.uint64))


def stands_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which of ``values`` the sorted ``table`` holds."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def document_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Every row by doc_id, text_key (a hash of its text), node (a hash of its
    set, null if that is empty), size, and first, the first grams of the set
    in the global order (8 bytes each)."""
    frequent = frequent_grams(docs, n)

    def sets(batches):
        for batch in slices(batches):
            node, size, first = [], [], []
            for x in gram_sets(batch.column("text"), n):
                node.append(node_of(x))
                size.append(len(x))
                need = -(-len(x) * percent // 100)
                late = stands_in(x, frequent)
                first.append(np.concatenate([x[~late], x[late]])[:len(x) - need + min(SHARED, need)].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(node, pa.int64()), pa.array(size, pa.int64()),
                 pa.array(first, pa.binary())], ["doc_id", "text_key", "node", "size", "first"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        sets, f"doc_id {kind}, text_key long, node long, size long, first binary")


def first_grams(nodes: DataFrame) -> DataFrame:
    """The first grams of each node, one per row: gram, node, size."""
    def each(batches):
        for batch in slices(batches, "first"):
            raw = batch.column("first").to_pylist()
            at = pa.array(np.repeat(np.arange(len(raw)), [len(x) // 8 for x in raw]))
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(raw), np.int64)), batch.column("node").take(at),
                                              batch.column("size").take(at)], ["gram", "node", "size"])

    return nodes.select("node", "size", "first").mapInArrow(each, "gram long, node long, size long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common grams of all pairs of a block, summed over fragments."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    gram, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), FRAGMENT_GRAMS):
        here = (column >= start) & (column < start + FRAGMENT_GRAMS)
        part = np.zeros((len(sets), FRAGMENT_GRAMS), np.float32)
        part[row[here], column[here] - start] = 1
        total += part @ part.T
    return total


def block_links(n: int, percent: int):
    """A function from the nodes of a block, with a text of each, to links that
    connect those that are similar."""
    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = list(gram_sets(table["text"].combine_chunks(), n))
        size = np.array([len(x) for x in sets], np.float64)
        common = overlaps(sets).astype(np.float64)
        linked = 100 * common >= percent * (size[:, None] + size - common)
        np.fill_diagonal(linked, True)
        label = np.arange(len(nodes))
        while True:  # the smallest label among the neighbours, until none changes
            new = np.where(linked, label, len(nodes)).min(1)
            new = np.minimum(new, label)[new]
            if (new == label).all():
                break
            label = new
        other = label != np.arange(len(nodes))
        return pa.table({"a": nodes[other], "b": nodes[label[other]]})

    return link


def meeting_places(rows: DataFrame, percent: int) -> DataFrame:
    """Where nodes are compared: node, gram, i, j. Any two nodes as similar as
    asked have a place in common."""
    grams = first_grams(rows.where("size > 0").dropDuplicates(["node"]))
    met = shared_table(grams.withColumn("nodes", F.count("*").over(Window.partitionBy("gram"))).where("nodes > 1"), "first-grams")

    # Few nodes: those that share enough first grams with another meet under the last gram they share.
    few = met.where(F.col("nodes") <= CROWD)
    need = f"least({SHARED}, ceil(least(size, other_size) * {percent} / 100))"
    pairs = (few.join(few.selectExpr("gram", "node other", "size other_size"), "gram")
             .where(f"node < other AND 100 * least(size, other_size) >= {percent} * greatest(size, other_size)")
             # Each gram counts for its part of those needed, so that sizes need not be shuffled.
             .selectExpr("node", "other", "gram", f"{math.lcm(*range(1, SHARED + 1))} div {need} AS part")
             .groupBy("node", "other").agg(F.sum("part").alias("part"), F.max("gram").alias("gram"))
             .where(f"part >= {math.lcm(*range(1, SHARED + 1))}"))
    places = pairs.select(F.explode(F.array("node", "other")).alias("node"), "gram", F.lit(0).alias("i"), F.lit(0).alias("j"))

    # Many nodes: lists of the same nodes are compared once, in pairs of blocks.
    crowds = (met.where(F.col("nodes") > CROWD).groupBy("gram", "nodes")
              .agg(F.sum("size").alias("total"), F.bit_xor(F.xxhash64("node")).alias("same"))
              .groupBy("nodes", "same").agg(F.min("gram").alias("gram"), F.max("total").alias("total")))
    blocks = F.ceil(F.greatest(F.col("total") / BLOCK_GRAMS, F.col("nodes") / BLOCK_NODES)).cast("int")
    crowd = (met.join(crowds.select("gram", blocks.alias("blocks")), "gram")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
             .selectExpr("node", "gram", "least(block, with) AS i", "greatest(block, with) AS j"))
    return shared_table(places.union(crowd).distinct(), "meeting-places")


def similar_nodes(docs: DataFrame, rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Every node of ``rows`` that has a Jaccard similarity of at least
    ``percent`` with another: node and component, the smallest node that links
    lead to.

    Copies of one text meet in many places. Each node is first compared in its
    most crowded place only, which finds most links. Places whose nodes are all
    connected by then can add nothing; the others are compared in full.
    """
    places = meeting_places(rows, percent)
    # Any text of a node gives its set.
    wanted = shared_table(rows.join(places.select("node").distinct(), "node").groupBy("node").agg(F.min("text_key").alias("text_key")),
                          "wanted-texts")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROW_LIMIT else wanted
    texts = shared_table(docs.select("text", F.xxhash64("text").alias("text_key")).join(wanted, "text_key")
                         .groupBy("node").agg(F.first("text").alias("text")), "node-texts")
    place = ["gram", "i", "j"]

    def links(among: DataFrame) -> DataFrame:
        return among.select("node", *place).join(texts, "node").groupBy(*place).applyInArrow(
            block_links(n, percent), "a long, b long")

    crowded = places.groupBy(*place).agg(F.count("*").alias("nodes"))
    home = (places.join(crowded, place).groupBy("node").agg(F.max(F.struct("nodes", *place)).alias("home"))
            .select("node", "home.gram", "home.i", "home.j"))
    near = shared_table(links(home), "links")
    known = places.join(connected_components(near), "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = known.groupBy(*place).agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return connected_components(near.union(links(places.join(apart, place))))


def grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Every row of ``docs`` by doc_id, text_key (a hash of its text), size of
    its set and component (null for an empty set); written to a table."""
    sets = shared_table(document_sets(docs, n, percent), "document-sets")
    found = similar_nodes(docs, sets, n, percent)
    rows = sets.select("doc_id", "text_key", "size", "node").join(found, "node", "left")
    return shared_table(rows.withColumn("component", F.coalesce("component", "node")).drop("node"), "grouped")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id, text) linked by similar n-gram sets.

    Two documents are linked if the Jaccard similarity of their sets of
    lower-cased word ``n``-grams is at least ``percent``. One row for each row
    of ``docs``: doc_id, n_grams (the size of its set) and component_id, the
    smallest doc_id that links lead to. A null or empty text has an empty set
    and is linked with nothing.
    """
    rows = grouped(docs, n, percent)
    first = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "component", "left").select(
        "doc_id", F.col("size").alias("n_grams"), F.coalesce("first", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of ``near_duplicates``, unchanged: that with the
    smallest doc_id, null last.

    Rows that share a doc_id but not a text are documents of their own. Of
    rows that repeat both, one stays. Rows without words all stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    rows = (grouped(docs, n, percent).where("component IS NOT NULL").groupBy("component", "doc_id", "text_key")
            .agg(F.count("*").alias("copies")).withColumn("key", key))
    first = rows.groupBy("component").agg(F.min("key").alias("first"))
    # Few of the rows that stay are repeated; only those are compared again.
    marked = shared_table(rows.join(first, "component").withColumn("extra", F.col("key") != F.col("first"))
                          .where("extra OR copies > 1")
                          .selectExpr("doc_id marked_id", "text_key", "extra"), "extra-copies")

    def same(marks: DataFrame):
        return docs["doc_id"].eqNullSafe(marks["marked_id"]) & (F.xxhash64(docs["text"]) == marks["text_key"])

    repeated = marked.where("NOT extra")
    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked, same(marked), "left_anti").unionByName(once)
