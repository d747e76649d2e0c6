"""A Merkle manifest of a table, with a proof for every row.

Rows are the leaves of one tree per group, in order of a key; the roots of the
groups are the leaves of a last tree. Every node carries a nested-interval
label: the ranks of the first and last leaf that it covers. A node's parent is
the node of the next level whose interval contains its own. Both lie in the
same bucket of that level, so they meet in an ordinary join. What the parent
covers besides the node's interval are its siblings, which the proof needs.

No tree is gathered in one place. Leaves are ranked over sorted ranges of rows,
so a group that holds most rows spreads over many tasks, and each level is a
grouped aggregate of at most ``FAN_OUT`` nodes a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.llm.text import shared_table

FAN_OUT = 16


def record_digest(*values: str | Column) -> Column:
    """SHA-256 (lower-case hex) over values that can be told apart: each is its
    length in UTF-8 bytes, a colon and the value, or ``-`` if it is null."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in values]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: str, proof: str) -> Column:
    """The root that a leaf ``digest`` and its ``proof`` lead to."""
    return F.expr(f"aggregate({proof}, {digest}, (x, s) -> sha2(concat(s.before, x, s.after), 256))")


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, digest, row) with ``rank`` from 0 by key and
    digest within the tree, and ``size``, the leaves of the tree."""
    order = ["tree", "key", "digest"]
    placed = shared_table(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "manifest-leaves")
    tree = Window.partitionBy("tree")
    # One row for each tree in each partition.
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("begin"), F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("begin")).alias("shift"))
    return placed.join(runs, ["tree", "part"]).select(
        "tree", "size", (F.col("place") + F.col("shift")).alias("rank"), "digest", "row")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level above the ranked ``leaves``: tree, size (the
    nodes of the tree at this level), first, last, digest and members, the
    labels and digests of the level below. The lowest level has its rows too."""
    largest = leaves.agg(F.max("size")).first()[0] or 1
    nodes = leaves.select("tree", "size", F.col("rank").alias("first"), F.col("rank").alias("last"), "digest", "row")
    levels: list[DataFrame] = []
    while FAN_OUT ** len(levels) < largest:
        span = FAN_OUT ** (len(levels) + 1)
        member = F.struct("first", "last", "digest", *(["row"] if not levels else []))
        parents = (nodes.where("size > 1").groupBy("tree", "size", F.expr(f"first div {span}").alias("bucket"))
                   .agg(F.array_sort(F.collect_list(member)).alias("members"))
                   .select("tree", F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"),
                           F.expr("members[0].first").alias("first"), F.expr("element_at(members, -1).last").alias("last"),
                           F.sha2(F.array_join("members.digest", ""), 256).alias("digest"), "members"))
        levels.append(shared_table(parents, "manifest-level"))
        nodes = levels[-1]
    return levels


def roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The root of every tree: tree and digest. A lone leaf is its own root."""
    found = leaves.where("size = 1").select("tree", "digest")
    for level in levels:
        found = found.union(level.where("size = 1").select("tree", "digest"))
    return found


def siblings(members: str, first: str, last: str) -> Column:
    """The digests of ``members`` on both sides of the interval, joined."""
    def side(test: str) -> str:
        return f"array_join(transform(filter({members}, other -> {test}), other -> other.digest), '')"

    return F.expr(f"array(struct({side(f'other.last < {first}')} AS before, {side(f'other.first > {last}')} AS after))")


def proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its way to the root: digest, row, and path, the siblings
    from the leaf up. ``above`` continues the way from the root of each tree:
    tree, root_path and other columns, which the leaves get too."""
    more = [x for x in above.columns if x not in ("tree", "root_path")]
    lone = leaves.where("size = 1").join(above, "tree").select("digest", "row", F.col("root_path").alias("path"), *more)
    upper = None
    for k in range(len(levels), 0, -1):
        level = levels[k - 1]
        here = level.where("size = 1").join(above, "tree").select(
            "tree", "first", "last", "members", F.col("root_path").alias("path"), *more)
        if upper is not None:
            span = FAN_OUT ** (k + 1)
            node, parent = level.where("size > 1").alias("n"), upper.alias("p")
            inside = F.expr(f"n.tree = p.tree AND n.first div {span} = p.first div {span} "
                            "AND n.first >= p.first AND n.last <= p.last")
            path = F.concat(siblings("p.members", "n.first", "n.last"), F.col("p.path"))
            here = here.union(node.join(parent, inside).select("n.tree", "n.first", "n.last", "n.members", path, *more))
        upper = here
    if upper is None:
        return lone
    each = upper.withColumn("m", F.explode("members"))
    path = F.concat(siblings("members", "m.first", "m.last"), F.col("path"))
    return each.select("m.digest", "m.row", path.alias("path"), *more).union(lone)


def manifest(docs: DataFrame, columns: list[str], group: str, key: str, carry: list[str] | None = None) -> DataFrame:
    """A leaf for every row of ``docs``, its proof and the roots above it.

    A leaf is the ``record_digest`` of ``columns``. The rows of one ``group``
    make a tree, in order of ``key`` (null first); every 16 consecutive nodes
    become one, until one remains. The roots of the groups, in order of the
    group (null first, then by bytes), make the last tree in the same way.

    One row per row of ``docs``: the columns named in ``carry`` (the key, if it
    is not given), leaf, subroot, root, and proof, an array of the siblings
    (before, after) of each level up to the root, as joined hex digests;
    ``fold`` applies it. Rows with equal keys are ordered by their leaves, and
    repeated rows are leaves of their own. No rows give no rows. A text is
    hashed where it is read; only digests are shuffled.
    """
    carry = carry or [key]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = ranked(shared_table(docs.select(
        tree.alias("tree"), F.col(key).alias("key"), record_digest(*columns).alias("digest"),
        F.struct(*carry).alias("row")), "manifest-digests"))
    levels = grow(leaves)
    groups = ranked(roots(leaves, levels).select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row")))
    last = grow(groups)
    top = roots(groups, last).select(
        "tree", F.expr("cast(array() AS array<struct<before: string, after: string>>)").alias("root_path"),
        F.col("digest").alias("root"))
    subroots = proofs(groups, last, top).select(
        F.col("row.tree").alias("tree"), F.col("path").alias("root_path"), F.col("digest").alias("subroot"), "root")
    return proofs(leaves, levels, subroots).select(
        "row.*", F.col("digest").alias("leaf"), "subroot", "root", F.col("path").alias("proof"))
