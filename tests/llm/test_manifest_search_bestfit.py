"""Whole-document packing, Merkle manifests and lexical search against brute
force on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from citylens.llm import bestfit, lexical
from citylens.llm.bestfit import Sequences, pack_whole
from citylens.llm.lexical import search
from citylens.llm.merkle import fold, manifest

ODD = [None, "", " ", "  a  b ", "a\n\n b\t", "é 　 x", "<|endoftext|> y <|endoftext|>", "漢字 🎉", "x" * 3000, "A b " * 90_000]
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def texts(n: int, words: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return [" ".join(rnd.choice(["a", "B", "the", "é", "x1", "of,", "q\n", "Zed", "ab"]) for _ in range(rnd.randint(0, words)))
            for _ in range(n)]


def documents(spark, rows: list):
    """Documents with added columns that clash with names the operators use."""
    rows = [(i, t, "en", 1.0, 7) for i, t in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, length long").repartition(3)


@pytest.mark.parametrize("round_tokens", [1 << 23, 500])
def test_whole_packing_is_an_exact_round_trip(spark, monkeypatch, round_tokens):
    from tokenizers import Tokenizer

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(bestfit, "ROUND_TOKENS", round_tokens)
    path, rows = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), [*texts(150, 120, 3), *ODD, *["a b"] * 40]
    library = Tokenizer.from_file(path)
    want = {k: [*library.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(rows)}
    pieces = pack_whole(documents(spark, rows), path, 64, sequence_documents=5, end_id=0).collect()
    got: dict = {k: [] for k in want}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got[r.doc_id]) and r.length == len(r.ids) // 4
        assert r.piece == 0 or r.length == 64
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == want
    assert all(sum(r.doc_id == k for r in pieces) == -(-len(want[k]) // 64) for k in list(want)[:160])
    bins: dict = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        at, n = bins.get(r.sequence_id, (0, 0))
        assert r.offset == at
        bins[r.sequence_id] = at + r.length, n + 1
    assert all(at <= 64 and n <= 5 for at, n in bins.values())
    assert pack_whole(documents(spark, rows).where("false"), path).count() == 0


def test_best_fit_keeps_every_capacity_and_equals_one_by_one():
    rnd = np.random.default_rng(4)
    lengths = rnd.choice([1, 2, 3, 7, 20, 33, 50, 64], 400).astype(np.int64)
    capacity, scale = np.array([64, 6, 4200]), np.array([1, 0.5, 0.2]) / np.array([64, 6, 4200])
    sequence, offset = Sequences(capacity, [1, 0.5, 0.2]).place(lengths)
    left: list = []  # one piece after another into the sequence with the least norm
    for length in sorted(lengths.tolist(), reverse=True):
        need = np.array([length, 1, length * length])
        fits = [(float((((x - need) * scale) ** 2).sum()), i) for i, x in enumerate(left) if (x >= need).all()]
        if not fits:
            left.append(capacity.copy())
            fits = [(0.0, len(left) - 1)]
        left[min(fits)[1]] -= need
    assert len(set(sequence.tolist())) == len(left)
    for s in set(sequence.tolist()):
        mine = lengths[sequence == s]
        assert mine.sum() <= 64 and len(mine) <= 6 and (mine ** 2).sum() <= 4200
        assert sorted(offset[sequence == s].tolist()) == (np.cumsum(np.sort(mine)[::-1]) - np.sort(mine)[::-1]).tolist()


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and each node's siblings on the way."""
    way, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i // 16 * 16:i // 16 * 16 + 16]
            way[k] += run[:i % 16] + run[i % 16 + 1:]
        nodes, at = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], way


@pytest.mark.parametrize("sources", [1, 40])
def test_manifest_equals_brute_force(spark, sources):
    rnd = random.Random(7)
    rows = [(i, t, rnd.choice([None, "", "é", "hot", "hot", "hot", *(f"s{k}" for k in range(sources))]) if sources > 1 else "one")
            for i, t in enumerate([*texts(700, 9, 5), *ODD])]
    rows += [(None, "no id", rows[0][2]), (None, None, rows[0][2]), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("text", "rank")
    part = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    trees: dict = {}
    for i, t, s in rows:
        trees.setdefault(s, []).append(((i is not None, i or 0), digest(part(i), part(s), part(t)), i))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = [climb([x[1] for x in sorted(trees[s], key=lambda x: x[:2])]) for s in order]
    root, above = climb([x[0] for x in tops])
    want = [(leaf, i, tops[k][0], root, "".join(tops[k][1][j] + above[k])) for k, s in enumerate(order)
            for j, (_, leaf, i) in enumerate(sorted(trees[s], key=lambda x: x[:2]))]
    found = manifest(docs.repartition(5), ["doc_id", "source", "rank"], "source", "doc_id").withColumn("folded", fold("leaf", "proof"))
    got = found.collect()
    assert {r.folded for r in got} == {root}
    # The proof keeps siblings of one level together, on both sides of the node.
    assert sorted(((r.leaf, r.doc_id, r.subroot, r.root, "".join(s.before + s.after for s in r.proof)) for r in got), key=str) == sorted(want, key=str)
    assert manifest(docs.where("false"), ["doc_id"], "source", "doc_id").count() == 0


@pytest.mark.parametrize("block", [2 << 20, 40])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block)
    rows, items = [*texts(300, 30, 1), *ODD, "zeds", "ABA 漢字"], [*texts(12, 6, 2), None, "", "nowhere", "漢字 x1-X1"]
    words = [TERM.findall((t or "").translate(LOWER)) for t in rows]
    df = Counter(w for x in words for w in set(x))
    full, total = sum(map(bool, words)), sum(map(len, words))
    want = []
    for item, t in enumerate(items):
        scores = []
        for k, x in enumerate(words):
            m, tf, score = 50 + 50 * len(x) * full // total, Counter(x), 0
            for w in set(TERM.findall((t or "").translate(LOWER))):
                weight = math.floor(1000 * math.log((2 * full + 2) / (2 * df[w] + 1)))
                score += weight * (10**9 * tf[w] // (1000 * tf[w] + 20 * m))
            if score > 0:
                scores.append((-score, k))
        want += [(item, r + 1, k, -s) for r, (s, k) in enumerate(sorted(scores)[:7])]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(map(tuple, search(documents(spark, rows), table, 7).collect())) == want
    assert search(documents(spark, rows).where("false"), table).count() == 0
    assert search(documents(spark, rows), table.where("false")).count() == 0
