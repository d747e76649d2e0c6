"""Corpus operators against brute force on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from citylens.llm import jaccard, maxent
from citylens.llm.decontaminate import contamination_report, decontaminate
from citylens.llm.jaccard import keep_one, near_duplicates
from citylens.llm.licenses import scan_licenses
from citylens.llm.maxent import count_words, score_texts, train
from citylens.llm.packing import pack, sequences
from citylens.llm.preferences import format_preferences
from citylens.llm.quality import fit_quality, score_quality
from citylens.llm.rules import judge, keep_good
from citylens.llm.token_counts import count_tokens
from citylens.llm.toxicity import fit_toxicity, score_toxicity, without_copies

LOWER = {i: i + 32 for i in range(65, 91)}
SPACED = re.compile("[^\x20\x09-\x0D]+")
PLAIN = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " ", "  a  b ", "a\n\n b\t", "é 　 x", "<|endoftext|> y <|endoftext|>", "▁ b", "漢字 🎉", "x" * 3000, "a " * 3000]


def texts(n: int, words: int, seed: int) -> list[str]:
    """Made-up texts of few distinct words, so that passages repeat."""
    rnd = random.Random(seed)
    return [" ".join(rnd.choice(["a", "B", "the", "é", "x1", "of,", "q\n"]) for _ in range(rnd.randint(0, words))) for _ in range(n)]


def documents(spark, rows: list):
    """Documents with an added column that clashes with names the operators use."""
    rows = [(i, t, "en", 1.0) for i, t in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3)


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def library_ids(path: str, rows: list) -> list[list[int]]:
    """Ids of whole texts, by the library that the file is for."""
    texts = [t or "" for t in rows]
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    return [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("span", [10, 7])
def test_contamination_equals_brute_force(spark, span):
    docs, items = [*texts(120, 40, 1), None, "", "A b"], [*texts(40, 14, 2), None]
    windows: dict = {}
    for k, t in enumerate(items):
        w = tuple(PLAIN.findall((t or "").translate(LOWER)))
        n = min(span, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(w[i:i + n], set()).add(k)
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in contamination_report(documents(spark, docs), table, span).collect()}
    for k, t in enumerate(docs):
        w, hit, of = tuple(PLAIN.findall((t or "").translate(LOWER))), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if w[i:i + n] in windows:
                    hit |= set(range(i, i + n))
                    of |= windows[w[i:i + n]]
        assert (found[k].n_words, found[k].n_hit, found[k].items) == (len(w), len(hit), sorted(of))
    clean = {k for k, r in found.items() if not r.n_hit}
    kept = decontaminate(documents(spark, docs), table, span)
    assert kept.columns == ["doc_id", "text", "lang", "score"] and {r.doc_id for r in kept.collect()} == clean


def test_packing_is_an_exact_round_trip(spark):
    path, rows = tokenizer("byte_bpe_50k.json"), [*texts(60, 300, 3), *ODD]
    pieces = pack(documents(spark, rows), path, sequence_tokens=64, end_id=0).cache()
    ids = {k: [*x, 0] for k, x in enumerate(library_ids(path, rows))}
    got: dict = {k: [] for k in ids}
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got[r.doc_id]) and r.doc_tokens == len(ids[r.doc_id])
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == ids
    whole = sequences(pieces).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in whole] == list(range(len(whole)))
    assert all(len(r.ids) == 256 for r in whole[:-1]) and sum(len(r.ids) for r in whole) == 4 * sum(map(len, ids.values()))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"])
def test_token_counts_equal_the_library(spark, name):
    rnd, parts = random.Random(5), ["a", " ", "  ", "\n", "é", "▁", "!", "1", "'s", "<|endoftext|>", "　", "\t", "\x85"]
    rows = [*ODD, *("".join(rnd.choice(parts) for _ in range(rnd.randint(0, 20))) for _ in range(500))]
    want = dict(enumerate(map(len, library_ids(tokenizer(name), rows))))
    assert {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, rows), tokenizer(name)).collect()} == want


def test_rule_features_equal_brute_force(spark):
    rows = [*texts(100, 60, 6), *ODD, "one two three four five\n" * 4, "#a $b\n#a $b"]
    found = {r.doc_id: r for r in judge(documents(spark, rows)).collect()}
    for k, t in enumerate(rows):
        w = SPACED.findall(t or "")
        grams = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if grams[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (t or "").split("\n") if SPACED.search(x)]
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.kept and r.base_failed)
    assert {r.doc_id for r in keep_good(documents(spark, rows)).collect()} == {k for k, r in found.items() if r.kept}


@pytest.mark.parametrize("crowd", [64, 2])
def test_jaccard_groups_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(jaccard, "CROWD", crowd)
    monkeypatch.setattr(jaccard, "BLOCK_NODES", 5)
    rnd = random.Random(8)
    base = [[f"w{rnd.randint(0, 400)}" for _ in range(rnd.choice([5, 12, 60, 90]))] for _ in range(12)]
    rows = [None, "", "a b", "A B", "a"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = f"n{rnd.randint(0, 99)}"
            rows.append(" ".join(copy))
    sets = []
    for t in rows:
        w = tuple(SPACED.findall((t or "").translate(LOWER)))
        sets.append({w[i:i + 3] for i in range(len(w) - 2)} or ({w} if w else set()))
    group = list(range(len(rows)))
    for _ in range(len(rows)):
        old = list(group)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    group[i] = min(group[i], group[j])
        if old == group:
            break
    found = {r.doc_id: r for r in near_duplicates(documents(spark, rows), 3, 90).collect()}
    assert [found[k].component_id for k in range(len(rows))] == group
    assert [found[k].n_grams for k in range(len(rows))] == list(map(len, sets))
    assert {r.doc_id for r in keep_one(documents(spark, rows), 3, 90).collect()} == set(group)


def test_keep_one_tells_documents_with_one_id_apart(spark):
    a, b = "a b c d e f g h", "one two three four five six"
    rows = [(1, a), (1, a), (2, b), (2, a), (3, b), (4, None), (4, None), (None, b), (None, "x y z u v w")]
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, a), (2, b), (4, None), (4, None), (None, "x y z u v w")], key=str)


def test_language_model(spark):
    rnd = random.Random(9)
    # Made-up text in which every word sets the next.
    rows = [" ".join(f"{'abcdefgh'[(s + i) % 8] * 2}{'abcdefgh'[(s + i) % 8]}" for i in range(60)) for s in (rnd.randrange(8) for _ in range(200))]
    docs, new = documents(spark, rows), documents(spark, [rows[0], "Zz unseen", None])
    vocabulary = count_words(docs)
    found = {r.doc_id: r for r in score_texts(new, vocabulary, train(docs, vocabulary)).collect()}
    counts = Counter(w for t in rows for w in [*t.split(), "\n"])
    total = math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    for k, t in enumerate([rows[0], "zz unseen", ""]):
        w = [*t.split(), "\n"]
        assert found[k].n_tokens == len(w) and found[k].n_known == sum(x in counts for x in w)
        assert found[k].base_score == pytest.approx(sum(math.log10(counts[x] + 0.1) - total for x in w))
    assert found[0].score > found[0].base_score / 2


def test_language_model_is_a_distribution(spark):
    rnd = random.Random(11)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(4)) for _ in range(400)]  # made up
    docs = documents(spark, [" ".join(rnd.choice(words) for _ in range(80)) for _ in range(60)])
    vocabulary = count_words(docs)
    weights, usual = train(docs, vocabulary), maxent.usual_choices(vocabulary.leaf_log)
    assert np.abs(weights).max() > 0 and len(weights) == vocabulary.slots
    every = np.arange(maxent.LEAVES)
    for context in range(5):
        keys = [np.full(len(every), 1_000_003 * context + kind, np.uint64) for kind in range(3)]
        assert np.exp(maxent.log_choices(usual, weights, keys, every)).sum() == pytest.approx(1, abs=1e-5)
    table = vocabulary.table.toPandas()
    leaf = maxent.leaves(vocabulary.own, *(table[c].to_numpy().view(np.uint64) for c in ("word", "ending")))
    # The words of a leaf and one unknown word share its probability.
    within = np.bincount(leaf, table["n"] + maxent.SMOOTHING, maxent.LEAVES) + maxent.SMOOTHING
    assert within == pytest.approx(10 ** vocabulary.leaf_log)


def test_more_text_gets_more_feature_slots():
    none = np.zeros(0)
    slots = [maxent.Vocabulary(None, none, none, none, total, 1, none).slots for total in (0, 10 ** 6, 10 ** 8, 10 ** 10)]
    assert slots == sorted(set(slots))


def test_quality_and_toxicity_on_held_out_rows(spark):
    rnd = random.Random(10)
    word = lambda: "".join(rnd.choice("abcdefg") for _ in range(4))  # noise words, made up
    rows, bad, toxic = [], [], []
    for k in range(400):
        w = [word() for _ in range(30)]
        bad.append(k % 4 == 0)
        toxic.append(k % 3 == 0)
        w = [x + "***" for x in w] if bad[-1] else w
        rows.append(" ".join([*w, rnd.choice(["idiot", "stupid"])] if toxic[-1] else w))
    docs = documents(spark, [*rows, None, ""])
    labels = spark.createDataFrame([(k, int(not bad[k]), int(toxic[k])) for k in range(300)], "doc_id long, quality int, toxic int")
    score = {r.doc_id: r.quality_score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(score) == 402 and sum((score[k] >= 0.5) != bad[k] for k in range(300, 400)) >= 97
    found = {r.doc_id: r.toxic for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(found) == 402 and sum((found[k] >= 0.5) == toxic[k] for k in range(300, 400)) >= 97


def test_only_near_copies_are_left_out_of_training():
    # Sets share 70 of 130 words, a similarity of 0.54; the last two are near copies of the first.
    sets = [np.concatenate([np.arange(70), np.arange(30) + 100 * (k + 1)]) for k in range(40)]
    sets += [sets[0], np.append(sets[0][1:], 99_999)]
    assert without_copies(sets, np.ones(42, bool)).tolist() == list(range(40))


def test_license_scan(spark):
    rows = ["x y\nlicensed under the\nApache License, version 2.0.\nthe end", "the license under apache", None, "",
            "the under " * 500 + "Released under the MIT License. " + "the license " * 500]
    found = {(r.doc_id, r.license): r for r in scan_licenses(documents(spark, rows)).collect()}
    assert set(found) == {(0, "Apache-2.0"), (4, "MIT")}
    assert (found[0, "Apache-2.0"].first_word, found[0, "Apache-2.0"].last_word, found[4, "MIT"].first_word) == (2, 8, 1000)


def test_license_scan_tells_licenses_apart(spark):
    # Made-up notices: another name or version, or the words of a notice far apart.
    rows = ["Released under the BSD License", "Licensed under CC BY-SA 4.0",
            "This work is licensed under the GNU General Public License, version 2",
            "This work is licensed under the GNU Lesser General Public License, version 3",
            "It was released " + "x " * 200 + "under the " + "y " * 200 + "MIT " + "z " * 200 + "license",
            "This work is licensed under the GNU General\nPublic License, version 3.0."]
    wrong = {"MIT", "CC-BY-NC-4.0", "GPL-3.0"}
    found = {(r.doc_id, r.license) for r in scan_licenses(documents(spark, rows)).collect() if r.license in wrong}
    assert found == {(5, "GPL-3.0")}


def test_common_license_notices(spark):
    gnu = ("This {} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by"
           "\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    rows = {
        "Copyright 2020 Nobody. All rights reserved.": "reserved",
        gnu.format("program", "General Public License", "3"): "GPL-3.0-header",
        gnu.format("program", "General Public License", "2").replace("software:", "software;"): "GPL-2.0-header",
        gnu.format("library", "Lesser General Public\n# License", "2.1"): "LGPL-2.1-header",
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided": "ISC-permission",
        "Released under the BSD License": "BSD-license",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0-name",
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991": "GPL-2.0-text",
    }
    found = {(r.doc_id, r.license) for r in scan_licenses(documents(spark, list(rows))).collect()}
    assert found == set(enumerate(rows.values()))


def test_preferences(spark):
    # Made-up chat turns.
    a = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", "more"), (2, 0, "user", None), (3, 0, "user", "alone")]
    b = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, "user", "")]
    kind = "pair_id long, turn int, role string, text string"
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(a, kind), spark.createDataFrame(b, kind)).collect()}
    assert set(found) == {1, 2} and found[1].prompt == "<|user|>\nhi<|end|>\n" and found[2].chosen == found[2].rejected == ""
    (start, length), = found[1].chosen_spans
    assert found[1].chosen[start:start + length] == "yes<|end|>\n" and found[1].rejected == "<|assistant|>\nno<|end|>\n"


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert contamination_report(docs, items).count() == judge(docs).count() == near_duplicates(docs).count() == 0
    assert score_quality(docs, fit_quality(docs, labels)).count() == score_toxicity(docs, fit_toxicity(docs, labels)).count() == 0
    vocabulary = count_words(docs)
    assert score_texts(docs, vocabulary, train(docs, vocabulary)).count() == scan_licenses(docs).count() == 0
    assert pack(docs, tokenizer("byte_bpe_50k.json")).count() == 0
