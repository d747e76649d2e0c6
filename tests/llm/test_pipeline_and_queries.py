"""The stages of the corpus pipeline, and the columns that the text queries
derive, against brute force on a folder of tables made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from citylens.llm import queries

PLAIN = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile("[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
KIND = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rnd: random.Random, words: int) -> str:
    vocabulary = ["the", "of", "and", "River", "stone", "to", "in", "light", "was", "house", "Green", "walks", "slow", "is", "a",
                  "morning", "that", "garden", "rain", "for"]
    return " ".join(rnd.choice(vocabulary) + (rnd.choice(["", "", ",", "."])) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with odd ones, benchmark items that some contain, and labels."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rnd = random.Random(12)
    items = [prose(rnd, 14), prose(rnd, 12), prose(rnd, 4), None, ""]
    good = [prose(rnd, rnd.randint(60, 200)) for _ in range(240)]
    bad = [" ".join(rnd.choice(["$$$", "###", "|||", "***", "<<<"]) for _ in range(rnd.randint(40, 90))) for _ in range(80)]
    texts = [t for pair in zip(good[:80], bad) for t in pair] + good[80:]
    texts += [f"{good[0]} {items[0]} {good[1]}", items[1], None, "", " \n\t", good[5], good[5] + " end", prose(rnd, 20_000)]
    texts.append("a b " * 1_100_000)  # longer than the slices that tasks work on
    docs = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    labels = [(k, int("river" in (t or "").lower() or "stone" in (t or "")), 0) for k, t in enumerate(texts[:200])]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, KIND).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, items


def test_contamination_columns(spark, tables):
    folder, texts, items = tables
    words = [" ".join(PLAIN.findall((t or "").translate(LOWER))) for t in items]
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert len(found) == len(texts)
    for k, t in enumerate(texts[:-1]):
        mine, hit = " " + " ".join(PLAIN.findall((t or "").translate(LOWER))) + " ", []
        for i, w in enumerate(words):
            parts = w.split()
            windows = [parts[j:j + 10] for j in range(max(1, len(parts) - 9))] if parts else []
            if any(f" {' '.join(x)} " in mine for x in windows):
                hit.append(str(i))
        assert found[k].items_sha256 == sha256(",".join(sorted(hit)).encode()).hexdigest()
        assert (found[k].n_items, found[k].contaminated) == (len(hit), bool(hit)) and (found[k].n_hit > 0) == bool(hit)
    assert any(r.contaminated for r in found.values())


@pytest.mark.parametrize("query, limit", [("packed_sequences", 1024), ("whole_documents_packed", 2048)])
def test_packed_pieces_have_the_checksums_of_their_ids(spark, tables, query, limit):
    folder, texts, _ = tables
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array([*x.ids, 0], "<u4") for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    covered, places = Counter(), {}
    for r in getattr(queries, query)(spark, folder).collect():
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        covered[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == Counter({k: len(x) for k, x in enumerate(ids)})
    for pieces in places.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= limit
    assert len(places) <= 1.02 * sum(map(len, ids)) / limit + 2


def test_token_count_columns(spark, tables):
    folder, texts, _ = tables
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in queries.document_token_counts(spark, folder).collect():
        n = len(library.encode(texts[r.doc_id] or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 4096)


def test_model_columns(spark, tables):
    folder, texts, _ = tables
    quality = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    scores = {r.doc_id: r for r in queries.language_model_scores(spark, folder).collect()}
    total = 0
    for k, t in enumerate(texts):
        check = crc32(str(k).encode())
        assert quality[k].held_out == (check % 4 == 2) and quality[k].predicted == (quality[k].score >= 0.7)
        assert 0 <= quality[k].score <= 1
        n = len(SPACED.findall(t or "")) + 1
        assert scores[k].held_out == (check % 10 == 0) and scores[k].n_tokens == n
        total += n * (check % 10 != 0)
    assert {r.train_tokens for r in scores.values()} == {total}


def odd_documents(spark, folder):
    """All documents and some again, with columns named like those that stages compute."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.union(docs.where("doc_id < 4")).union(docs.limit(1).selectExpr("NULL", "text", "NULL", "NULL", "NULL")).withColumns(
        {"quality_score": F.lit("mine"), "kept": F.lit(7), "component": F.lit(None).cast("int"), "size": F.lit(2)})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_some_rows_unchanged(spark, tables, name, stage):
    folder, _, _ = tables
    docs = odd_documents(spark, folder)
    kept = stage(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    before, after = (Counter(map(tuple, x.collect())) for x in (docs, kept))
    assert after and after <= before and after != before
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_the_pipeline_keeps_clean_documents_once(spark, tables):
    folder, texts, _ = tables
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    clean = [k for k in (*range(0, 160, 2), *range(160, 320)) if k != 5]
    assert len(packed & set(clean)) > 0.9 * len(clean)
    assert not packed & {k for k in range(1, 160, 2)}  # rows of symbols
    assert not packed & {320, 321}  # passages of the benchmark
