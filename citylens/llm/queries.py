"""The operators of this package over the tables of a data folder.

Every function takes (spark, folder). The folder holds ``documents.parquet``,
``benchmark.parquet`` and ``labels.parquet``. Tokenizer files are read from the
folder named by the environment variable ``TOKENIZER_DIR``, which must exist on
every machine.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.bestfit import pack_whole
from citylens.llm.decontaminate import contamination_report
from citylens.llm.jaccard import near_duplicates
from citylens.llm.lexical import search
from citylens.llm.licenses import scan_licenses
from citylens.llm.maxent import count_words, score_texts, train
from citylens.llm.merkle import fold, manifest, record_digest
from citylens.llm.packing import pack
from citylens.llm.quality import fit_quality, score_quality
from citylens.llm.rules import judge
from citylens.llm.token_counts import count_tokens
from citylens.llm.toxicity import fit_toxicity, score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document falls into one of ``folds`` by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark."""
    report = contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    pieces = pack(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def whole_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed whole into sequences of 2048 tokens, one row per
    piece. Only tokens limit a sequence."""
    pieces = pack_whole(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, roots and proof of every document in a Merkle manifest by source,
    and an audit: a fifth of the documents, chosen by the checksum of their ids,
    is checked with the text in lower case, and fails if that changes it."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, record_digest(*columns, lower))
    rows = manifest(table(spark, folder, "documents").withColumn("changed", changed), [*columns, "text"],
                    "source", "doc_id", carry=["doc_id", "changed"])
    levels = F.transform("proof", lambda s: F.concat(s["before"], s["after"]))
    return (rows.withColumn("found", F.coalesce("changed", "leaf")).withColumn("folded_root", fold("found", "proof"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(levels, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (count_tokens(docs, tokenizer("piece_bpe_32k.model"))
            .select("doc_id", F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")).alias("n_bytes"),
                    "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels stays unseen."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(4, 2)
    model = fit_quality(docs, table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule features of every document and whether the document is kept."""
    return judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a similarity of 0.9 or more of their 3-word sets."""
    return near_duplicates(table(spark, folder, "documents"), 3, 90).withColumnRenamed("n_grams", "n_shingles")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: a probability per category and overall."""
    docs = table(spark, folder, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels")))
    return (scores.withColumnRenamed("toxic", "score")
            .withColumn("toxic", F.col("score") >= 0.5))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with their coverage and place."""
    return scan_licenses(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = in_fold(10, 0)
    known = docs.where(~held_out)
    vocabulary = count_words(known)
    return score_texts(docs, vocabulary, train(known, vocabulary)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")
