"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder), works on all that the stage before it
kept, and returns documents with unchanged columns, whatever their names; the
last returns the pieces of packed sequences. A null or empty text has no words,
so the quality rules drop it. Of repeated rows one stays. An empty table gives
an empty result.

``run`` writes each stage as Parquet to the shared folder named by
``spark.checkpoint.dir`` and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.decontaminate import decontaminate
from citylens.llm.jaccard import keep_one
from citylens.llm.packing import pack
from citylens.llm.quality import fit_quality, score_quality
from citylens.llm.queries import table, tokenizer
from citylens.llm.rules import keep_good
from citylens.llm.text import shared_table


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the raw
    documents that have labels."""
    model = fit_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    # The other columns are carried as one, since one may be named like the score.
    carried = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("others"))
    back = (F.col("text" if c == "text" else f"others.`{c}`").alias(c) for c in docs.columns)
    return score_quality(carried, model).where("quality_score >= 0.7").select(*back)


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word sets have a similarity of 0.8 or more."""
    return keep_one(docs, 5, 80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten-word passage with the benchmark."""
    return decontaminate(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of sequences of 1024 tokens."""
    return pack(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
