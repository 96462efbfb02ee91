"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept. All but the last
return documents with their columns; the last returns the pieces of packed
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontaminate, language, packing, secrets, simhash
from revlens.llm.stored import stored
from revlens.llm.tokens import tokenizer_json
from revlens.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the corpus's languages."""
    work_dir(spark)
    return language.in_known_language(docs, language.fit(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    work_dir(spark)
    return simhash.one_per_group(docs, shingle=3, max_distance=2)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Black out secrets; the documents stay."""
    clean = secrets.redact(docs, secrets.fit(secrets.labelled_findings(docs)))
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 1,024 tokens."""
    work_dir(spark)
    return packing.pack(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0, length=1024)


STAGES = [
    ("language", known_languages),
    ("near_copies", without_near_copies),
    ("benchmark_leaks", without_benchmark_leaks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder, each written to the
    shared work area before the next one reads it."""
    work_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
