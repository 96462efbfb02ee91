"""Entry points of the corpus jobs: ``job(spark, folder)`` over a folder with
one ``<table>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    bestfit,
    decontaminate,
    language,
    packing,
    passages,
    secrets,
    simhash,
    suffixes,
    tokenfile,
    toxicity,
    vectors,
)
from revlens.llm.tokens import tokenizer_json
from revlens.session import run_dir, work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    work_dir(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it is in."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_distance=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    docs = _table(spark, folder, "documents")
    filters = language.fit(docs.where(_fold(4) != 2))
    return language.identify(docs, filters).withColumn("held_out", _fold(4) == 2).select(
        "doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents, with place and similarity."""
    return decontaminate.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets each pattern finds, a digest of their
    places, and the places of all findings, the network's included."""
    docs = _table(spark, folder, "documents")
    found = secrets.scan(docs, secrets.fit(secrets.labelled_findings(docs)))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(places(F.filter("found", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        places(F.col("found")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json"), end_id=0, length=1024)


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, uncut where they fit, in as few training sequences of
    4,096 tokens as possible."""
    pieces = bestfit.token_pieces(_table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"), end_id=1, length=4096)
    return bestfit.place(pieces, length=4096).drop("piece_id")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list every document's place, length
    and checksum as read back from them."""
    path = run_dir(spark, "token-files")
    tokenfile.write_tokens(_table(spark, folder, "documents"), path, tokenizer_json("word_bpe_49k.json"), end_id=1)
    return tokenfile.token_index(spark, path)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all."""
    return vectors.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four folds of five."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    network = toxicity.fit(docs, labels.where(_fold(5) != 0).select("doc_id", "toxic"))
    return toxicity.score(docs, network).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share nearly word for word."""
    return passages.similar_passages(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share word for word."""
    return suffixes.repeated_passages(_table(spark, folder, "documents"))
