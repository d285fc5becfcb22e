"""The operators applied to whole tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitrank.llm import bpe, decontamination, language_model, line_dedup, passage_dedup, quality, quality_classifier, simhash, token_store
from hitrank.plans.workspace import fresh_path

VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    found = bpe.encode(_table(spark, tables_dir, "documents"), vocabulary_path(), decoded=True)
    return found.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return quality.judge(_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what passage dedup takes from it, and a digest of the rest."""
    found = passage_dedup.drop_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store and read back where each lies, with a checksum of its ids."""
    path = fresh_path(spark, "tokens")
    token_store.write_tokens(_table(spark, tables_dir, "documents"), vocabulary_path(), path)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that line dedup leaves, and how many it drops."""
    found = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", "text")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items that leaked into it."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored for likeness to those labelled good and not toxic."""
    labels = _table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return language_model.score(_table(spark, tables_dir, "documents"), labels)


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored for quality by a classifier that has never seen the labels of a third of them.

    ``held_out`` marks that third, by which the classifier can be judged.
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    drawn = quality_classifier.draw_labels(labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    found = quality_classifier.fit(known).score(docs)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
