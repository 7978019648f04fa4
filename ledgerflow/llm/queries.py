"""The operators of this package, each applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    bpe,
    decontamination,
    embedding_duplicates,
    hard_negatives,
    lexical_search,
    lines,
    personal_data,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from ledgerflow.session import table_path

#: Rank file in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_multi_50k.tiktoken"
#: From this score on a text counts as abusive.
ABUSIVE = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur twice."""
    return repeats.removal_report(_table(spark, tables_dir, "documents"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, with its size."""
    return sharding.assign(_table(spark, tables_dir, "documents"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items."""
    return decontamination.report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that repeat earlier ones, and how many those are."""
    cleaned = lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc.doc_id", "n_lines", "n_removed", "doc.text")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in each document."""
    return secret_scan.scan(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is measured of each document, and whether the learned quality rules keep it."""
    judged = quality.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *quality.MEASURES[:5], "base_failed", "kept")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is abusive.  A third of the ids, by their CRC, is held out from learning."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = toxicity.score(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ABUSIVE).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    return bpe.round_trip(_table(spark, tables_dir, "documents"), vocabulary())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id among its near duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in each document."""
    return personal_data.scan(_table(spark, tables_dir, "documents"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding.  Every seventh one counts for the next label."""
    rows = _table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", label), F.col("vec_id") % 50 == 0)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best by its words."""
    return lexical_search.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many embeddings each one nearly equals, and the smallest id among them and theirs."""
    return embedding_duplicates.near_duplicates(_table(spark, tables_dir, "embeddings"))
