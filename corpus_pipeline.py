"""From raw documents to token ids: quality rules, line and document deduplication, decontamination, tokens.

Each stage takes the documents that the one before it kept.  Its result is written as Parquet
and read again for the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontamination, lines, quality, queries, simhash
from ledgerflow.session import run_dir, table_path


def _with_size(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, follows the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality.keep_good(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that repeat earlier ones, and documents of which only white space is left."""
    cleaned = lines.drop_repeated_lines(docs).where(lines.has_text(F.col("doc.text")))
    return _with_size(cleaned.select("doc.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of benchmark items, and drops documents that mostly consist of them."""
    return _with_size(decontamination.clean(docs, spark.read.parquet(table_path(tables_dir, "benchmark"))))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs, queries.vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is kept in the shared work folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
