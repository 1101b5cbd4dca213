"""Turns raw documents into tokens for training, one stage after the other.

Every stage but the last returns the columns of the documents. Each stage's result is written as
Parquet below the shared checkpoint folder and read again, so a lost executor costs at most one
stage's work. Columns beyond ``doc_id``, ``text``, ``lang`` and ``n_chars`` pass through as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm import bpe, decontamination, language, lines, simhash
from loupe.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language, such as those without a letter, and name the language where it is missing.

    If no document names its language, there is none to learn; those with a letter then stay as they are.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    judged = docs.select(F.struct("*").alias("row"), language.language_of(F.col("text"), model).alias("found"))
    kept = judged.where(F.col("found.lang_pred") != language.UNKNOWN)
    return kept.select(*(F.coalesce("row.lang", "found.lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that earlier documents hold already, and drop documents of which nothing is left."""
    found = lines.deduplicate_lines(docs).where(F.col("text").rlike(r"\S"))
    renewed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(renewed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates; documents without an id stay."""
    groups = simhash.near_duplicate_groups(docs.select("doc_id", "text"))
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return decontamination.find_leaks(docs, benchmark).where(F.size("leaks.hit") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text decoded from them."""
    tokenizer = bpe.read_tokenizer(bpe.default_tokenizer())
    found = docs.select("doc_id", bpe.encoded(F.col("text"), tokenizer).alias("found"))
    return found.select("doc_id", F.size("found.tokens").cast("long").alias("n_tokens"), "found.*")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("tokenization", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder and return the last one's result."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
