"""Toxicity scores from a logistic regression trained by FTRL-proximal.

Features are hashed word n-grams: single words, neighbouring pairs, and pairs that skip one
word. Each coordinate has its own learning rate, and the L1 term keeps most weights at
exactly zero, so the model is small enough to send to every task.

Null and empty texts get the score of the bias alone. Repeated rows are scored alike, and
an empty table gives an empty result.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.words import WORD, WordHashes
from loupe.session import checkpoint_root

BITS = 20
THRESHOLD = 0.3
PIECE = 1_000_000  # words of one text that are hashed at once


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by hashed feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(text: str | None, hashes: WordHashes) -> Iterator[np.ndarray]:
    """Hashed features of a text, in pieces that overlap so that no pair is lost."""
    words = WORD.findall(text or "")
    for start in range(0, len(words), PIECE):
        own = hashes.of(words[start : start + PIECE + 2])
        pairs = own[:-1] * np.uint64(0x9E3779B97F4A7C15) + own[1:]
        skips = own[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) ^ own[2:]
        mixed = np.concatenate((own, pairs, skips)) * np.uint64(0xFF51AFD7ED558CCD)
        yield (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def _ftrl(examples: list[tuple[np.ndarray, float]], alpha: float, beta: float, l1: float, l2: float, epochs: int):
    """Follow-the-regularised-leader over the examples; the last coordinate is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1 * (at != 1 << BITS), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, label in examples:
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(np.arange((1 << BITS) + 1))


def _sampled(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, max_rows: int, max_chars: int) -> tuple[DataFrame, float]:
    """``text`` and ``label`` of the rows to learn from, and how much they overstate the log odds of label 1."""
    sized = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.length(text).alias("chars")).where(F.col(text).isNotNull())
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    different = sized.join(known, "id").groupBy("hash", "label").agg(F.min("id").alias("id"), F.max("chars").alias("chars")).checkpoint()
    found = different.groupBy("label").agg(F.count("*").alias("n"), F.sum("chars").alias("chars")).collect()
    share = {r["label"]: min(1.0, max_rows / len(found) / r["n"], max_chars / len(found) / max(r["chars"], 1)) for r in found}
    place = F.pmod(F.col("hash"), F.lit(1_000_000))
    wanted = F.lit(False)
    for value, part in share.items():
        wanted |= (F.col("label") == value) & (place < round(1_000_000 * part))
    # the sample's size is bounded, so it may be sent to every task
    chosen = F.broadcast(different.where(wanted).select("id", "label"))
    rows = docs.join(chosen, docs[doc_id] == chosen["id"]).select(docs[text].alias("text"), "label").distinct()
    return rows, math.log(share.get(1.0, 1.0) / share.get(0.0, 1.0))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 12_000,
    max_chars: int = 60_000_000,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 3.0,
    l2: float = 0.0,
    epochs: int = 2,
) -> ToxicityModel:
    """Fit on a sample of the documents that ``labels`` marks with 0 or 1, picked by a hash of their text.

    FTRL-proximal sees one example after the other, so one task trains. Each label gives up to half of ``max_rows`` rows
    and ``max_chars`` characters, so that a rare one keeps all of its rows; the bias then makes up for the share left out.
    Equal rows count once. Rows without a text or a label are left out. Without any, every score is 0.5.
    """
    checkpoint_root(docs.sparkSession)
    sample, excess = _sampled(docs, labels, doc_id, text, label, max_rows, max_chars)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, bias, examples = WordHashes(), np.array([1 << BITS]), []
        for batch in batches:
            for key, value, y in zip(batch["key"], batch["text"], batch["label"], strict=True):
                found = np.unique(np.concatenate((*features(value, hashes), bias)))
                examples.append((key, y, found.astype(np.int32)))
        examples.sort(key=lambda e: e[:2])  # the order in which rows arrive must not matter
        weights = _ftrl([(at, y) for _, y, at in examples], alpha, beta, l1, l2, epochs)
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"feature": kept, "weight": weights[kept]})

    keyed = sample.withColumn("key", F.xxhash64("text", F.lit(1))).repartition(1)
    table = keyed.mapInPandas(train, "feature long, weight double").toPandas()
    at, weights = table["feature"].to_numpy(np.int64), table["weight"].to_numpy(np.float64)
    return ToxicityModel(at[at < 1 << BITS], weights[at < 1 << BITS], float(weights[at == 1 << BITS].sum()) - excess)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, weights = WordHashes(), np.zeros(1 << BITS)
        weights[model.features] = model.weights
        used = weights != 0
        for batch in batches:
            sums = np.full(len(batch), model.bias)
            for row, value in enumerate(batch):
                present = [found[used[found]] for found in features(value, hashes)]
                if present:
                    sums[row] += weights[np.unique(np.concatenate(present))].sum()
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score(text)


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = labels.where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity(docs, known)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
