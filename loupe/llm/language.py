"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is the product of
its letters' vectors, each rotated by its position (binding), and a text is the sum of its
trigrams' vectors (bundling). A language's prototype is the sum over its labelled texts, each scaled to one length;
a text takes the language whose prototype has the highest cosine with it.

Null texts and texts without a letter get the language ``und`` and score 0. Repeated rows
are judged alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
LEAST_TEXTS = 100
PIECE = 100_000  # letters that are turned into vectors at once
BLOCK = 2048  # distinct trigrams that are turned into vectors at once


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length prototypes, one row for each language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=200_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.Generator(np.random.Philox(key=code)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _letters(text: str) -> np.ndarray:
    """Lower-case code points with one 0 for every run of other characters, and at both ends."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate(([0], np.where(_is_letter()[codes], codes, 0), [0]))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    return codes[keep]


def _bundle(codes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum the trigram vectors of each of ``n`` rows; two zeros side by side part two texts."""
    alphabet, compact = np.unique(codes, return_inverse=True)
    first, second, third = compact[:-2].astype(np.int64), compact[1:-1], compact[2:]
    inside = ((codes[:-2] != 0) | (codes[1:-1] != 0)) & ((codes[1:-1] != 0) | (codes[2:] != 0))
    size = len(alphabet)
    grams, distinct = pd.factorize(((first * size + second) * size + third)[inside])
    counts = np.bincount(rows[:-2][inside] * len(distinct) + grams, minlength=n * len(distinct))
    counts = counts.reshape(n, len(distinct)).astype(np.float32)
    letters = np.stack([_letter_vector(int(c)) for c in alphabet])
    once, twice = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    out = np.zeros((n, DIMENSIONS), np.float32)
    for start in range(0, len(distinct), BLOCK):
        part = distinct[start : start + BLOCK]
        bound = twice[part // (size * size)] * once[part // size % size] * letters[part % size]
        out += counts[:, start : start + BLOCK] @ bound.astype(np.float32)
    return out


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector for each text; all zeros if it has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    codes: list[np.ndarray] = []
    owners: list[int] = []

    def flush() -> None:
        if codes:
            rows = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
            np.add.at(out, owners, _bundle(np.concatenate(codes), rows, len(codes)))
            codes.clear()
            owners.clear()

    held = 0
    for row, text in enumerate(texts):
        letters = _letters(text or "")
        if len(letters) < 3:
            continue
        for start in range(0, len(letters) - 2, PIECE):  # pieces overlap by two, so no trigram is lost
            piece = letters[start : start + PIECE + 2]
            if held + len(piece) > PIECE:
                flush()
                held = 0
            codes.append(piece if start == 0 else np.concatenate(([0, 0], piece)))
            owners.append(row)
            held += len(piece)
    flush()
    return out


def _most_texts(counts: list[int], total: int) -> int:
    """How many texts each language may have so that all have ``total`` together; small ones leave room to the others."""
    left = total
    for done, count in enumerate(sorted(counts)):
        share = left // (len(counts) - done)
        if count > share:
            return max(share, LEAST_TEXTS)
        left -= count
    return total


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 20_000) -> LanguageModel:
    """Learn a prototype for each language from about ``max_rows`` different labelled texts at most.

    Only languages with many texts are sampled, and none below about ``LEAST_TEXTS``, so no language is lost.
    The texts are picked by a hash, so the same table gives the same model.
    Rows without a text or a language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = dict(rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    if sum(counts.values()) > max_rows:
        most = _most_texts(list(counts.values()), max_rows)
        limits = F.create_map(*(F.lit(v) for name, n in counts.items() for v in (name, int(min(1, most / n) * 2**53))))
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(2**53)) < limits[F.col("lang")])
    rows = rows.distinct()

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.iloc[start : start + 64]
                vectors = text_vectors(part["text"].tolist())
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)  # long texts count like short ones
                for name, at in part.groupby("lang").indices.items():
                    found[name] = found.get(name, 0) + vectors[at].sum(axis=0, dtype=np.float64)
        for name, vector in found.items():
            yield pd.DataFrame({"lang": name, "axis": range(DIMENSIONS), "value": vector})

    table = (
        rows.mapInPandas(sums, "lang string, axis int, value double")
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .toPandas()
        .pivot(index="lang", columns="axis", values="value")
        .sort_index()
    )
    if table.empty:
        return LanguageModel((), np.zeros((0, DIMENSIONS), np.float32))
    vectors = table.to_numpy(np.float32)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageModel(tuple(table.index), vectors / np.maximum(lengths, 1e-9))


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct ``lang_pred`` (a learned language or ``und``) and ``score`` (its cosine, 0 to 1)."""

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            best, score = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            for start in range(0, len(batch) if model.languages else 0, 64):
                vectors = text_vectors(batch.iloc[start : start + 64].tolist())
                lengths = np.linalg.norm(vectors, axis=1)
                known = np.flatnonzero(lengths)
                cosines = vectors[known] @ model.prototypes.T / lengths[known, None]
                best[start + known] = cosines.argmax(axis=1)
                score[start + known] = cosines.max(axis=1).clip(0, 1)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    # a filter on the result and a column of it would else each judge all texts, in a worker of its own
    return judge.asNondeterministic()(text)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; false for null texts."""

    @F.pandas_udf("boolean")
    def judge(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: len(_letters(t or "")) >= 3).astype(bool)

    return judge(text)


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of them."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return judged.select("doc_id", "held_out", "found.*")
