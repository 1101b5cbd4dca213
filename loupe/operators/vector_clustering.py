"""Lloyd's k-means over vectors of any length.

Distances between many vectors and all centres are matrix work, so tasks take Arrow batches. Each
batch hands on one sum per centre, and these are added by component before anything reaches the
Spark driver: a round collects as many numbers as the centres have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 4096  # vectors that are compared with the centres at once


@dataclass
class VectorClusters:
    """``members`` has each vector's id, ``center_id`` (from 1) and ``distance``."""

    members: DataFrame
    centers: np.ndarray
    rounds: int


def complete_vectors(df: DataFrame, vector: str, size: int) -> DataFrame:
    """Rows whose vector has ``size`` components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.where((F.size(vector) == size) & finite)


def nearest(vectors: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and Euclidean distance of each vector's nearest centre; ties to the first."""
    distances = np.stack([np.sqrt(((vectors - center) ** 2).sum(axis=1)) for center in centers], axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(vectors)), found]


def _pieces(batches: Iterator[pd.DataFrame], vector: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), PIECE):
            part = batch.iloc[at : at + PIECE]
            yield part, np.stack(part[vector].to_list()).astype(np.float64)


def _round(vectors: DataFrame, vector: str, centers: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, int, float]:
    """The means of the vectors nearest to each centre, how many vectors changed it, and the sum of distances."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, values in _pieces(batches, vector):
            found, distances = nearest(values, centers)
            changed = np.ones(len(values), bool) if before is None else nearest(values, before)[0] != found
            for center in np.unique(found).tolist():
                own = found == center
                sums = values[own].sum(axis=0)
                yield pd.DataFrame({"center": [center], "n": [own.sum()], "changed": [changed[own].sum()], "error": [distances[own].sum()], "sums": [sums]})

    parts = vectors.select(vector).mapInPandas(add, "center int, n long, changed long, error double, sums array<double>")
    totals = parts.select("center", "n", "changed", "error", F.posexplode("sums").alias("at", "value")).groupBy("center", "at")
    rows = totals.agg(*(F.sum(c).alias(c) for c in ("n", "changed", "error", "value"))).collect()
    moved = centers.copy()
    for row in rows:
        moved[row["center"], row["at"]] = row["value"] / row["n"]
    whole = [row for row in rows if row["at"] == 0]
    return moved, sum(row["changed"] for row in whole), sum(row["error"] for row in whole)


def cluster_vectors(df: DataFrame, key: str, vector: str, centers: np.ndarray, max_error: float = 1.0, max_rounds: int = 20) -> VectorClusters:
    """Assign every vector to its nearest centre and move the centres to the means, round after round.

    A centre without vectors stays. The rounds end when no vector changes its centre, when the sum of distances to the
    moved centres is ``max_error`` or less, or after ``max_rounds``.
    """
    rows = complete_vectors(df, vector, centers.shape[1]).select(key, vector).persist(StorageLevel.MEMORY_AND_DISK)
    before, rounds = None, 0
    try:
        while rounds < max_rounds:
            moved, changed, error = _round(rows, vector, centers, before)
            if rounds and error <= max_error:
                break
            before, centers, rounds = centers, moved, rounds + 1
            if not changed:
                break
    finally:
        rows.unpersist()

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, values in _pieces(batches, vector):
            found, distances = nearest(values, centers)
            yield pd.DataFrame({key: part[key], "center_id": found + 1, "distance": distances})

    members = rows.mapInPandas(assign, f"`{key}` {dict(df.dtypes)[key]}, center_id int, distance double")
    return VectorClusters(members, centers, rounds)
