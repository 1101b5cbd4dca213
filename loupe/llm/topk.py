"""Exact top-k inner-product search over an impact-ordered index, score at a time.

Vectors become integers. The impact of a component is its size without sign, quantised. The postings of a block
(component, vector) are kept in segments of descending impact, and a search adds up one segment after the other.
What a vector's later postings can still add is at most the length of the query times the length of what is left of the
vector. The search stops once this proves that only a few vectors can be among the best; the scores of
all these are then worked out exactly.

Vectors that are null or empty, or hold a null, infinite or NaN component, take no part. Vectors are
compared with others of their length. Rows that repeat an id count once, with the smallest vector.
Equal scores rank by id.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE = 256
BLOCK = 4096  # vectors in one index
QUERIES = 1024  # queries that one index answers at once
LEVELS = 256
SEGMENTS = 8
FEW = 64  # possible members for which the exact scores are cheaper than another segment


class ImpactIndex:
    """The postings of one block, in about ``SEGMENTS`` segments by quantised impact."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        values = vectors.astype(np.float64)
        sizes = np.abs(values)
        levels = (sizes * ((LEVELS - 1) / max(sizes.max(), 1))).astype(np.int64)
        held = np.bincount(levels.ravel(), minlength=LEVELS)
        higher = held[::-1].cumsum()[::-1] - held
        segment = (higher * SEGMENTS // levels.size)[levels]
        self.segments, left, total = [], values**2, (values**2).sum(axis=1)
        for number in np.unique(segment):
            postings = np.flatnonzero(segment == number)
            left.flat[postings] = 0
            # the small part of the whole length covers rounding
            self.segments.append((postings, np.sqrt(left.sum(axis=1)) + 1e-12 * np.sqrt(total)))

    def search(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """For each query, the places of all vectors that can be among the ``k`` best, their exact scores, and the segments read."""
        weights, sums = queries.astype(np.float64), np.zeros((len(queries), len(self.vectors)))
        lengths = np.sqrt((weights**2).sum(axis=1))
        found: list[tuple[np.ndarray, np.ndarray, int]] = [(np.array([], int), np.array([], int), 0)] * len(queries)
        k, left = min(k, len(self.vectors)), np.arange(len(queries))
        for read, (postings, rest) in enumerate(self.segments, 1):
            segment = np.zeros(self.vectors.shape)
            segment.flat[postings] = self.vectors.flat[postings]
            sums += weights[left] @ segment.T
            still = lengths[left, None] * rest
            least = np.partition(sums - still, -k, axis=1)[:, -k]
            possible = sums + still >= least[:, None]
            done = (possible.sum(axis=1) <= max(FEW, k)) | (read == len(self.segments))
            for row in np.flatnonzero(done):
                members = np.flatnonzero(possible[row])
                found[left[row]] = members, self.vectors[members] @ queries[left[row]], read
            left, sums = left[~done], sums[~done]
            if not len(left):
                break
        return found


def _whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def top_k(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best other vectors for each query row."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & whole)
        .select(F.col(vec_id).alias("id"), _whole_numbers(F.col(vector)).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
    )
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, chunks = max(1, math.ceil(total / BLOCK)), max(1, math.ceil(asked / QUERIES))

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return side.select(
            "id",
            "vector",
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        )

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(queries):
            ids, names = block["id"].to_numpy(), queries["id"].to_numpy()
            index = ImpactIndex(np.stack(block["vector"].to_numpy()).astype(np.int64))
            for start in range(0, len(queries), QUERIES):
                part = np.stack(queries["vector"].iloc[start : start + QUERIES].to_numpy()).astype(np.int64)
                for name, (members, scores, _) in zip(names[start:], index.search(part, k + 1), strict=False):
                    other = ids[members] != name
                    near, scores = ids[members][other], scores[other]
                    best = np.lexsort((near, -scores))[:k]
                    out.append(pd.DataFrame({"query_id": name, "vec_id": near[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    kind = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("query_id", kind), T.StructField("vec_id", kind), T.StructField("score", T.LongType())])
    keys = ["length", "block", "chunk"]
    indexed = dealt(rows, "block", blocks, "chunk", chunks).groupBy(keys)
    queries = dealt(rows.where("asked"), "chunk", chunks, "block", blocks).groupBy(keys)
    found = indexed.cogroup(queries).applyInPandas(search, schema)
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)
