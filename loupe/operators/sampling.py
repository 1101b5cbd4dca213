"""Reproducible splits and samples keyed by a column and a seed.

A row's draw is a pure function of the seed and its key (an MD5 hash), so the
result is the same on every run and under any partitioning, and rows sharing a
key always land together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.operators.ranking import number_rows

_HEX_DIGITS = 15


def hash_unit(key: Column | str, seed: int) -> Column:
    """A uniform number in [0, 1) derived from MD5 of '<seed>:<key>'."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    top = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("bigint")
    return top.cast("double") / float(16**_HEX_DIGITS)


def split_by_key(
    df: DataFrame,
    key: str,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 1000,
    names: Sequence[str] = ("train", "test"),
    side: str = "side",
) -> DataFrame:
    """Label each row with a side; the share of keys per side follows ``weights``."""
    total = float(sum(weights))
    u = hash_unit(key, seed)
    expr = None
    bound = 0.0
    for w, n in zip(weights[:-1], names[:-1], strict=True):
        bound += w / total
        expr = F.when(u < bound, F.lit(n)) if expr is None else expr.when(u < bound, F.lit(n))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(side, expr)


def split_rows(
    df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 1000, key: str | None = None
) -> list[DataFrame]:
    """Disjoint parts of approximately the given shares; by key hash when a key is given."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    names = [f"part{i}" for i in range(len(weights))]
    labelled = split_by_key(df, key, weights, seed, names, side="_side")
    return [labelled.where(F.col("_side") == n).drop("_side") for n in names]


def sample_n(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, every key equally likely.

    The sample is the n rows with the least hash of (seed, key); rows without a key
    come first. Rows under a hash threshold sized for about 1.1 n of them are kept,
    numbered in hash order across partitions, and the first n returned; the threshold
    widens if too few rows fall under it.
    """
    h = hash_unit(key, seed)
    total = df.count()
    if total <= n:
        return df
    threshold = min(1.0, 1.1 * n / total + 1e-9)
    while True:
        candidates = df.withColumn("_h", h).where(F.col("_h").isNull() | (F.col("_h") < threshold))
        if threshold >= 1.0 or candidates.count() >= n:
            break
        threshold = min(1.0, threshold * 1.5)
    numbered = number_rows(candidates, [F.col("_h"), F.col(key)], "_pos")
    return numbered.where(F.col("_pos") <= n).drop("_h", "_pos")
