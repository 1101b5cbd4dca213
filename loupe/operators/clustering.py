"""Nearest-centre assignment, centroid updates, clustering error and Lloyd's k-means.

Centres are a handful of literals, so assignment is a projection; each update
is one map-side-combined aggregate whose result (k rows) is all that reaches
the Spark driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loupe.functions.geometry import nearest_center
from loupe.operators.sampling import hash_unit

log = logging.getLogger(__name__)

Centers = Sequence[tuple[int, Sequence[float]]]


def complete_points(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Points with both coordinates present."""
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def assign_nearest(df: DataFrame, centers: Centers, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``center_id`` of the nearest centre (ties to the lower id) and ``distance`` to it."""
    near = nearest_center([F.col(x), F.col(y)], centers)
    return (
        complete_points(df, x, y)
        .withColumn("_near", near)
        .withColumn("center_id", F.col("_near.center_id"))
        .withColumn("distance", F.col("_near.distance"))
        .drop("_near")
    )


def center_stats(df: DataFrame, centers: Centers, x: str = "x", y: str = "y") -> DataFrame:
    """Per centre with points: count, mean coordinates, total distance and squared distance."""
    return (
        assign_nearest(df, centers, x, y)
        .groupBy("center_id")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.sum("distance").alias("error"),
            F.sum(F.col("distance") * F.col("distance")).alias("squared_error"),
        )
    )


def centroid_update(df: DataFrame, centers: Centers, x: str = "x", y: str = "y") -> DataFrame:
    """One update: each centre moves to the mean of its nearest points; an empty centre stays."""
    spark = df.sparkSession
    given = spark.createDataFrame(
        [(int(cid), float(c[0]), float(c[1])) for cid, c in centers], "center_id int, cx double, cy double"
    )
    stats = center_stats(df, centers, x, y)
    return given.join(stats, "center_id", "left").select(
        "center_id",
        F.coalesce("mean_x", "cx").alias("x"),
        F.coalesce("mean_y", "cy").alias("y"),
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
    )


def clustering_error(df: DataFrame, centers: Centers, x: str = "x", y: str = "y") -> DataFrame:
    """Points counted, total unsquared distance and total squared distance to the nearest centre."""
    return assign_nearest(df, centers, x, y).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("error"),
        F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)).alias("squared_error"),
    )


def seed_centers(df: DataFrame, k: int, key: str, seed: int, x: str = "x", y: str = "y") -> list[tuple[int, list[float]]]:
    """Pick k input points as starting centres, reproducibly.

    The first is the point with the least hash; each next one is drawn with
    probability proportional to its squared distance from the centres so far
    (k-means++), using a weighted-reservoir key so each draw is one aggregate.
    """
    points = complete_points(df, x, y)
    first = points.orderBy(hash_unit(key, seed), F.col(key)).select(x, y).limit(1).collect()
    if not first:
        return []
    chosen = [[float(first[0][0]), float(first[0][1])]]
    while len(chosen) < k:
        d2 = None
        for c in chosen:
            term = (F.col(x) - c[0]) ** 2 + (F.col(y) - c[1]) ** 2
            d2 = term if d2 is None else F.least(d2, term)
        u = F.greatest(hash_unit(key, seed + len(chosen)), F.lit(1e-300))
        candidates = points.withColumn("_d2", d2).where(F.col("_d2") > 0)
        pick = (
            candidates.select(x, y, (F.log(u) / F.col("_d2")).alias("_key"), key)
            .orderBy(F.col("_key").desc(), F.col(key))
            .limit(1)
            .collect()
        )
        if not pick:
            break
        chosen.append([float(pick[0][0]), float(pick[0][1])])
    return [(i + 1, c) for i, c in enumerate(chosen)]


@dataclass
class LloydResult:
    centers: DataFrame
    rounds: int
    error: float


def lloyd_kmeans(
    df: DataFrame,
    k: int = 2,
    init: Centers | None = None,
    max_error: float = 1.0,
    max_iter: int = 20,
    key: str = "point_id",
    seed: int = 1,
    x: str = "x",
    y: str = "y",
) -> LloydResult:
    """Lloyd's algorithm: assign, average, repeat.

    A round moves every centre to the mean of its nearest points (an empty
    centre stays). The loop stops when the total unsquared distance to the
    moved centres is at most ``max_error``, when no centre moves, or after
    ``max_iter`` rounds. The points stay persisted across rounds; every round
    is a single aggregate job returning k rows. Centres in the result are renumbered 1..k by x.
    """
    spark = df.sparkSession
    points = complete_points(df, x, y).select(key, x, y).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = [(int(c), [float(v) for v in xy]) for c, xy in (init or seed_centers(points, k, key, seed, x, y))]
        stats = {r["center_id"]: r for r in center_stats(points, centers, x, y).collect()}
        rounds = 0
        while rounds < max_iter:
            moved = [
                (cid, [stats[cid]["mean_x"], stats[cid]["mean_y"]] if cid in stats else xy) for cid, xy in centers
            ]
            rounds += 1
            if moved == centers:
                break
            centers = moved
            stats = {r["center_id"]: r for r in center_stats(points, centers, x, y).collect()}
            if sum(r["error"] for r in stats.values()) <= max_error:
                break
        total = sum(r["error"] for r in stats.values())
        log.info("lloyd_kmeans finished after %d rounds, error %.6f", rounds, total)
        ordered = sorted(centers, key=lambda c: (c[1][0], c[1][1]))
        rows = []
        for new_id, (cid, xy) in enumerate(ordered, start=1):
            s = stats.get(cid)
            rows.append((new_id, xy[0], xy[1], int(s["n_points"]) if s else 0, float(s["error"]) if s else 0.0))
        result = spark.createDataFrame(rows, "center_id int, x double, y double, n_points bigint, error double")
        return LloydResult(result, rounds, float(total))
    finally:
        points.unpersist()
