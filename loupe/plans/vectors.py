"""Embedding vectors: clustering from a given start."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loupe.operators.vector_clustering import VectorClusters, cluster_vectors, complete_vectors
from loupe.sources.tables import read_table

log = logging.getLogger(__name__)

VECTOR_SIZE = 64


def cluster_embeddings(embeddings: DataFrame, k: int = 10, size: int = VECTOR_SIZE) -> VectorClusters:
    """Cluster the vectors, starting from those with the ``k`` lowest ids; incomplete vectors are left out."""
    first = complete_vectors(embeddings, "embedding", size).orderBy("vec_id").limit(k).collect()
    start = np.array([row["embedding"] for row in first], np.float64).reshape(-1, size)
    if not len(start):
        return VectorClusters(embeddings.sparkSession.createDataFrame([], "vec_id bigint, center_id int, distance double"), start, 0)
    return cluster_vectors(embeddings, "vec_id", "embedding", start)


def run_cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    found = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    log.info("cluster_embeddings finished after %d rounds", found.rounds)
    return found.members
