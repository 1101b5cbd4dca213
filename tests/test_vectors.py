import numpy as np

from loupe.operators.vector_clustering import cluster_vectors
from loupe.plans.vectors import cluster_embeddings


def _lloyd(vectors, centers, max_error=1.0, max_rounds=20):
    """The same rounds over one matrix."""
    before = None
    for rounds in range(1, max_rounds + 1):
        found = np.sqrt(((vectors[:, None] - centers) ** 2).sum(axis=2)).argmin(axis=1)
        centers = np.array([vectors[found == i].mean(axis=0) if (found == i).any() else c for i, c in enumerate(centers)])
        distances = np.sqrt(((vectors[:, None] - centers) ** 2).sum(axis=2))
        if (before is not None and (found == before).all()) or distances.min(axis=1).sum() <= max_error:
            break
        before = found
    return distances.argmin(axis=1) + 1, distances.min(axis=1), rounds


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(at, 0.4, (120, 6)) for at in (-1, 0, 1)])
    rng.shuffle(vectors)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (-1, None), (-2, [1.0] * 5), (-3, [None] * 6), (-4, [float("nan")] * 6)], "vec_id long, embedding array<double>")
    found = cluster_embeddings(table, k=4, size=6)
    members = {r.vec_id: (r.center_id, r.distance) for r in found.members.collect()}
    centers, distances, rounds = _lloyd(vectors, vectors[:4])
    assert [members[i][0] for i in range(len(vectors))] == centers.tolist() and len(members) == len(vectors)
    assert np.allclose([members[i][1] for i in range(len(vectors))], distances) and found.rounds == rounds > 2


def test_tight_clusters_stop_early_and_an_unused_center_stays(spark):
    table = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.0, 0.1]), (3, [5.0, 5.0])], "id long, v array<float>")
    found = cluster_vectors(table, "id", "v", np.array([[0.0, 0.0], [9.0, 9.0], [99.0, 99.0]]))
    assert found.rounds == 1 and found.centers[2].tolist() == [99.0, 99.0]
    assert sorted((r.id, r.center_id) for r in found.members.collect()) == [(1, 1), (2, 1), (3, 2)]
    assert cluster_embeddings(table.limit(0).toDF("vec_id", "embedding")).members.count() == 0
