import pytest

from loupe.operators.clustering import lloyd_kmeans
from loupe.plans import household


def test_seniors_small_case(spark):
    df = spark.createDataFrame([(1, "A", 1978), (2, "B", 1980), (3, "C", 1950), (4, "D", None)],
                               "person_id bigint, name string, birth_year bigint")
    assert [(r.name, r.age) for r in household.seniors(df).collect()] == [("C", 66)]


def test_party_size_product_small(spark):
    df = spark.createDataFrame([(s,) for s in [1, 2, 3, 4, 5, None]], "party_size bigint")
    r = household.party_size_product(df).first()
    assert r.product == 120.0 and r.n_sizes == 5 and abs(r.log10_product - 2.0791812) < 1e-6


def _six(spark):
    vals = [0.0, 0.1, 0.2, 9.0, 9.1, 9.2]
    return spark.createDataFrame([(i, v, v) for i, v in enumerate(vals)], "point_id bigint, x double, y double")


def test_lloyd_stops_on_no_movement(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 4.0), (3, 50.0, 0.0), (4, 50.0, 4.0)],
                                "point_id bigint, x double, y double")
    res = lloyd_kmeans(pts, k=2, init=[(1, (0.0, 0.0)), (2, (50.0, 0.0))])
    got = [(r.x, r.y) for r in res.centers.orderBy("center_id").collect()]
    assert got == [(0.0, 2.0), (50.0, 2.0)] and abs(res.error - 8.0) < 1e-9


def test_party_size_product_brute_force(spark, sf01, odd):
    import math

    import pyarrow.parquet as pq

    for d in (sf01, odd):
        sizes = [s for s in pq.read_table(d + "/bills.parquet", columns=["party_size"]).column(0).to_pylist() if s is not None]
        r = household.run_party_size_product(spark, d).first()
        assert r.n_sizes == len(sizes)
        exact = math.prod(sizes)
        if exact < 2**1023:
            assert math.isclose(r.product, float(exact), rel_tol=1e-12)
        else:
            assert r.product == float("inf")
        assert abs(r.log10_product - sum(math.log10(s) for s in sizes)) < 1e-6
