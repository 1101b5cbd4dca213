import math
import random

import pytest

from loupe.operators.nearest import nearest_place
from loupe.plans import restaurants
from tests.compare import assert_same


def test_matches_equivalent_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert assert_same(restaurants.run_nearest_rival(spark, d), restaurants.NEAREST_RIVAL_SQL, d) > 0


def km(a, b):
    (la, lo), (ma, mo) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((ma - la) / 2) ** 2 + math.cos(la) * math.cos(ma) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_place_equals_brute_force(spark):
    rng = random.Random(4)
    spots = {(rng.uniform(-90, 90), rng.uniform(-180, 179)) for _ in range(60)}
    spots |= {(40 + rng.gauss(0, 1e-3), -75 + rng.gauss(0, 1e-3)) for _ in range(120)}
    spots |= {(40 + i * 1e-8, 20.0) for i in range(20)}
    spots |= {(0.0, -180.0), (0.1, 179.99), (90.0, 0.0), (-90.0, 0.0), (89.9, 170.0), (89.9, -10.0)}
    rows = [(rng.choice("ab"), f"p{i:03}", *spot) for i, spot in enumerate(sorted(spots))] + [("alone", "q", 1.0, 1.0)]
    got = {r.id: r for r in nearest_place(spark.createDataFrame(rows, "kind string, id string, lat double, lon double"), "kind", "id").collect()}
    assert got.keys() == {r[1] for r in rows} - {"q"}
    for kind, name, *spot in rows[:-1]:
        nearest = min(km(spot, other) for k, n, *other in rows if k == kind and n != name)
        assert got[name].km == pytest.approx(nearest, rel=1e-6, abs=1e-9)


def test_restaurants_at_one_place_are_rivals(spark):
    def listing(name, lat, lon, categories="Restaurants;Korean"):
        return (name, "n", None, "a", "c", "NV", "1", lat, lon, 4.0, 1, 1, categories)

    columns = (
        "business_id string, name string, neighborhood string, address string, city string, state string, postal_code string, "
        "latitude double, longitude double, stars double, review_count bigint, is_open bigint, categories string"
    )
    rows = [listing(n, 36.0, -115.0) for n in "bcdb"] + [listing("e", 36.0, -114.0), listing("f", None, 1.0), listing("g", math.nan, 1.0)]
    rows += [listing("h", 91.0, 1.0), listing("i", 36.0, -115.0, "Restaurants;African"), listing("j", 36.0, -115.0, "Restaurants")]
    got = {r.business_id: (r.rival_id, r.km and round(r.km)) for r in restaurants.nearest_rival(spark.createDataFrame(rows, columns)).collect()}
    assert got == {"b": ("c", 0), "c": ("b", 0), "d": ("b", 0), "e": ("b", 90), "i": (None, None)}
