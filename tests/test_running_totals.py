import random
from itertools import accumulate

import pytest

from loupe.operators.ranking import exact_percentiles, running_totals


@pytest.fixture
def many_ranges(spark):
    # small ranges stay apart, as large ones do
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_running_totals_across_ranges(spark, many_ranges):
    rng = random.Random(5)
    rows = [(i, rng.randrange(-9, 10), 1) for i in rng.sample(range(10_000), 500)]
    found = running_totals(spark.createDataFrame(rows, "at long, step int, one int"), "at", {"step": "sum", "one": "place"})
    expected = sorted(rows)
    sums = list(accumulate(r[1] for r in expected))
    assert sorted((r.at, r.sum, r.place) for r in found.collect()) == [(r[0], s, i) for i, (r, s) in enumerate(zip(expected, sums, strict=True), 1)]


@pytest.mark.parametrize("n", [0, 1, 7, 100, 999])
def test_percentiles_match_sorted_values(spark, many_ranges, n):
    rng = random.Random(n)
    values = sorted(rng.choice([3, 3, rng.randrange(1000)]) for _ in range(n))
    found = exact_percentiles(spark.createDataFrame([(v,) for v in [*values, None]], "v long"), "v").collect()
    expected = {p: values[-(-p * n // 100) - 1] for p in range(1, 100)} if n else {}
    assert {r.p: r.v for r in found} == expected and all(r.n == n for r in found)
