import random
from collections import Counter
from itertools import combinations

import pytest

from loupe.operators import cooccurrence
from loupe.plans import restaurants
from tests.compare import assert_same


def test_matches_equivalent_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert assert_same(restaurants.run_also_reviewed_restaurants(spark, d), restaurants.ALSO_REVIEWED_RESTAURANTS_SQL, d) > 0
        assert assert_same(restaurants.run_restaurant_guide(spark, d), restaurants.RESTAURANT_GUIDE_SQL, d) > 0


@pytest.mark.parametrize("block", [1, 7, 500])
def test_shared_members_with_one_who_saw_everything(spark, block):
    rng = random.Random(6)
    items = [f"item{i}" for i in range(90)]
    seen = [(item, "busy") for item in items] + [(rng.choice(items), f"m{rng.randrange(25)}") for _ in range(400)]
    seen += [(None, "busy"), ("item1", None), ("item1", "alone")]
    members = {}
    for item, member in seen:
        if item and member:
            members.setdefault(member, set()).add(item)
    expected = Counter(pair for found in members.values() for pair in combinations(sorted(found), 2))
    got = cooccurrence.shared_members(spark.createDataFrame(seen, "item string, member string"), "item", "member", block)
    assert {(r.a, r.b): r.n_common for r in got.collect()} == expected


def test_no_rows_no_pairs(spark):
    assert cooccurrence.shared_members(spark.createDataFrame([], "item string, member string"), "item", "member").count() == 0


def test_guide_has_a_folder_for_each_state(spark, sf01, tmp_path):
    guide = restaurants.restaurant_guide(*(spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("businesses", "business_reviews")))
    restaurants.write_guide(guide, str(tmp_path / "guide"))
    states = {r.state for r in guide.select("state").distinct().collect()}
    assert {p.name for p in (tmp_path / "guide").glob("state=*")} == {f"state={s}" for s in states}
