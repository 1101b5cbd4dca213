import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loupe.llm import minhash
from tests.llm.rows import LINE, ODD, documents


def _set(text):
    words = (text or "").encode().lower().split()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if width else set()


def _groups(texts):
    sets, root = [_set(t) for t in texts], list(range(1, len(texts) + 1))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def _changed(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [2_000, 500_000])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(4)
    texts = list(ODD)
    for size in [4, 40, 150, 400]:
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        # copies of copies: many are linked through others only, and some not at all
        texts += [_changed(rng, base, rng.randrange(size // 15 + 1)) for _ in range(25)]
    rng.shuffle(texts)
    found = {r["doc_id"]: r for r in minhash.similar_groups(documents(spark, texts)).collect()}
    assert [found[i]["n_shingles"] for i in range(1, len(texts) + 1)] == [len(_set(t)) for t in texts]
    assert [found[i]["component_id"] for i in range(1, len(texts) + 1)] == _groups(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_sketches_keep_links():
    rng = random.Random(8)
    for _ in range(40):
        shared = [rng.getrandbits(64) for _ in range(85)]
        left, right = ([*shared, *(rng.getrandbits(64) for _ in range(n))] for n in (8, 7))
        sketches = [minhash.odd_sketch(minhash.samples(minhash.np.array(s, "uint64"))) for s in (left, right)]
        differing = sum(int(x).bit_count() for x in (sketches[0] ^ sketches[1]).view("uint64"))
        assert differing <= minhash.most_differing_bits()
    far = minhash.odd_sketch(minhash.samples(minhash.np.array([rng.getrandbits(64) for _ in range(100)], "uint64")))
    assert sum(int(x).bit_count() for x in (far ^ sketches[0]).view("uint64")) > minhash.most_differing_bits()


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = documents(spark, [LINE, LINE, None])
    repeated = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    found = sorted((tuple(r) for r in minhash.similar_groups(repeated).collect()), key=str)
    expected = [(1, 8, 1, True), (2, 8, 1, False), (3, 0, 3, True)] * 2 + [(None, 8, None, True)] * 2 + [(None, 0, None, True)]
    assert found == sorted(expected, key=str)
    assert minhash.similar_groups(documents(spark, [])).count() == 0
