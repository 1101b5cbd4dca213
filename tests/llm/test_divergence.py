import random
import re
from collections import Counter

import pytest

from loupe.llm import divergence
from loupe.llm.perfect_hash import PerfectHash

SCHEMA = "text string, lang string, source string, part int, term string, n long"


def _rows(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)


def _expected(rows, min_docs=10):
    """The same report from plain dictionaries over every document."""
    docs, uses = {}, {}
    for text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs.setdefault(lang or "", Counter()).update(set(words))
        uses.setdefault((lang or "", source or ""), Counter()).update(words)
    found = []
    for lang, counts in docs.items():
        terms = [t for t, n in counts.items() if n >= min_docs]
        sources = {s: c for (other, s), c in uses.items() if other == lang}

        def shares(c, terms=terms):
            total = sum(c[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in terms}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own, general = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(sum(apart(p[t], q[t]) for t in terms), s) for s, q in own.items() if s != source]
            typical = [(apart(p[t], general[t]), t) for t in terms if sources[source][t] and p[t] > general[t]]
            for part, values, most in (("pair", pairs, None), ("term", typical, 10)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_report_matches_brute_force(spark, monkeypatch, small):
    if small:  # many shards, a pass for each of several blocks, and matrices of a few terms
        for name, value in {"SHARD_TERMS": 7, "BLOCK_BYTES": 2000, "CELLS": 20, "LOOK_AFTER": 9, "MATRIX": 40}.items():
            monkeypatch.setattr(divergence, name, value)
    rng = random.Random(2)
    words = ["the", "The", "ÉTÉ", "été", "naïve", "x1y", "don't", "漢字", *(f"{a}{b}" for a in "abcdefgh" for b in "klmnop")]
    rows = [
        (" ".join(rng.choices(words[at : at + 30], k=rng.randrange(40))), rng.choice(["en", "en", "fr", None]), f"s{at}" if at else None)
        for at in rng.choices([0, 5, 11, 20], k=300)
    ]
    rows += [(None, "en", "silent"), ("", None, None), ("rare words only", "de", "a"), ("!? 12", "de", "b"), ("w " * 50_000, "en", "s5")]
    assert sorted(tuple(r) for r in divergence.source_divergence(_rows(spark, rows)).collect()) == _expected(rows)


def test_empty_table(spark):
    assert divergence.source_divergence(_rows(spark, [])).count() == 0


def test_perfect_hash_numbers_members_and_refuses_others():
    for size in [0, 1, 2, 65, 5000]:
        keys = [b"%d" % (i * i) for i in range(size)]
        table = PerfectHash.build(keys)
        numbers = table.numbers(keys).tolist()
        assert sorted(numbers) == list(range(size)) and [table.key(n) for n in numbers] == keys
        assert (table.numbers([key + b"?" for key in keys]) == -1).all()
