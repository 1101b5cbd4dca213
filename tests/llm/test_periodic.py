import random

from loupe.llm import periodic
from tests.llm.rows import ODD, documents


def _runs(words):
    """All lags and places, one by one."""
    found = []
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            stop = start
            while stop + lag < len(words) and words[stop] == words[stop + lag]:
                stop += 1
            run = words[start : stop + lag]
            smaller = any(run[d:] == run[:-d] for d in range(1, lag))
            if stop > start and len(run) >= max(12, 2 * lag) and not smaller:
                found.append((start, len(run), lag))
            start = max(stop, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        letters, words = rng.choice([1, 2, 3, 8]), []
        while len(words) < rng.randrange(70):
            loop = [b"%d" % rng.randrange(letters if rng.random() < 0.7 else 99) for _ in range(rng.randrange(1, 9))]
            words += loop * rng.choice([1, 1, 2, 3, 7])
        assert periodic.find_runs(words) == _runs(words), words


def test_long_loops_take_one_look():
    assert periodic.find_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    twice = [b"%d" % (i % 50_000) for i in range(100_000)]
    assert periodic.find_runs(twice) == [(0, 100_000, 50_000)]


def test_report_of_odd_rows(spark):
    loop = "intro " + "go on and " * 6 + "go end"
    found = {r["doc_id"]: r for r in periodic.report_runs(documents(spark, [*ODD, loop])).collect()}
    assert len(found) == len(ODD) + 1
    assert [found[i]["n_runs"] for i in range(1, 12)] == [0] * 8 + [1, 1, 1]
    assert found[1]["start"] is None and found[1]["runs_sha256"] == found[2]["runs_sha256"] == found[1]["collapsed_sha256"]
    assert tuple(found[11])[2:6] == (1, 19, 3, 6333)
    texts = documents(spark, [loop]).select(periodic.periodic_runs("text").alias("r")).first()["r"]
    assert texts["collapsed"] == "intro go on and end" and [tuple(r) for r in texts["runs"]] == [(1, 19, 3)]
    assert periodic.report_runs(documents(spark, [])).count() == 0
