import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loupe.llm import lines, repeats, simhash
from loupe.llm.components import connected_components
from tests.llm.rows import LINE, ODD, documents


def _components(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1040)]
    edges = [(a, b) for a, b in edges if a != b]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {node: root for node, root in _components(edges).items() if node != root}
    assert {r["node"]: r["root"] for r in found} == expected


@pytest.mark.parametrize("crowd", [0, 50])
def test_fingerprint_links_join_all_close_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for value in list(prints):
        prints |= {value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(3)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    close = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2]
    assert all(bin((r["a"] ^ r["b"]) & (1 << 64) - 1).count("1") <= 2 for r in links)
    assert _components([(r["a"], r["b"]) for r in links]) == _components(close)


def test_near_duplicate_groups_of_odd_rows(spark):
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents(spark, ODD)).collect()}
    assert len(found) == len(ODD)
    assert [found[i]["component_id"] for i in (1, 2, 3)] == [1, 1, 1]
    assert found[1]["fingerprint"] == "0" * 16
    assert found[8]["component_id"] == 7
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_lines_go_if_an_earlier_one_is_within_one_word(spark):
    words = LINE.split()
    texts = [
        LINE + "\nshort line\n\nshort line",
        " ".join([*words[:3], "changed", *words[4:]]) + "\nnew",
        " ".join(words[1:]),
        " ".join([*words, "more"]) + "\nshort lines",
        " ".join(["other", *words[1:5], "changed", *words[6:]]),
    ]
    found = {r["row"]["doc_id"]: r for r in lines.deduplicate_lines(documents(spark, texts)).collect()}
    # the last is two words from the first, but one from the third
    assert [found[i]["text"] for i in range(1, 6)] == [LINE + "\nshort line\n", "new", "", "short lines", texts[4]]
    assert found[1]["n_lines"] == 4 and found[1]["n_removed"] == 1


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _near(a, b, growing):
    longer = max(len(a.split()), len(b.split()))
    if longer >= 10:
        return _edits(a.split(), b.split()) <= (longer // 10 if growing else 1)
    return max(len(a), len(b)) >= 20 and _edits(a, b) <= 1


@pytest.mark.parametrize("growing", [False, True])
def test_lines_match_brute_force(spark, growing):
    rng = random.Random(11)
    texts = []
    for size in [3, 6, 8, 9, 10, 11, 17, 18, 19, 20, 21, 29, 30, 45, 80, 120]:
        base = [rng.choice("abcdefgh") * rng.randrange(1, 6) for _ in range(size)]
        texts.append(" ".join(base))
        for edits in [1, 1, size // 10, size // 10, size // 10 + 1, size // 10 + 2]:
            words = list(base)
            for _ in range(edits):
                at = rng.randrange(len(words))
                words[at : at + rng.randrange(2)] = [f"new{rng.randrange(99)}"] * rng.randrange(2)
            texts.append(" ".join(words))
        at = rng.randrange(len(texts[-1]))
        texts.append(texts[-1][:at] + "é" + texts[-1][at + 1 :])
    rng.shuffle(texts)
    found = {r["row"]["doc_id"]: r["text"] for r in lines.deduplicate_lines(documents(spark, texts), growing=growing).collect()}
    expected = ["" if any(a == b or _near(a, b, growing) for a in texts[:i]) else b for i, b in enumerate(texts)]
    assert [found[i] for i in range(1, len(texts) + 1)] == expected


def test_lines_of_odd_rows(spark):
    found = {r["row"]["doc_id"]: r["text"] for r in lines.deduplicate_lines(documents(spark, ODD)).collect()}
    assert found[1] is None and found[2] == "" and found[3] == " \n\t " and found[7] == LINE and found[8] == "" and found[10] == ""
    assert lines.deduplicate_lines(documents(spark, [])).count() == 0


def _cut(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        removed = [False] * len(data)
        for at in range(len(data) - length + 1):
            part = data[at : at + length]
            if part in seen:
                removed[at : at + length] = [True] * length
            seen.add(part)
        out.append(bytes(b for b, gone in zip(data, removed, strict=True) if not gone))
    return out


@pytest.mark.parametrize("crowd", [1, 5, 1000])
def test_repeats_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(9)
    base = ["".join(rng.choice("abcdé \n") for _ in range(700)) for _ in range(6)]
    texts = [None, "", "short", *base, base[0], base[1][:250] + "x" + base[1][250:], base[2][100:230] + base[3][5:104] + base[4][50:150]]
    texts += ["ab" * 200, "z" * 99, "z" * 300, base[5][:99], *[f"{i} " + base[0][300:450] + f" {i * 7}" for i in range(20)]]
    found = {r["id"]: bytes(r["kept"]) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert [found[i] for i in range(1, len(texts) + 1)] == _cut(texts)
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_common_anchors_are_dealt_by_longer_strings():
    rng = random.Random(4)
    common = "a string that many of the texts have"
    texts = ["".join(rng.choices("abcdefgh", k=150)) + common + "".join(rng.choices("abcdefgh", k=150)) for _ in range(50)]
    found = repeats.regions([t.encode() for t in texts])
    found = found[found["anchor"].duplicated(keep=False)]
    assert found["text"].nunique() > 10
    firsts = [(found["start"][found["text"] == t] * repeats.KINDS + repeats.CROWDED).to_numpy() for t in range(50)]
    (pieces,) = repeats._shared_regions(iter([pd.DataFrame({"id": range(50), "text": texts, "firsts": firsts})]))
    assert pieces["anchor"].is_unique and len(pieces) <= 5 * len(found)
    windows = [(i, s + at) for i, s, content in zip(pieces["id"], pieces["start"], pieces["content"]) for at in range(len(content) - 99)]
    assert sorted(windows) == sorted((t, s + at) for t, s, n in zip(found["text"], found["start"], found["size"]) for at in range(n))


def test_rows_without_an_id_stay_whole(spark):
    docs = documents(spark, ["a" * 150, "a" * 150]).withColumn("doc_id", F.lit(None).cast("long"))
    assert [bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()] == [b"a" * 150] * 2
    assert [r["text"] for r in lines.deduplicate_lines(docs).collect()] == ["a" * 150] * 2
