"""Scans of random texts against plain loops over their words and characters. All texts are made up for the tests."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from loupe.llm import decontamination, licenses, secrets, simhash
from tests.llm.rows import ODD, documents

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(pieces, count, longest, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(pieces, k=rng.randrange(longest))) for _ in range(count)]


def test_fingerprints():
    for text in [*ODD, *_texts(["Tea ", "tea\t", "ÉTÉ ", "été\x0b", "\x85", "\xa0", "\x1c", "pot\n", "İ "], 200, 40, 1)]:
        words = re.findall("[^\x20\x09-\x0d]+", _lower(text))
        runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == bits


@pytest.mark.parametrize("window", [4, 10])
def test_leaked_windows(spark, window):
    pieces = ["red ", "Red, ", "blue-", "été ", "ÉTÉ ", "4 "]
    texts = [*_texts(pieces, 60, 60, 2), *ODD]
    items = {f"i{n}": text for n, text in enumerate([*_texts(pieces, 12, 16, 3), texts[0][:90], texts[1] + texts[2], "", "!"])}
    expected = []
    for text in texts:
        words, hit, leaked = re.findall(WORD, _lower(text)), set(), set()
        for item, own in items.items():
            own = re.findall(WORD, _lower(own))
            size = min(len(own), window)
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= {*range(at, at + size)}
                    leaked.add(item)
        expected.append((len(words), sorted(hit), sorted(leaked)))
    table = spark.createDataFrame([*items.items(), ("i0", items["i0"])], "item_id string, text string")
    found = {r["row"]["doc_id"]: tuple(r["leaks"]) for r in decontamination.find_leaks(documents(spark, texts), table, window=window).collect()}
    assert [found[i] for i in range(1, len(texts) + 1)] == expected


def test_license_phrases(spark):
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    texts = [*_texts(["CC-", "cc ", "by ", "General ", "public\n", "License. ", "all ", "ALL ", "rights ", "reserved", " ", "é"], 300, 40, 4), *ODD]
    rows = documents(spark, texts).select("doc_id", licenses.licenses_of(F.col("text")).alias("found")).collect()
    for row in rows:
        words = re.findall(WORD, _lower(texts[row["doc_id"] - 1]))
        places = {(label, at) for label, p in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()}
        finds = [(f["label"], f["start"]) for f in row["found"]["finds"] if f["label"] in phrases]
        assert row["found"]["n_words"] == len(words) and sorted(finds) == sorted(places)


def test_plain_secrets(spark):
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    patterns = {
        "assign": (f"(?:{names})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    pieces = ["Password", "passwd", "toKen", "toKen", "ſecret", "secret", "API_key", "apikey", "=", ": ", '"', "'", "AKIA", "A1B2C3D4", "0f1e2d3c4b", "x", " ", "é"]
    texts = [*_texts(pieces, 400, 30, 5), *ODD]
    rows = documents(spark, texts).select("doc_id", secrets.secrets_of(F.col("text")).alias("found")).collect()
    for row in rows:
        text = texts[row["doc_id"] - 1] or ""
        plain = [(kind, *m.span()) for kind, (p, least) in patterns.items() for m in re.finditer(p, text) if len(m[1]) >= least]
        assert [tuple(f) for f in row["found"] if f["kind"] in patterns] == sorted(plain, key=lambda f: (f[1], list(patterns).index(f[0])))


def test_scans_of_empty_tables(spark):
    docs = documents(spark, [])
    assert docs.select(licenses.licenses_of(F.col("text")), secrets.secrets_of(F.col("text")), simhash.fingerprint_of(F.col("text"))).count() == 0
