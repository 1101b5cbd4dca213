"""Benchmark passages in documents, found with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words; a document that holds a whole
window leaks the item. A window is a set of shingles, and it can only be contained where its
rarest shingle is. So the shingles of all windows are counted over the whole corpus, and each
window is looked up by its rarest shingle alone (its prefix). A hit must leave room for the
window inside the document (length) at the shingle's place in it (position), and then all of
the window's words are compared.

Null and wordless texts have no windows and no hits. An item with fewer words than a window is
one window of its own. Repeated item ids count as one item; items without an id are left out.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.session import checkpoint_root

WINDOW = 10
SHINGLE = 3
BLOCK_CHARS = 16_000_000  # benchmark text that one pass over the documents looks for
FILTER_BITS = 22
# What becomes of each byte of a text: ASCII letters in lower case, digits and all bytes beyond ASCII are parts of words, the rest parts them.
PARTED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PARTED).split()


def word_hashes(items: list[tuple[str, str]]) -> dict[bytes, int]:
    """A hash for each word of the items. A corpus has far more words, and none of the others can be in a window."""
    return {word: xxhash.xxh64_intdigest(word) for word in {word for _, text in items for word in words_of(text)}}


def hashed(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """The hashes of words; 0 for those that no item has."""
    return np.fromiter(map(known.get, words, repeat(0)), np.uint64, len(words))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words."""
    count = max(len(hashes) - size + 1, 0)
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class KeySet:
    """Sorted 64-bit keys behind a table of their first bits, which rules out most other keys."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self.table = np.zeros(1 << FILTER_BITS, bool)
        self.table[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``keys`` are in the set: their places in ``keys``, and in the sorted set."""
        likely = np.flatnonzero(self.table[keys >> np.uint64(64 - FILTER_BITS)])
        near = np.searchsorted(self.keys, keys[likely])
        known = near < len(self.keys)
        known[known] = self.keys[near[known]] == keys[likely[known]]
        return likely[known], near[known]


def item_shingles(items: list[tuple[str, str]], hashes: dict[bytes, int]) -> dict[int, KeySet]:
    """The shingles of all items by their size; only items of fewer words have shorter ones."""
    found = defaultdict(list)
    for _, text in items:
        if words := words_of(text):
            size = min(len(words), SHINGLE)
            found[size].append(shingles(hashed(words, hashes), size))
    return {size: KeySet(np.concatenate(keys)) for size, keys in found.items()}


def shingle_counts(docs: DataFrame, text: str, items: list[tuple[str, str]], hashes: dict[bytes, int]) -> dict[int, int]:
    """How often each shingle of the items occurs in all documents."""
    wanted = item_shingles(items, hashes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {size: np.zeros(len(known.keys), np.int64) for size, known in wanted.items()}
        for batch in batches:
            for value in batch["text"]:
                own = hashed(words_of(value), hashes)
                for size, known in wanted.items():
                    np.add.at(totals[size], known.find(shingles(own, size))[1], 1)
        for size, known in wanted.items():
            seen = np.flatnonzero(totals[size])
            yield pd.DataFrame({"key": known.keys[seen].view(np.int64), "n": totals[size][seen]})

    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, "key long, n long")
    table = rows.groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    return dict(zip(table["key"].to_numpy(np.int64).view(np.uint64).tolist(), table["n"].tolist(), strict=True))


class WindowIndex:
    """The windows of some items, each filed under its rarest shingle."""

    def __init__(self, items: list[tuple[str, str]], hashes: dict[bytes, int], counts: dict[int, int], window: int) -> None:
        self.hashes, self.filed = hashes, {}
        for item, text in items:
            words = words_of(text)
            length, size = min(len(words), window), min(len(words), SHINGLE, window)
            keys = shingles(hashed(words, hashes), size).tolist() if words else []
            for start in range(len(words) - length + 1 if words else 0):
                inside = range(start, start + length - size + 1)
                rarest = min(inside, key=lambda i: (counts.get(keys[i], 0), keys[i], i))
                windows = self.filed.setdefault((size, keys[rarest]), {})
                windows.setdefault((rarest - start, tuple(words[start : start + length])), set()).add(item)
        sizes = {size for size, _ in self.filed}
        self.prefixes = {n: KeySet(np.array([k for size, k in self.filed if size == n], np.uint64)) for n in sizes}

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """The places of words inside occurring windows, and the items of these windows."""
        edges, items, own = np.zeros(len(words) + 1, np.int64), set(), hashed(words, self.hashes)
        for size, prefixes in self.prefixes.items():
            places, found = prefixes.find(shingles(own, size))
            for at, key in zip(places.tolist(), prefixes.keys[found].tolist(), strict=True):
                for (offset, window), names in self.filed[size, key].items():
                    start, stop = at - offset, at - offset + len(window)
                    if start >= 0 and stop <= len(words) and tuple(words[start:stop]) == window:
                        edges[start] += 1
                        edges[stop] -= 1
                        items |= names
        return np.flatnonzero(np.cumsum(edges[:-1])), items


def _blocks(benchmark: DataFrame, text: str, item: str) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size."""
    held, size = [], 0
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).dropna().distinct()
    for row in rows.toLocalIterator():
        held.append((row["item"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row for each document: ``row``, its own columns, and ``leaks``.

    ``leaks`` holds the number of words, the places of words inside occurring windows (from 0), and
    the ids of the items that these windows come from. A benchmark beyond ``BLOCK_CHARS`` is looked
    for block by block, with a checkpoint between blocks.
    """

    def matcher(index: WindowIndex):
        @F.pandas_udf("n_words long, hit array<int>, items array<string>")
        def match(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            for texts, before in batches:
                rows = []
                for value, hit, items in zip(texts, before["hit"], before["items"], strict=True):
                    words = words_of(value)
                    places, names = index.hits(words)
                    rows.append((len(words), np.union1d(hit, places).astype(np.int32) if names else hit, sorted({*items, *names})))
                yield pd.DataFrame(rows, columns=["n_words", "hit", "items"])

        return match

    nothing = F.expr("struct(0L as n_words, cast(array() as array<int>) as hit, cast(array() as array<string>) as items)")
    checkpoint_root(docs.sparkSession)
    found, looked = docs.select(F.struct("*").alias("row"), nothing.alias("leaks")), False
    for block in _blocks(benchmark, item_text, item):
        hashes = word_hashes(block)
        index = WindowIndex(block, hashes, shingle_counts(docs, text, block, hashes), window)
        found = found.checkpoint() if looked else found
        found, looked = found.select("row", matcher(index)(F.col("row")[text], "leaks").alias("leaks")), True
    return found if looked else found.select("row", matcher(WindowIndex([], {}, {}, window))(F.col("row")[text], "leaks").alias("leaks"))


def run_find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages of ten words or more, and how much of them is leaked."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    leaks = F.col("leaks")
    return find_leaks(docs, benchmark).select(
        F.col("row.doc_id").alias("doc_id"),
        leaks["n_words"].alias("n_words"),
        F.size(leaks["hit"]).cast("long").alias("n_hit"),
        F.size(leaks["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(leaks["items"], ","), 256).alias("items_sha256"),
        (F.size(leaks["hit"]) > 0).alias("contaminated"),
    )
