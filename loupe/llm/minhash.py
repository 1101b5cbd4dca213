"""Near-duplicate texts by MinHash, with odd sketches to judge candidates before the exact check.

A text counts as its set of five-word shingles; a shorter one as its whole sequence of words. Two texts are linked
if their sets have a Jaccard similarity of ``SIMILARITY`` percent or more, and a group is all that links reach.

Texts with equal sets are reduced to the one with the smallest id. Of each set, ``SAMPLES`` MinHash values are taken.
Sets meet under bands of ``ROWS`` equal values; at the least similarity that counts, fewer than one link in a hundred
million has no band in common. The values are also folded into a bitmap of odd counts: each value flips one bit. The
more two bitmaps differ, the less alike are the sets, so most chance meetings end there. All others are confirmed on
the full sets of hashed shingles.

In a band that many sets share, pairs would grow with the square of their number. So only one member of each band, the
hub with the most company, is joined with the others at first. It then leaves the band, and a band whose members have
all come into one group is finished. What is left of the others is put together by hub and compared as a whole inside
tasks, which hand on just as many links as it takes to join groups. Where that is too much for one task, it is dealt in
pairs of blocks, so no pair is passed over.

Null, empty and blank texts are linked with nothing, and so are rows without an id. Repeated rows keep their rows and
are in one group. If an id has different texts, each row is judged by its own. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.components import connected_components
from loupe.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 85  # percent
BANDS, ROWS = 42, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
PIECE = 4096  # shingles whose samples are taken together
SHARE = 1000  # pairs of one hub that are confirmed together
BLOCK = 250_000  # shingles of the texts that one block holds
COLUMNS = 4096  # shingles that are compared at once

# Odd multipliers, one for each word of a shingle and for each sample.
_draw = np.random.default_rng(20).integers
WORD_FACTORS = _draw(1 << 63, size=SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SAMPLE_FACTORS = _draw(1 << 63, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SAMPLE_TERMS = _draw(1 << 63, size=SAMPLES, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Words(dict):
    """Hashes of the words met last."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, known: _Words) -> np.ndarray:
    """Hashes of the different shingles of a text, sorted."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    if not width:
        return hashes
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += hashes[i : i + count] * WORD_FACTORS[i]
    ordered = np.sort(_mixed(total))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def samples(found: np.ndarray) -> np.ndarray:
    """The MinHash values of a set: the smallest value under each of the sample functions."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for at in range(0, len(found), PIECE):
        part = found[at : at + PIECE]
        np.minimum(least, (part[:, None] * SAMPLE_FACTORS + SAMPLE_TERMS).min(axis=0), out=least)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of values."""
    numbered = _mixed(values + np.arange(SAMPLES, dtype=np.uint64))
    return _mixed((numbered * SAMPLE_FACTORS).reshape(BANDS, ROWS).sum(axis=1)).view(np.int64)


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """A bitmap in which each value, taken with its number, has flipped one bit."""
    places = _mixed(values ^ SAMPLE_TERMS) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


@lru_cache
def most_differing_bits(similarity: int = SIMILARITY) -> int:
    """Bits that the sketches of two linked sets differ in at most, but for one link in a hundred million.

    Each sample in which the sets differ flips up to two bits, so the chances follow from those of the samples.
    """
    share = similarity / 100
    chances = np.zeros(2 * SAMPLES + 1)
    bits = np.zeros(2 * SAMPLES + 2)
    bits[0] = 1.0
    odd = np.arange(len(bits)) / SKETCH_BITS
    for differing in range(SAMPLES + 1):
        chances += math.comb(SAMPLES, differing) * (1 - share) ** differing * share ** (SAMPLES - differing) * bits[: len(chances)]
        for _ in range(2):  # a flip adds an odd bit, or takes one away
            grown = np.zeros_like(bits)
            grown[1:] = (bits * (1 - odd))[:-1]
            grown[:-1] += (bits * odd)[1:]
            bits = grown
    beyond = 1 - np.cumsum(chances)
    return int(np.argmax(beyond < 1e-8))


def _signatures(text: Column) -> Column:
    """``n_shingles``, the digest ``high`` and ``low`` of the set, its band ``keys`` and its ``sketch``."""

    @F.pandas_udf("n_shingles long, high long, low long, keys array<long>, sketch array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Words()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = []
                for value in batch.iloc[at : at + 1000]:
                    found = shingles(value, known)
                    high, low = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64).tolist()
                    values = samples(found) if len(found) else None
                    rows.append((len(found), high, low, *((band_keys(values), odd_sketch(values)) if len(found) else (None, None))))
                yield pd.DataFrame(rows, columns=["n_shingles", "high", "low", "keys", "sketch"])

    return sign(text)


def _full_set(text: Column) -> Column:
    """The hashed shingles of a text."""

    @F.pandas_udf("array<long>")
    def hash_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Words()
        for batch in batches:
            yield pd.Series([shingles(value, known).view(np.int64) for value in batch], dtype=object)

    return hash_text(text)


def _close_pairs(members: DataFrame, hubs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of a band's hub and its other members whose sketches are close."""
    met = members.join(hubs, "band").where("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    left = sets.select(F.col("id").alias("a"), F.col("sketch").alias("left"), F.col("n_shingles").alias("na"))
    right = sets.select(F.col("id").alias("b"), F.col("sketch").alias("right"), F.col("n_shingles").alias("nb"))
    differing = F.aggregate(F.zip_with("left", "right", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    near = (differing <= most_differing_bits()) & (100 * F.least("na", "nb") >= SIMILARITY * F.greatest("na", "nb"))
    return met.distinct().join(right, "b").join(left, "a").where(near).select("a", "b")


def _confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough. Pairs of one text are dealt over several tasks."""
    busy = pairs.groupBy("a").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("parts"))
    dealt = pairs.join(busy, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int"))
    left = full.join(busy, full["id"] == busy["a"]).select("a", F.col("set").alias("left"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    both = dealt.join(full.select(F.col("id").alias("b"), F.col("set").alias("right")), "b").join(left, ["a", "part"])
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= SIMILARITY * (F.size("left") + F.size("right") - common)).select("a", "b")


def _common_sizes(found: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    _, columns, uses = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    shared = uses > 1
    rows, columns = rows[shared[columns]], (np.cumsum(shared) - 1)[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(found), len(found)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        own = slice(*np.searchsorted(columns, (start, start + COLUMNS)))
        present = np.zeros((len(found), COLUMNS), np.float32)
        present[rows[own], columns[own] - start] = 1
        common += present @ present.T
    return common.astype(np.int64)


def _joining_links(block: pd.DataFrame) -> pd.DataFrame:
    """Links that join the same groups as all links between the sets of a block do."""
    block = block.drop_duplicates("id")
    sketches = np.stack(block["sketch"].to_list()).view(np.uint64)
    roots, ids, sizes = block["root"].to_numpy(), block["id"].to_numpy(), block["set"].map(len).to_numpy()
    near = np.zeros((len(block), len(block)), bool)
    for i in range(len(block)):
        near[i] = (np.bitwise_count(sketches ^ sketches[i]).sum(axis=1) <= most_differing_bits()) & (roots != roots[i])
    likely = np.flatnonzero(near.any(axis=1))
    links = []
    if len(likely):
        common = _common_sizes(block["set"].iloc[likely].to_list())
        linked = (100 * common >= SIMILARITY * (sizes[likely][:, None] + sizes[likely] - common)) & near[np.ix_(likely, likely)]
        left = np.ones(len(likely), bool)
        for first in range(len(likely)):
            ahead = [first] if left[first] else []
            left[first] = False
            while ahead:
                at = ahead.pop()
                new = np.flatnonzero(linked[at] & left)
                left[new] = False
                ahead += new.tolist()
                links += [(ids[likely[at]], ids[likely[i]]) for i in new.tolist()]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links_inside(members: DataFrame, sets: DataFrame, full: DataFrame) -> DataFrame:
    """Links between members of bands with the same hub that are in different groups so far."""
    sized = members.join(sets.select("id", "n_shingles", "sketch"), "id")
    blocks = sized.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    dealt = sized.join(blocks, "hub").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("own")) | (F.col("blocks") == 1))
    paired = dealt.withColumn("other", F.explode(others))
    keyed = paired.select("hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "root", "sketch")
    return keyed.join(full, "id").groupBy("hub", "low", "high").applyInPandas(_joining_links, "a long, b long")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id, ``n_shingles``, ``component_id``, the group's smallest id, and ``kept``.

    ``kept`` is true for that one document of the group, and for rows without an id, which have no group.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    signed = texts.select("id", _signatures(F.col("text")).alias("found")).select("id", "found.*").checkpoint()
    named = signed.where("id is not null and n_shingles > 0")
    one = F.min_by(F.struct("n_shingles", "keys", "sketch"), "id").alias("one")
    sets = named.groupBy("high", "low").agg(F.min("id").alias("id"), one).select("high", "low", "id", "one.*").checkpoint()

    filed = sets.select("id", F.posexplode("keys").alias("at", "key")).select("id", F.xxhash64("at", "key").alias("band"))
    shared = filed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = filed.join(shared, "band")
    company = members.groupBy("id").agg(F.sum("n").alias("weight"))
    members = members.join(company, "id").select("band", "id", "weight").checkpoint()
    likely = texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id", "text"])
    full = likely.select("id", _full_set(F.col("text")).alias("set")).checkpoint()

    hubs = members.groupBy("band").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("hub"))
    links = _confirmed(_close_pairs(members, hubs, sets).checkpoint(), full).checkpoint()
    groups = connected_components(links)
    left = members.join(hubs, "band").where("id != hub").join(groups, members["id"] == groups["node"], "left")
    rooted = left.select("band", "hub", "id", F.coalesce("root", "id").alias("root"))
    unfinished = rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    # alike texts share many bands and so their hub, under which each text stands once
    unlinked = rooted.join(unfinished, "band", "left_semi").select("hub", "id", "root").distinct()
    more = _links_inside(unlinked, sets, full).distinct().checkpoint()
    groups = connected_components(links.union(more))
    named_groups = sets.join(groups, sets["id"] == groups["node"], "left").select("high", "low", F.coalesce("root", "id").alias("group"))
    grouped = signed.join(named_groups, ["high", "low"], "left").select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("group", "id")).alias("component_id"))
    return grouped.select(F.col("id").alias(doc_id), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def run_group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles overlap by 85 percent or more."""
    return similar_groups(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
