"""Near-duplicate texts by SimHash fingerprints, with a pigeonring filter.

A fingerprint has 64 bits. Two texts are linked if their fingerprints differ in two bits at most.
The bits form a ring of five segments. If the differences add up to two, some segment begins a
chain in which the first ``l`` segments never differ in more than ``2 * l / 5`` bits. The first two
of such a chain are equal, so they are the join key; the longer chains' budgets prune the
candidates, and the whole ring is the Hamming check itself.

Where many fingerprints share a key, pairs would grow with the square of their number. There,
each fingerprint files itself and every copy with one bit flipped; two fingerprints that share
an entry differ in two bits at most, and each is linked to the smallest one only.

Null and wordless texts have the fingerprint 0 and are linked like any others. Repeated rows keep
their rows; rows without an id never name a group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.components import connected_components
from loupe.session import checkpoint_root

SHINGLE = 3
MAX_BITS = 2
SEGMENTS = (13, 13, 13, 13, 12)
CROWD = 50  # fingerprints under one key, beyond which they are linked without pairs
PIECE = 100_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64 majority bits of the shingles' hashes, as a signed integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle, len(words))
    stops = (ends[width - 1 :] - 1).tolist()
    starts = [0, *ends[: len(words) - width].tolist()]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), PIECE):
        part = zip(starts[at : at + PIECE], stops[at : at + PIECE], strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in part], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts)).view(">i8")[0])


def fingerprint_of(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(value, shingle) for value in batch], dtype="int64")

    return compute(text)


def _chain(start: int, length: int) -> int:
    """The bits of ``length`` consecutive segments of the ring, as a signed mask."""
    mask = 0
    for i in range(start, start + length):
        low = sum(SEGMENTS[: i % len(SEGMENTS)])
        mask |= ((1 << SEGMENTS[i % len(SEGMENTS)]) - 1) << low
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join the same distinct fingerprints (column ``print``) as all close pairs do."""
    ring = range(len(SEGMENTS))
    chains = [F.struct(F.lit(i).alias("chain"), F.col("print").bitwiseAND(F.lit(_chain(i, 2))).alias("key")) for i in ring]
    filed = prints.select("print", F.inline(F.array(*chains)))
    sizes = filed.groupBy("chain", "key").count().where("count > 1")
    shared = filed.join(sizes, ["chain", "key"])
    few, many = shared.where(F.col("count") <= CROWD), shared.where(F.col("count") > CROWD)

    differ = F.col("a").bitwiseXOR(F.col("b"))
    budgets = F.lit(True)
    for length in range(3, len(SEGMENTS) + 1):
        masks = F.array(*(F.lit(_chain(i, length)) for i in ring))
        budgets &= F.bit_count(differ.bitwiseAND(masks[F.col("chain")])) <= MAX_BITS * length // len(SEGMENTS)
    left, right = few.select("chain", "key", F.col("print").alias("a")), few.select("chain", "key", F.col("print").alias("b"))
    pairs = left.join(right, ["chain", "key"]).where("a < b").where(budgets).select("a", "b")

    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("print").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    entries = many.select("print").distinct().select("print", F.explode(F.concat(F.array("print"), flips)).alias("entry"))
    first = entries.groupBy("entry").agg(F.min("print").alias("a"), F.max("print").alias("last")).where("a != last")
    crowded = entries.join(first, "entry").where("print != a").select("a", F.col("print").alias("b"))
    return pairs.union(crowded).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row for each document: its id, ``fingerprint`` as hex digits, and ``component_id``, the group's smallest id."""
    checkpoint_root(docs.sparkSession)
    printed = docs.select(F.col(doc_id).alias("id"), fingerprint_of(F.col(text), shingle).alias("print")).checkpoint()
    prints = printed.groupBy("print").agg(F.min("id").alias("least"))
    groups = connected_components(fingerprint_links(prints.select("print")))
    rooted = prints.join(groups, prints["print"] == groups["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return printed.join(named.select("print", "component_id"), "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose fingerprints of three-word shingles differ in two bits at most."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
