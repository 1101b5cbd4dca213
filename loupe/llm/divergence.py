"""How far the sources of a language differ in their words, and which words set a source apart.

The terms of a language are its words in at least ``MIN_DOCS`` of its documents, counted exactly by a first pass. They are
split into shards, and a minimal perfect hash is built for each shard in tasks. A second pass over the documents
gets blocks of these hashes by broadcast and counts terms in dense arrays, one for each group of language and
source and each shard that it meets. Stored keys tell other words from terms.

A block holds about ``BLOCK_BYTES`` at most, whatever the vocabulary; a longer one takes a pass for each block.
Counts become smoothed shares in whole billionths, and all sums are whole numbers.

Terms are runs of letters, with all characters beyond ASCII taken as letters; only A-Z are lower-cased. Null texts,
languages and sources count as empty strings. Each row is a document of its own, repeated or not. Every group gets its
rows, also if none of its words is a term. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import pickle
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.llm.perfect_hash import PerfectHash
from loupe.session import checkpoint_root

MIN_DOCS = 10
TOP_TERMS = 10
SHARD_TERMS = 20_000
BLOCK_BYTES = 64_000_000
CELLS = 4_000_000  # counts that a task holds before it passes them on
LOOK_AFTER = 4_000  # documents whose words are gathered before they are looked up
MATRIX = 200_000  # shares of sources and terms that are compared at once

# Letters in lower case; every other ASCII character parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(LETTERS).split()


class _Shards:
    """The perfect hashes of one block, by language and part."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.parts = dict(zip(rows["lang"], rows["parts"].tolist(), strict=True))
        self.tables = {(lang, part): pickle.loads(packed) for lang, part, packed in zip(rows["lang"], rows["part"], rows["packed"], strict=True)}

    def slots(self, lang: str, names: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each part of a language: its number, the slots of the names that are its terms, and the places of those names."""
        parts = self.parts[lang]
        own = np.fromiter(map(crc32, names), np.int64, len(names)) % parts
        for part in range(parts):
            if table := self.tables.get((lang, part)):
                at = np.flatnonzero(own == part)
                found = table.numbers([names[i] for i in at.tolist()])
                yield part, found[found >= 0], at[found >= 0]


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many of the documents seen each word of a language occurs."""
    for batch in batches:
        for at in range(0, len(batch), LOOK_AFTER):
            seen: dict[str, Counter] = {}
            part = batch.iloc[at : at + LOOK_AFTER]
            for lang, text in zip(part["lang"], part["text"], strict=True):
                seen.setdefault(lang, Counter()).update(set(words(text)))
            for lang, found in seen.items():
                yield pd.DataFrame({"lang": [lang], "term": [[word.decode("utf-8") for word in found]], "docs": [list(found.values())]})


def _vocabulary(docs: DataFrame, min_docs: int) -> DataFrame:
    """The terms of each language with ``part`` and ``parts``, the shard that they belong to and how many there are."""
    listed = docs.select("lang", "text").mapInPandas(_document_counts, "lang string, term array<string>, docs array<long>")
    seen = listed.select("lang", F.inline(F.arrays_zip("term", "docs")))
    kept = seen.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("lang", "term").checkpoint()
    sizes = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    parts = F.ceil(F.col("n_terms") / SHARD_TERMS).alias("parts")
    return kept.join(sizes, "lang").select("lang", "term", "n_terms", parts, (F.crc32("term") % parts).alias("part"))


def _packed(shard: pd.DataFrame) -> pd.DataFrame:
    table = PerfectHash.build([term.encode("utf-8") for term in shard["term"]])
    terms = [table.key(number).decode("utf-8") for number in range(len(table))]
    return shard.iloc[:1][["lang", "parts", "part"]].assign(packed=[pickle.dumps(table)], terms=[terms])


def _recount(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """How often each group uses each term: a pass over the documents for each block of perfect hashes."""
    size = shards.agg(F.coalesce(F.sum(F.length("packed")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES)
    schema = "lang string, source string, part long, number array<long>, n array<long>"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = shards.where(F.pmod(F.xxhash64("lang", "part"), F.lit(blocks)) == block).drop("terms")
        sent = docs.sparkSession.sparkContext.broadcast(own.toPandas())

        def count(batches: Iterator[pd.DataFrame], sent: Broadcast = sent) -> Iterator[pd.DataFrame]:
            shards = _Shards(sent.value)
            dense: dict[tuple[str, str, int], np.ndarray] = {}

            def used() -> Iterator[pd.DataFrame]:
                for (lang, source, part), counts in dense.items():
                    at = np.flatnonzero(counts)
                    yield pd.DataFrame({"lang": [lang], "source": [source], "part": [part], "number": [at], "n": [counts[at]]})
                dense.clear()

            for batch in batches:
                for at in range(0, len(batch), LOOK_AFTER):
                    seen: dict[tuple[str, str], Counter] = {}
                    part = batch.iloc[at : at + LOOK_AFTER]
                    for lang, source, text in zip(part["lang"], part["source"], part["text"], strict=True):
                        if lang in shards.parts:
                            seen.setdefault((lang, source), Counter()).update(words(text))
                    for (lang, source), found in seen.items():
                        numbers = np.fromiter(found.values(), np.int64, len(found))
                        for number, slots, places in shards.slots(lang, list(found)):
                            counts = dense.get((lang, source, number))
                            if counts is None:
                                counts = dense[lang, source, number] = np.zeros(len(shards.tables[lang, number]), np.int64)
                            counts[slots] += numbers[places]
                if sum(map(len, dense.values())) > CELLS:
                    yield from used()
            yield from used()

        found = found.union(docs.mapInPandas(count, schema))
    slots = found.select("lang", "source", "part", F.inline(F.arrays_zip("number", "n")))
    counts = slots.groupBy("lang", "source", "part", "number").agg(F.sum("n").alias("n"))
    names = shards.select("lang", "part", F.posexplode("terms").alias("number", "term"))
    return counts.join(names, ["lang", "part", "number"]).select("lang", "source", "term", "n")


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term in billionths, a whole number. Decimals hold products beyond a long."""
    return F.expr(f"1 + cast(1000000000 as decimal(38, 0)) * ({count} + 2) div ({total} + 2 * n_terms)")


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Divergence of each pair of sources over some terms of a language. Rows without a term hold the share of an unused one."""
    bases = rows[rows["term"].isna()].sort_values("source")
    used = rows[rows["term"].notna()]
    column, _ = pd.factorize(used["term"])
    shares = np.repeat(bases["share"].to_numpy()[:, None], column.max(initial=-1) + 1, axis=1)
    shares[np.searchsorted(bases["source"], used["source"]), column] = used["share"]
    first, second = np.triu_indices(len(bases), 1)
    sums = [((shares[i] - shares[i + 1 :]) ** 2 // (shares[i] + shares[i + 1 :])).sum(axis=1) for i in range(len(bases))]
    names = bases["source"].to_numpy()
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[first], "item": names[second], "value": np.concatenate(sums)})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source differs from the others of its language, and the terms it uses more than the language does.

    ``part`` is ``pair``, with another source as ``item``, or ``term``, with one of the ``top_terms`` terms.
    Pairs are all listed, so their number grows with the square of a language's sources.
    """
    checkpoint_root(docs.sparkSession)
    read = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = _vocabulary(read, min_docs)
    shards = terms.groupBy("lang", "part").applyInPandas(_packed, "lang string, parts long, part long, packed binary, terms array<string>").checkpoint()
    counts = _recount(read, shards).checkpoint()

    sizes = terms.select("lang", "n_terms").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0)
    n_sources = groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
    groups = groups.join(n_sources, "lang").withColumn("deals", F.expr(f"1 + n_terms * n_sources div {MATRIX}")).checkpoint()

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))
    dealt = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "deals").alias("deal"))
    unused = F.when(F.col("n_terms") > 0, _share("0", "total")).otherwise(1).alias("share")
    bases = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), unused, F.explode(F.sequence(F.lit(0).cast("long"), F.col("deals") - 1)).alias("deal"))
    sums = dealt.union(bases).groupBy("lang", "deal").applyInPandas(_pair_sums, "lang string, source string, item string, value long")
    once = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = once.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("turned"))
    named = (F.when(F.col("turned"), F.col(b)).otherwise(F.col(a)).alias(a) for a, b in (("source", "item"), ("item", "source")))
    pairs = both.select("lang", *named, "value").select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    whole = groups.groupBy("lang").agg(F.sum("total").alias("all_words"))
    general = counts.groupBy("lang", "term").agg(F.sum("n").alias("uses")).join(whole, "lang").join(sizes, "lang")
    general = general.select("lang", "term", _share("uses", "all_words").alias("general"))
    raised = shares.join(general, ["lang", "term"]).where("share > general")
    value = F.expr("(share - general) * (share - general) div (share + general)").alias("value")
    typical = raised.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = typical.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(top)


def run_audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of each language by the words of all documents."""
    return source_divergence(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
