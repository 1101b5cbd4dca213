"""Licence and rights notices, found with ordered signature rules.

Texts are turned into lower-case words parted by single spaces. A rule's pattern runs only
where its keyword occurs, and most texts hold no word of any keyword, so no pattern runs. Of overlapping finds, one that lies inside another is covered by it; if both span the
same words, the rule that comes first covers the other.

Null texts count as empty and have no finds. Everything is a column expression.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.llm.columns import bound
from loupe.llm.license_rules import rules

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MARK = "\u0001"  # never part of a word
PHRASES = ("cc-by", "gpl", "reserved")


def hints() -> list[str]:
    """The longest word of each keyword; a text without any of them has no finds."""
    return sorted({max(keyword.split(), key=len) for _, keyword, _ in rules()})


def _finds(words: Column, rank: Column, label: Column, pattern: Column) -> Column:
    """Spans of one rule: the first word of every match is marked, and its place is that word's index."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    marked = F.split(F.regexp_replace(words, whole, F.lit(MARK + "$0")), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith(MARK), i - 1)), lambda i: i.isNotNull())
    sizes = F.transform(F.regexp_extract_all(words, whole, F.lit(0)), lambda m: F.size(F.split(m, " ")))
    return F.zip_with(
        starts,
        sizes,
        lambda start, size: F.struct(
            start.alias("start"), (-start - size).alias("until"), rank.alias("rank"), label.alias("label")
        ),
    )


def licenses_of(text: Column) -> Column:
    """A struct ``n_words`` and ``finds``.

    Finds come by place: ``label``, first word ``start``, ``end`` (exclusive), and whether it is ``covered``.
    """
    table = F.array(
        *(F.struct(F.lit(i).alias("rank"), F.lit(a).alias("label"), F.lit(f" {k} ").alias("keyword"), F.lit(p).alias("pattern")) for i, (a, k, p) in enumerate(rules()))
    )
    nothing = F.expr("cast(array() as array<struct<label:string,start:int,end:int,covered:boolean>>)")

    def resolve(found: Column) -> Column:
        """By start, longest first: whatever ends no later than an earlier find lies inside one."""

        def add(done: Column, f: Column) -> Column:
            end = -f["until"]
            find = F.struct(f["label"].alias("label"), f["start"].alias("start"), end.alias("end"), (end <= done["reach"]).alias("covered"))
            return F.struct(F.greatest(done["reach"], end).alias("reach"), F.concat(done["finds"], F.array(find)).alias("finds"))

        start = F.struct(F.lit(0).alias("reach"), nothing.alias("finds"))
        return F.aggregate(F.array_sort(found), start, add, lambda done: done["finds"])

    def match(words: Column) -> Column:
        likely = F.filter(table, lambda r: F.contains(words, r["keyword"]))
        return resolve(F.flatten(F.transform(likely, lambda r: _finds(words, r["rank"], r["label"], r["pattern"]))))

    def scan(words: Column) -> Column:
        hinted = F.arrays_overlap(words, F.array(*map(F.lit, hints())))
        joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        finds = F.when(hinted, bound(joined, match)).otherwise(nothing)
        return F.struct(F.size(words).cast("long").alias("n_words"), finds.alias("finds"))

    return bound(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)), scan)


def run_scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: places of the three base phrases, and the labels of all finds."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = docs.select("doc_id", licenses_of(F.col("text")).alias("found")).select("doc_id", "found.*")
    base = F.filter("finds", lambda f: f["label"].isin(*PHRASES))
    kept = F.filter("finds", lambda f: f["label"].isin(*PHRASES) | ~f["covered"])

    def labels(finds: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda f: f["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda f: f["start"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(kept).alias("labels"),
        (1 - F.pow(F.lit(0.5), F.size(kept))).alias("score"),
    )
