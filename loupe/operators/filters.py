"""Row filters: text matching, blanks, word lists, pattern lists and rule labels."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a pattern that serve as its join key.
PREFIX_LENGTH = 8
# 64-bit words of the table that tells where a pattern may begin.
TABLE_WORDS = 1024


def filter_text(df: DataFrame, col: str, pattern: str, regex: bool = False) -> DataFrame:
    """Keep rows whose column contains ``pattern`` (case-sensitive, unanchored)."""
    c = F.col(col)
    return df.where(c.rlike(pattern) if regex else c.contains(pattern))


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows that are empty or white space only."""
    return df.where(F.col(col).rlike(r"\S"))


def remove_words(df: DataFrame, col: str, words: DataFrame, word_col: str = "word") -> DataFrame:
    """Drop every occurrence of a listed word; NULL is no listed word and stays.

    Spark broadcasts the list if it is small and shuffles both sides if not.
    """
    listed = words.select(F.col(word_col).alias("_listed")).distinct()
    return df.join(listed, F.col(col) == F.col("_listed"), "left_anti")


def _contains_any(c: Column, patterns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | c.contains(p)
    return cond


def _table_place(prefix: Column | str) -> Column:
    return F.pmod(F.xxhash64(prefix), F.lit(64 * TABLE_WORDS)).cast("int")


def _prefix_table(known: DataFrame) -> Column:
    """``TABLE_WORDS`` words of 64 bits, with a bit set for the first characters of each pattern."""
    place = _table_place("_prefix")
    rows = known.select(F.shiftright(place, 6).alias("word"), (place % 64).alias("bit")).distinct().collect()  # at most as many as bits
    words = [0] * TABLE_WORDS
    for row in rows:
        words[row["word"]] |= 1 << row["bit"]
    signed = (word - (1 << 64) if word >> 63 else word for word in words)
    return F.from_json(F.lit(json.dumps(list(signed))), "array<bigint>")


def exclude_patterns(
    df: DataFrame, col: str, patterns: DataFrame, pattern_col: str = "pattern", key: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows containing any literal pattern; empty and white-space-only patterns are ignored.

    A table of bits, as large for five thousand patterns as for one, tells inside the row at which places
    a pattern may begin. What follows these places meets the patterns that begin alike in an equi-join,
    and is then compared in full. Rows with a hit are anti-joined away by ``key`` (columns without
    NULLs that identify a row; rows sharing a key must be copies). Without a key, a SHA-256
    fingerprint of the whole row serves as one.
    """
    prefix = F.substring(pattern_col, 1, PREFIX_LENGTH)
    known = patterns.where(F.col(pattern_col).rlike(r"\S")).select(F.col(pattern_col).alias("_pattern"), prefix.alias("_prefix"))
    sizes = known.agg(F.collect_set(F.length("_prefix")).alias("prefixes"), F.max(F.length("_pattern")).alias("longest")).first()
    if not sizes["prefixes"]:
        return df
    if key is None:
        keyed = df.withColumn("_row_fingerprint", F.sha2(F.to_json(F.struct(*df.columns)), 256))
        return exclude_patterns(keyed, col, patterns, pattern_col, ["_row_fingerprint"]).drop("_row_fingerprint")
    likely = likely_places(df.where(F.col(col) != ""), col, known, sorted(sizes["prefixes"]), key)
    rest = F.substring(F.col(col), F.col("_at"), F.lit(sizes["longest"])).alias("_rest")
    begun = likely.select(*key, rest, F.expr(f"substring(`{col}`, _at, _size)").alias("_prefix"))
    hits = begun.join(known.distinct(), "_prefix").where(F.col("_rest").startswith(F.col("_pattern"))).select(*key).distinct()
    return df.join(hits, list(key), "left_anti")


def likely_places(df: DataFrame, col: str, known: DataFrame, sizes: Sequence[int], key: Sequence[str]) -> DataFrame:
    """Places ``_at`` of the texts where a pattern may begin, with the ``_size`` of the beginning that says so."""
    table = _prefix_table(known)

    def may_begin(size: int) -> Column:
        def test(at: Column) -> Column:
            place = _table_place(F.substring(F.col(col), at, F.lit(size)))
            return F.call_function("shiftright", table[F.shiftright(place, 6)], place % 64).bitwiseAND(F.lit(1)) == 1

        places = F.filter(F.sequence(F.lit(1), F.length(col)), test)
        return F.transform(places, lambda at: F.struct(at.alias("_at"), F.lit(size).alias("_size")))

    return df.select(*key, col, F.inline(F.concat(*map(may_begin, sizes))))


def label_by_rules(df: DataFrame, rules: Sequence[tuple[str, Sequence[str], str]], out: str) -> DataFrame:
    """Apply ordered ``(column, substrings, label)`` rules; the last matching rule wins.

    Matching is a case-sensitive substring test. The rules compile to one CASE
    expression checked in reverse order, so no row is relabelled twice.
    """
    expr = None
    for column, needles, label in reversed(list(rules)):
        cond = _contains_any(F.col(column), list(needles))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(out, expr if expr is not None else F.lit(None).cast("string"))
