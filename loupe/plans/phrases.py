"""Phrases of business reviews: words that stand side by side more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.text import WORD
from loupe.sources.tables import read_table


def word_pairs(texts: DataFrame, col: str) -> DataFrame:
    """``word1`` and ``word2`` for every two words that follow each other in a text, lower-cased."""
    # words are cut before lower-casing, which may add a mark that is part of no word
    words = texts.where(F.col(col).isNotNull()).select(F.transform(F.regexp_extract_all(F.col(col), F.lit(WORD), F.lit(0)), F.lower).alias("words"))
    rest = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, rest), F.slice("words", 2, rest), lambda a, b: F.struct(a.alias("word1"), b.alias("word2")))
    return words.select(F.inline(pairs))


def review_phrases(texts: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of each pair of neighbouring words, and how many times more these are than chance gives.

    Everything but the first count works on distinct pairs: the sums of a word come from them. No word is
    NULL; saying so makes the plans of all sums alike, so that Spark counts the pairs once for all.
    """
    found = word_pairs(texts, col).where("word1 is not null and word2 is not null")
    pairs = found.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("n"))
    first = pairs.groupBy("word1").agg(F.sum("n").alias("n1"))
    second = pairs.groupBy("word2").agg(F.sum("n").alias("n2"))
    total = first.agg(F.sum("n1").cast("double")).scalar()
    lift = F.col("n") * total / (F.col("n1").cast("double") * F.col("n2"))
    return pairs.join(first, "word1").join(second, "word2").select("word1", "word2", "n", lift.alias("lift"))


def run_review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_phrases(read_table(spark, data_dir, "business_reviews"))


# Equivalent DuckDB SQL. Its lower() maps a dotted capital I to one letter, so that one is spelt out.
REVIEW_PHRASES_SQL = """
WITH w AS (SELECT list_transform(regexp_extract_all(text, '[\\p{L}\\p{N}_]+'), lambda x: lower(replace(x, chr(304), 'i' || chr(775)))) AS words
           FROM business_reviews WHERE text IS NOT NULL),
p AS (SELECT unnest(list_zip(words[:len(words) - 1], words[2:])) AS p FROM w WHERE len(words) > 1),
c AS (SELECT p[1] AS word1, p[2] AS word2, count(*)::BIGINT AS n FROM p GROUP BY ALL)
SELECT word1, word2, n, n * (sum(n) OVER ())::DOUBLE / ((sum(n) OVER (PARTITION BY word1))::DOUBLE * sum(n) OVER (PARTITION BY word2)) AS lift FROM c
"""
