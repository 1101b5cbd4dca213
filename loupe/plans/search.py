"""Searches that go beyond one term or a whole line: several terms at once, matching words, telling words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.parse import decimal_number
from loupe.functions.text import WORD, line_pieces
from loupe.sources.tables import read_table

TERMS = ("love", "hate", "murder", "faith")
PART_TERM = "hate"


@dataclass(frozen=True)
class Pattern:
    """A regular expression, and a literal text that every match holds, if there is one of use."""

    number: int
    expression: str
    literal: str = ""


PATTERNS = (
    Pattern(1, "hate(d|s|ful)", "hate"),
    Pattern(2, "(well|self)-[a-z]+", "l"),
    Pattern(3, "[A-Za-z0-9._-]+@[A-Za-z0-9-]+[.][a-z]+", "@"),
    Pattern(4, "[0-9][0-9][0-9][0-9]"),
)
RUN = 3  # letters in an entry of the table of runs


def search_term_counts(lines: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """For each term, the lines and the space-separated tokens that contain it, counted in one scan."""

    def counts(term: str) -> F.Column:
        found = F.col("line").contains(term)
        tokens = F.when(found, F.size(F.filter(F.split("line", " "), lambda token: token.contains(term))))
        return F.struct(F.lit(term).alias("term"), F.count_if(found).alias("n_lines"), F.coalesce(F.sum(tokens), F.lit(0)).alias("n_tokens"))

    return lines.agg(F.array(*map(counts, terms)).alias("counts")).select(F.inline("counts"))


def corpus_matched_parts(files: DataFrame, term: str = PART_TERM) -> DataFrame:
    """Runs of ASCII letters that contain ``term``, with their line and their number in it, both from 1."""
    lines = files.where(F.col("text").contains(term)).select("path", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    runs = F.regexp_extract_all("line", F.lit("[A-Za-z]++"), F.lit(0))
    parts = lines.where(F.col("line").contains(term)).select(
        "path", (F.col("at") + 1).cast("long").alias("line_no"), F.posexplode(F.filter(runs, lambda run: run.contains(term))).alias("match", "part")
    )
    return parts.select("path", "line_no", (F.col("match") + 1).alias("match_no"), "part")


def letter_runs(files: DataFrame) -> DataFrame:
    """The different runs of three characters in each file: a table to store once and to search often."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length("text") - RUN + 1, F.lit(1))), lambda at: F.substring("text", at, RUN))
    return files.select("path", F.explode(F.array_distinct(runs)).alias("run")).where(F.length("run") == RUN)


def _files_with(files: DataFrame, pattern: Pattern, runs: DataFrame | None) -> DataFrame:
    """Files that may match: those that hold the pattern's literal text, found through its runs where they are known."""
    wanted = {pattern.literal[i : i + RUN] for i in range(len(pattern.literal) - RUN + 1)}
    if runs is not None and wanted:
        known = runs.where(F.col("run").isin(*wanted)).groupBy("path").agg(F.count_distinct("run").alias("n"))
        files = files.join(known.where(F.col("n") == len(wanted)), "path", "left_semi")
    return files.where(F.col("text").contains(pattern.literal))


def corpus_pattern_matches(files: DataFrame, patterns: Sequence[Pattern] = PATTERNS, runs: DataFrame | None = None) -> DataFrame:
    """Lines, numbered from 1, that match each pattern.

    Without ``runs`` one scan tests all patterns. With the stored table of :func:`letter_runs`, each pattern reads only
    the files that hold all runs of its literal text; a pattern without a run of three characters reads all.
    """
    if runs is not None:
        parts = (corpus_pattern_matches(_files_with(files, pattern, runs), [pattern]) for pattern in patterns)
        return reduce(DataFrame.union, parts)
    likely = reduce(Column.__or__, (F.col("text").contains(p.literal) for p in patterns))
    lines = files.where(likely).select("path", F.posexplode(line_pieces("text")).alias("at", "line"))
    numbers = F.array_compact(F.array(*(F.when(F.col("line").contains(p.literal) & F.col("line").rlike(p.expression), p.number) for p in patterns)))
    return lines.select(F.explode(numbers).alias("pattern_no"), "path", (F.col("at") + 1).cast("bigint").alias("line_no"), "line")


def rating_word_contrast(reviews: DataFrame) -> DataFrame:
    """How much more often each word occurs in one-star than in five-star reviews.

    A review counts once for each different word. One is added to every count, so ``ratio`` is
    defined for words that only one side uses.
    """
    stars = decimal_number("stars")
    rated = reviews.where(stars.isin(1.0, 5.0) & F.col("text").isNotNull()).select((stars == 1).alias("bad"), "text")
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    n_one, n_five = F.count_if(F.col("bad")), F.count_if(~F.col("bad"))
    counts = rated.select("bad", F.explode(words).alias("word")).groupBy("word").agg(n_one.alias("n_one"), n_five.alias("n_five"))
    all_one, all_five = rated.agg(n_one).scalar(), rated.agg(n_five).scalar()
    ratio = ((F.col("n_one") + 1) / (all_one + 1)) / ((F.col("n_five") + 1) / (all_five + 1))
    return counts.withColumn("ratio", ratio)


def run_search_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_term_counts(read_table(spark, data_dir, "book_lines"))


def run_corpus_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_pattern_matches(read_table(spark, data_dir, "topic_files"))


def run_corpus_matched_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_matched_parts(read_table(spark, data_dir, "topic_files"))


def run_rating_word_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_word_contrast(read_table(spark, data_dir, "business_reviews"))


# Equivalent DuckDB SQL for the jobs above.
SEARCH_TERM_COUNTS_SQL = """
SELECT term, count_if(contains(line, term))::BIGINT AS n_lines,
       coalesce(sum(len(list_filter(string_split(line, ' '), lambda x: contains(x, term)))), 0)::BIGINT AS n_tokens
FROM (VALUES ('love'), ('hate'), ('murder'), ('faith')) v(term) CROSS JOIN book_lines GROUP BY term
"""

CORPUS_MATCHED_PARTS_SQL = r"""
WITH l AS (SELECT path, string_split(text, chr(10)) AS lines FROM topic_files),
n AS (SELECT path, unnest(range(1, len(lines) + 1)) AS line_no, unnest(lines) AS line FROM l),
p AS (SELECT path, line_no, list_filter(regexp_extract_all(line, '[A-Za-z]+'), lambda x: contains(x, 'hate')) AS parts FROM n)
SELECT path, line_no, unnest(range(1, len(parts) + 1))::INTEGER AS match_no, unnest(parts) AS part FROM p
"""

# DuckDB lower-cases the dotted capital I to a plain i, so its full form is spelt out.
RATING_WORD_CONTRAST_SQL = r"""
WITH s AS (SELECT text, regexp_replace(stars, '^\s+|\s+$', '', 'g') AS stars FROM business_reviews WHERE text IS NOT NULL),
r AS (SELECT text, CAST(stars AS DOUBLE) = 1 AS bad FROM s WHERE regexp_full_match(stars, '[+]?0*[15](\.0*)?')),
w AS (SELECT bad, unnest(list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{N}_]+'), lambda x: lower(replace(x, 'İ', 'i' || chr(775)))))) AS word FROM r),
c AS (SELECT word, count_if(bad)::BIGINT AS n_one, count_if(NOT bad)::BIGINT AS n_five FROM w GROUP BY word)
SELECT *, ((n_one + 1) / (SELECT count_if(bad) + 1 FROM r)) / ((n_five + 1) / (SELECT count_if(NOT bad) + 1 FROM r)) AS ratio FROM c
"""

CORPUS_PATTERN_MATCHES_SQL = """
WITH l AS (SELECT path, unnest(string_split(regexp_replace(text, '\\n\\z', ''), chr(10))) AS line,
                  unnest(range(1, len(string_split(regexp_replace(text, '\\n\\z', ''), chr(10))) + 1)) AS line_no
           FROM topic_files WHERE text <> ''),
p(pattern_no, expression) AS (VALUES (1, 'hate(d|s|ful)'), (2, '(well|self)-[a-z]+'),
  (3, '[A-Za-z0-9._-]+@[A-Za-z0-9-]+[.][a-z]+'), (4, '[0-9][0-9][0-9][0-9]'))
SELECT pattern_no::INTEGER AS pattern_no, path, line_no::BIGINT AS line_no, line FROM l JOIN p ON regexp_matches(line, expression)
"""
