"""Plain-text books kept one row per line: search, word statistics, boilerplate removal.

Books start and end with edition boilerplate, which a table of literal patterns
identifies. Jobs follow the classic line tools: substring search, space-split
tokens, shell-style word frequency, sorted distinct lines and per-book tails.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.text import candidate_words, content_word, shell_words, space_tokens, word_tokens
from loupe.operators.filters import drop_blank, exclude_patterns, filter_text, remove_words
from loupe.operators.ranking import last_n_by_group, number_rows, top_k
from loupe.session import scratch_path
from loupe.sources.files import write_lines
from loupe.sources.tables import read_table

log = logging.getLogger(__name__)

SEARCH_TERM = "hate"
# A book line is identified by its book and position (repeated rows are copies).
LINE_KEY = ["book_id", "line_no"]


@dataclass
class SearchResult:
    matches: DataFrame
    n_matches: int
    first: tuple | None


def search_lines(lines: DataFrame, term: str = SEARCH_TERM) -> DataFrame:
    """Lines containing ``term`` as a case-sensitive substring."""
    return filter_text(lines, "line", term).select("book_id", "line_no", "line")


def search_and_write(lines: DataFrame, out_dir: str, term: str = SEARCH_TERM) -> SearchResult:
    """Write matching lines as text files, then report their number and the first match.

    The count and the first match come from one aggregate over the written
    files, so the search itself runs once.
    """
    matches = search_lines(lines, term)
    matches.select(F.concat_ws("\t", "book_id", F.col("line_no").cast("string"), "line").alias("value")).write.mode(
        "errorifexists"
    ).text(out_dir)
    written = lines.sparkSession.read.text(out_dir)
    parts = F.split("value", "\t", 3)
    summary = written.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(parts[0].alias("book_id"), parts[1].cast("bigint").alias("line_no"), parts[2].alias("line"))).alias(
            "first"
        ),
    ).first()
    first = tuple(summary["first"]) if summary["first"] is not None else None
    return SearchResult(matches, int(summary["n"]), first)


def search_summary(lines: DataFrame, term: str = SEARCH_TERM) -> DataFrame:
    """Number of matching lines and the first match (lowest book, then line), in one aggregate."""
    matches = search_lines(lines, term)
    first = F.min(F.struct("book_id", "line_no", "line"))
    got = matches.agg(F.count(F.lit(1)).alias("n_matches"), first.alias("first"))
    return got.select(
        "n_matches",
        F.col("first.book_id").alias("first_book_id"),
        F.col("first.line_no").alias("first_line_no"),
        F.col("first.line").alias("first_line"),
    )


def term_variants(lines: DataFrame, term: str = SEARCH_TERM, k: int = 20) -> DataFrame:
    """The k commonest space-separated tokens containing ``term``, with the total of all variants."""
    tokens = lines.select(F.explode(space_tokens("line")).alias("token"))
    variants = (
        tokens.where((F.col("token") != "") & F.col("token").contains(term))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = variants.agg(F.sum("n")).scalar()
    ranked = top_k(variants, k, [F.col("n").desc(), F.col("token")])
    return ranked.select(F.col("rank").cast("int"), "token", "n", total.cast("bigint").alias("total"))


def top_content_words(lines: DataFrame, stop_words: DataFrame, k: int = 100) -> DataFrame:
    """The k commonest alphabetic, non-stop content words (clitics stripped)."""
    tokens = lines.select(F.explode(candidate_words("line")).alias("token"))
    words = tokens.select(content_word("token").alias("word")).where(F.col("word").isNotNull())
    words = remove_words(words, "word", stop_words)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("word")]).select(F.col("rank").cast("int"), "word", "n")


def strip_boilerplate(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """Lines that hold no boilerplate pattern and at least one non-white-space character."""
    return drop_blank(exclude_patterns(lines, "line", patterns, key=LINE_KEY), "line")


def write_books(kept: DataFrame, out_dir: str) -> None:
    """Write kept lines as text, one folder per book, lines in order.

    Range partitioning on (book, line) keeps every part file in line order
    and lets a very long book span several files instead of one task.
    """
    ordered = kept.repartitionByRange("book_id", "line_no").sortWithinPartitions("book_id", "line_no")
    write_lines(ordered.select("book_id", "line"), out_dir, partition_by=["book_id"])


def word_frequency(lines: DataFrame, patterns: DataFrame | None = None, k: int = 30) -> DataFrame:
    """Shell-style word ranking: drop boilerplate, delete . , : ? ", lower-case ASCII, split at spaces."""
    if patterns is not None:
        lines = exclude_patterns(lines, "line", patterns, key=LINE_KEY)
    words = lines.select(F.explode(shell_words("line")).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("word")]).select(F.col("rank").cast("int"), "word", "n")


def sorted_unique_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their 1-based position in code-point order."""
    return number_rows(lines.select("line").distinct(), ["line"], "pos").select("line", "pos")


def sorted_unique_lines_ignore_case(lines: DataFrame) -> DataFrame:
    """One row per lower-cased line: the smallest original form and its sorted position."""
    classes = lines.groupBy(F.lower("line").alias("folded")).agg(F.min("line").alias("line"))
    return number_rows(classes, ["folded"], "pos").select("folded", "line", "pos")


def book_tail(lines: DataFrame, n: int = 10) -> DataFrame:
    """The last n lines of every book."""
    return last_n_by_group(lines, ["book_id"], "line_no", n).select("book_id", "line_no", "line")


def book_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every lower-cased word (letters, digits, underscore)."""
    words = lines.select(F.explode(word_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def run_search_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matching lines to a new folder below the session's shared folder, report them, and return them."""
    out_dir = scratch_path(spark, "matching-lines")
    found = search_and_write(_lines(spark, data_dir), out_dir)
    log.info("%d lines match, the first is %s; written to %s", found.n_matches, found.first, out_dir)
    return found.matches


def run_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_summary(_lines(spark, data_dir))


def run_term_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_variants(_lines(spark, data_dir))


def run_top_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_content_words(_lines(spark, data_dir), read_table(spark, data_dir, "stop_words"))


def run_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_frequency(_lines(spark, data_dir), read_table(spark, data_dir, "boilerplate_patterns"))


def run_sorted_unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_unique_lines(_lines(spark, data_dir))


def run_sorted_unique_lines_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_unique_lines_ignore_case(_lines(spark, data_dir))


def run_book_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_tail(_lines(spark, data_dir))


def run_strip_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the kept lines to a new folder below the session's shared folder, one folder for each book, and return them."""
    out_dir = scratch_path(spark, "stripped-books")
    kept = strip_boilerplate(_lines(spark, data_dir), read_table(spark, data_dir, "boilerplate_patterns"))
    kept = kept.select("book_id", "line_no", "line").checkpoint()
    write_books(kept, out_dir)
    return kept


def run_book_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_word_counts(_lines(spark, data_dir))


# Equivalent DuckDB SQL for the jobs above. DuckDB's lower() uses Unicode's simple
# case mapping; Spark uses the full one, which turns 'İ' into 'i' plus U+0307, so the
# SQL spells that mapping out before lower-casing.
SEARCH_LINES_SQL = r"""
SELECT book_id, line_no, line FROM book_lines WHERE contains(line, 'hate')
"""

TERM_VARIANTS_SQL = r"""
WITH t AS (SELECT unnest(string_split(line, ' ')) AS token FROM book_lines),
v AS (SELECT token, count(*) AS n FROM t WHERE token <> '' AND contains(token, 'hate') GROUP BY token),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, token) AS rk FROM v)
SELECT CAST(rk AS INTEGER) AS rank, token, n::BIGINT AS n, (SELECT sum(n) FROM v)::BIGINT AS total
FROM r WHERE rk <= 20
"""

TOP_CONTENT_WORDS_SQL = r"""
WITH c AS (SELECT unnest(regexp_extract_all(line, '[\p{L}\p{N}]+(?:[''-][\p{L}\p{N}]+)*')) AS w FROM book_lines),
s AS (SELECT regexp_replace(w, '(?i:n''t|''s|''re|''ve|''ll|''d|''m)$', '') AS w FROM c),
l AS (SELECT lower(replace(w, 'İ', 'i' || chr(775))) AS word FROM s WHERE regexp_full_match(w, '\p{L}+')),
k AS (SELECT word FROM l WHERE word NOT IN (SELECT word FROM stop_words)),
n AS (SELECT word, count(*) AS n FROM k GROUP BY word),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rk FROM n)
SELECT CAST(rk AS INTEGER) AS rank, word, n::BIGINT AS n FROM r WHERE rk <= 100
"""

_NON_BOILERPLATE_SQL = r"""
WITH p AS (SELECT pattern FROM boilerplate_patterns WHERE regexp_matches(pattern, '\S')),
keep AS (SELECT * FROM book_lines b WHERE NOT EXISTS (SELECT 1 FROM p WHERE contains(b.line, p.pattern)))
"""

WORD_FREQUENCY_SQL = _NON_BOILERPLATE_SQL + r"""
, w AS (SELECT unnest(string_split(translate(translate(line, '.,:?"', ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')) AS word FROM keep),
n AS (SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rk FROM n)
SELECT CAST(rk AS INTEGER) AS rank, word, n::BIGINT AS n FROM r WHERE rk <= 30
"""

STRIP_BOILERPLATE_LINES_SQL = _NON_BOILERPLATE_SQL + r"""
SELECT book_id, line_no, line FROM keep WHERE regexp_matches(line, '\S')
"""

SORTED_UNIQUE_LINES_SQL = r"""
SELECT line, row_number() OVER (ORDER BY line)::BIGINT AS pos FROM (SELECT DISTINCT line FROM book_lines)
"""

SORTED_UNIQUE_LINES_IGNORE_CASE_SQL = r"""
SELECT folded, line, row_number() OVER (ORDER BY folded)::BIGINT AS pos
FROM (SELECT lower(replace(line, 'İ', 'i' || chr(775))) AS folded, min(line) AS line FROM book_lines GROUP BY 1)
"""

BOOK_TAIL_SQL = r"""
SELECT book_id, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY line_no DESC) AS rk FROM book_lines
) WHERE rk <= 10
"""

BOOK_WORD_COUNTS_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+')) AS word FROM book_lines)
GROUP BY word
"""

SEARCH_SUMMARY_SQL = r"""
SELECT count(*)::BIGINT AS n_matches, min(book_id) FILTER (WHERE rk = 1) AS first_book_id,
       min(line_no) FILTER (WHERE rk = 1) AS first_line_no, min(line) FILTER (WHERE rk = 1) AS first_line
FROM (SELECT *, row_number() OVER (ORDER BY book_id, line_no) AS rk FROM book_lines WHERE contains(line, 'hate'))
"""
