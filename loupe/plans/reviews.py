"""Product reviews kept as '^'-separated text lines.

A well-formed line has seven fields: product id, review id, title, review time
('MM D, YYYY'), verified flag, review text and rating. Lines with another field
count are set aside. Ratings are trimmed decimal numbers; the length and word
jobs only count ratings that are whole numbers from 1 to 5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.parse import decimal_number, month_day_year, whole_number_in, yes_no
from loupe.functions.text import length_in_words, word_tokens
from loupe.operators.filters import remove_words
from loupe.operators.ranking import sorted_small, top_k_by_group
from loupe.sources.files import read_numbered_lines, sql, write_lines
from loupe.sources.tables import read_table

FIELD_COUNT = 7


def _fields():
    return F.split(F.col("line"), r"\^", -1)


def parse_review_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed review records and the quarantine of lines without exactly seven fields.

    Fields are kept as written; review_date, verified and rating are parsed and
    are NULL where the text does not parse.
    """
    split = lines.withColumn("_f", _fields())
    ok = F.size("_f") == FIELD_COUNT
    reviews = split.where(ok).select(
        "source_file",
        "line_no",
        F.col("_f")[0].alias("product_id"),
        F.col("_f")[1].alias("review_id"),
        F.col("_f")[2].alias("title"),
        month_day_year(F.col("_f")[3]).alias("review_date"),
        yes_no(F.col("_f")[4]).alias("verified"),
        F.col("_f")[5].alias("review_text"),
        decimal_number(F.col("_f")[6]).alias("rating"),
    )
    quarantine = split.where(~ok).select("source_file", "line_no", "line")
    return reviews, quarantine


def ingest_review_lines(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Parse review lines; with ``out_dir``, write the typed table, the quarantine and counts.

    Writes ``<out_dir>/reviews`` (Parquet), ``<out_dir>/quarantine`` (Parquet,
    with file and position) and ``<out_dir>/counts`` (one text line per kind).
    """
    reviews, quarantine = parse_review_lines(lines)
    if out_dir is not None:
        reviews.write.mode("errorifexists").parquet(f"{out_dir}/reviews")
        quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
        spark = lines.sparkSession
        written = spark.read.parquet(f"{out_dir}/reviews").count()
        set_aside = spark.read.parquet(f"{out_dir}/quarantine").count()
        counts = spark.createDataFrame([(f"parsed\t{written}",), (f"quarantined\t{set_aside}",)], "value string")
        write_lines(counts.coalesce(1), f"{out_dir}/counts")
    return reviews


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw review lines from text files: source_file (file name), line_no (0-based), line."""
    return read_numbered_lines(spark, path).select("source_file", "line_no", "line")


def ingest_review_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Read review text files line by line and parse them (see :func:`ingest_review_lines`)."""
    return ingest_review_lines(read_review_files(spark, path), out_dir)


def rated_reviews(lines: DataFrame) -> DataFrame:
    """Seven-field lines whose rating is a whole number 1 to 5: product_id, rating, text."""
    split = lines.select(_fields().alias("_f"))
    return split.where(F.size("_f") == FIELD_COUNT).select(
        F.col("_f")[0].alias("product_id"),
        whole_number_in(F.col("_f")[6], 1, 5).alias("rating"),
        F.col("_f")[5].alias("text"),
    ).where(F.col("rating").isNotNull())


def avg_review_length(reviews: DataFrame, by: str = "rating") -> DataFrame:
    """Number of reviews and mean length in words for each value of ``by``.

    Sums and counts combine map-side, so a product holding a large share of
    the lines still sends one partial row per task through the shuffle.
    """
    return reviews.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg(length_in_words("text")).alias("avg_words")
    )


def review_length_report(lengths: DataFrame) -> DataFrame:
    """One printable line per rating: 'Rating: R; average length of review: A' (A to 6 decimals)."""
    return lengths.select(
        "rating",
        F.format_string("Rating: %d; average length of review: %.6f", "rating", "avg_words").alias("value"),
    )


def review_line_counts(lines: DataFrame) -> DataFrame:
    """Numbers of parsed and quarantined lines, in one pass over the lines."""
    ok = F.size(_fields()) == FIELD_COUNT
    counts = lines.agg(F.count_if(ok).cast("bigint").alias("parsed"), F.count_if(~ok).cast("bigint").alias("quarantined"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("parsed").alias("kind"), F.col("parsed").alias("n")),
        F.struct(F.lit("quarantined").alias("kind"), F.col("quarantined").alias("n")),
    )).alias("c")).select("c.kind", "c.n")


def top_words(reviews: DataFrame, stop_words: DataFrame, by: str = "rating", k: int = 10) -> DataFrame:
    """The k commonest non-stop words per group, ties to the word first in code-point order."""
    words = reviews.select(by, F.explode(word_tokens("text")).alias("word"))
    words = remove_words(words, "word", stop_words)
    counts = words.groupBy(by, "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_by_group(counts, [by], k, [F.col("n").desc(), F.col("word")])
    return ranked.select(by, F.col("rank").cast("int"), "word", "n")


# The per-rating statistic as an analyst writes it against a named view.
REVIEW_LENGTH_VIEW_QUERY = """
SELECT rating, count(*) AS n_reviews, avg(words) AS avg_words
FROM rated_review_lengths
GROUP BY rating
"""


def avg_review_length_sql(lines: DataFrame) -> DataFrame:
    """Mean review length per rating through Spark SQL over a temporary view of rated reviews."""
    view = rated_reviews(lines).select("rating", length_in_words("text").alias("words"))
    return sql(lines.sparkSession, REVIEW_LENGTH_VIEW_QUERY, rated_review_lengths=view)


def run_ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_review_lines(read_table(spark, data_dir, "review_lines"))


def run_avg_review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    lengths = avg_review_length(rated_reviews(read_table(spark, data_dir, "review_lines")), "rating")
    return sorted_small(lengths, "rating")


def run_avg_review_length_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_review_length(rated_reviews(read_table(spark, data_dir, "review_lines")), "product_id")


def run_avg_review_length_by_rating_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_small(avg_review_length_sql(read_table(spark, data_dir, "review_lines")), "rating")


def run_review_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lengths = avg_review_length(rated_reviews(read_table(spark, data_dir, "review_lines")), "rating")
    return sorted_small(review_length_report(lengths), "rating")


def run_quarantined_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_review_lines(read_table(spark, data_dir, "review_lines"))[1]


def run_review_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_line_counts(read_table(spark, data_dir, "review_lines"))


def run_top_words_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = rated_reviews(read_table(spark, data_dir, "review_lines"))
    return top_words(reviews, read_table(spark, data_dir, "stop_words"), "rating", 10)


# Equivalent DuckDB SQL for the jobs above, over tables registered under their names.
# DuckDB's lower() uses Unicode's simple case mapping; Spark uses the full one, which
# turns 'İ' into 'i' plus U+0307, so the SQL spells that mapping out before lower-casing.
_RATED_REVIEWS_SQL = r"""
WITH f AS (SELECT string_split(line, '^') AS p FROM review_lines),
t AS (SELECT p[1] AS product_id, p[6] AS text, regexp_replace(p[7], '^\s+|\s+$', '', 'g') AS r
      FROM f WHERE len(p) = 7),
v AS (SELECT product_id, text,
             CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(r AS DOUBLE) END AS x
      FROM t),
rated AS (SELECT product_id, CAST(x AS INTEGER) AS rating, text FROM v
          WHERE x BETWEEN 1 AND 5 AND x = floor(x))
"""

AVG_REVIEW_LENGTH_BY_RATING_SQL = _RATED_REVIEWS_SQL + r"""
SELECT rating, count(*)::BIGINT AS n_reviews,
       avg(greatest(1, len(regexp_extract_all(text, '[\p{L}\p{N}_]+')))) AS avg_words
FROM rated GROUP BY rating ORDER BY rating
"""

AVG_REVIEW_LENGTH_BY_PRODUCT_SQL = _RATED_REVIEWS_SQL + r"""
SELECT product_id, count(*)::BIGINT AS n_reviews,
       avg(greatest(1, len(regexp_extract_all(text, '[\p{L}\p{N}_]+')))) AS avg_words
FROM rated GROUP BY product_id
"""

TOP_WORDS_BY_RATING_SQL = _RATED_REVIEWS_SQL + r"""
, w AS (SELECT rating, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+')) AS word FROM rated),
c AS (SELECT rating, word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY rating ORDER BY n DESC, word) AS rk FROM c)
SELECT rating, CAST(rk AS INTEGER) AS rank, word, n::BIGINT AS n FROM r WHERE rk <= 10
"""

INGEST_REVIEW_LINES_SQL = r"""
WITH f AS (SELECT source_file, line_no, string_split(line, '^') AS p FROM review_lines),
t AS (SELECT *, regexp_replace(p[7], '^\s+|\s+$', '', 'g') AS r FROM f WHERE len(p) = 7)
SELECT source_file, line_no, p[1] AS product_id, p[2] AS review_id, p[3] AS title,
       CASE WHEN regexp_full_match(p[4], '([0-9]{1,2}) ([0-9]{1,2}), ([0-9]{4})')
            THEN TRY_CAST(regexp_replace(p[4], '^([0-9]{1,2}) ([0-9]{1,2}), ([0-9]{4})$', '\3-\1-\2') AS DATE) END
         AS review_date,
       CASE p[5] WHEN 'Y' THEN true WHEN 'N' THEN false END AS verified,
       p[6] AS review_text,
       CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(r AS DOUBLE) END AS rating
FROM t
"""

REVIEW_LENGTH_REPORT_SQL = _RATED_REVIEWS_SQL + r"""
, l AS (SELECT rating, avg(greatest(1, len(regexp_extract_all(text, '[\p{L}\p{N}_]+')))) AS a FROM rated GROUP BY rating)
SELECT rating, printf('Rating: %d; average length of review: %.6f', rating, a) AS value FROM l ORDER BY rating
"""

REVIEW_LINE_COUNTS_SQL = r"""
SELECT 'parsed' AS kind, count_if(len(string_split(line, '^')) = 7)::BIGINT AS n FROM review_lines
UNION ALL
SELECT 'quarantined', count_if(len(string_split(line, '^')) <> 7)::BIGINT FROM review_lines
"""

QUARANTINED_REVIEW_LINES_SQL = r"""
SELECT source_file, line_no, line FROM review_lines WHERE len(string_split(line, '^')) <> 7
"""
