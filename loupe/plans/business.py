"""Business listings and their reviews: cleaning, cuisine tagging, review statistics.

Listings arrive with quoted names and addresses, loosely written state codes
and ';'-separated categories. Reviews carry stars as text ('4', '4.0', 'n/a'),
free text with quotes and line breaks, and vote counts; some rows repeat and
some review ids come back with edited content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.parse import decimal_number, iso_date, whole_number_in
from loupe.functions.text import length_in_words
from loupe.operators.filters import label_by_rules
from loupe.plans.reviews import top_words
from loupe.sources.files import read_multiline_csv, write_csv
from loupe.session import scratch_path
from loupe.sources.tables import read_table

# The 50 US states and DC, as two-letter codes.
US_STATES = (
    "AL AK AZ AR CA CO CT DC DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM "
    "NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY"
).split()

# Cuisine rules, applied in this order; the last matching rule wins. First the
# name rules, then the category rules, all case-sensitive substring tests.
CUISINE_RULES = [
    ("name", ["Burgers", "Fries"], "American"),
    ("name", ["Burritos", "Tacos", "Tortillas", "Tamales"], "Hispanic"),
    ("name", ["Italian", "Pizza", "Pasta"], "Italian"),
    ("name", ["Japanese", "Sushi", "Sashimi", "Ramen", "Curry"], "Japanese"),
    ("name", ["Chinese", "Dumplings", "Fried Rice", "Noodles"], "Chinese"),
    ("name", ["Korean", "Kimchi"], "Korean"),
    ("name", ["African", "Pap"], "African"),
    ("categories", ["American"], "American"),
    ("categories", ["Mexican"], "Hispanic"),
    ("categories", ["Italian"], "Italian"),
    ("categories", ["Japanese"], "Japanese"),
    ("categories", ["Chinese"], "Chinese"),
    ("categories", ["Korean"], "Korean"),
    ("categories", ["African"], "African"),
]

# Marks missing text in CSV exports, so that empty text reads back as empty.
NULL_MARK = "\\N"

BUSINESS_REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars string, date string, text string, "
    "useful bigint, funny bigint, cool bigint"
)


def strip_quotes(col: str) -> F.Column:
    """The column with every double quote removed."""
    return F.translate(F.col(col), '"', "")


def business_states(businesses: DataFrame) -> DataFrame:
    """Rows per state value exactly as written (NULL is its own value)."""
    return businesses.groupBy("state").agg(F.count(F.lit(1)).alias("n"))


def us_restaurants(businesses: DataFrame) -> DataFrame:
    """Restaurants in the 50 states and DC, quotes stripped from name and address, no neighborhood."""
    kept = businesses.where(F.col("state").isin(US_STATES) & F.col("categories").contains("Restaurants"))
    return kept.withColumns({"name": strip_quotes("name"), "address": strip_quotes("address")}).select(
        "business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude",
        "stars", "review_count", "is_open", "categories",
    )


def tag_cuisine(restaurants: DataFrame) -> DataFrame:
    """Label restaurants with a cuisine by the ordered rules; NULL when none matches."""
    tagged = label_by_rules(restaurants, CUISINE_RULES, "cuisine")
    return tagged.select("business_id", "name", "state", "categories", "cuisine")


def cuisines_found(tagged: DataFrame) -> DataFrame:
    """Rows per cuisine label, NULL (no rule matched) included."""
    return tagged.groupBy("cuisine").agg(F.count(F.lit(1)).alias("n_rows"))


def per_business_reviews(reviews: DataFrame, distinct_ids: bool = False) -> DataFrame:
    """Review rows, star sum and star count per business, combined map-side.

    A business holding a large share of all reviews still ships one partial
    row per task; with ``distinct_ids`` the distinct count is planned as a
    two-level aggregate keyed by (business, review id), which spreads that
    business over many tasks.
    """
    stars = decimal_number("stars")
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(stars).alias("stars_sum"),
        F.count(stars).alias("stars_n"),
    ]
    if distinct_ids:
        aggs.append(F.count_distinct("review_id").alias("n_reviews"))
    return reviews.groupBy("business_id").agg(*aggs)


def cuisine_review_stats(tagged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per cuisine: distinct restaurants, their review rows and mean review stars.

    Reviews are reduced to one row per business before the join, so the join
    is one-to-one on business and never meets a skewed key.
    """
    restaurants = tagged.where(F.col("cuisine").isNotNull()).select("business_id", "cuisine").distinct()
    joined = restaurants.join(per_business_reviews(reviews), "business_id", "left")
    return joined.groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("n_restaurants"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_reviews"),
        (F.sum("stars_sum") / F.sum("stars_n")).alias("avg_stars"),
    )


def business_review_counts(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per listed business: name, review rows, distinct review ids and mean stars."""
    # repeated listing rows are copies, so distinct (id, name) pairs are one per business
    listed = businesses.select("business_id", strip_quotes("name").alias("name")).distinct()
    stats = per_business_reviews(reviews, distinct_ids=True)
    return listed.join(stats, "business_id", "left").select(
        "business_id",
        "name",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        (F.col("stars_sum") / F.col("stars_n")).alias("avg_stars"),
    )


def review_ids_by_business(reviews: DataFrame) -> DataFrame:
    """Sorted distinct review ids per business.

    Pairs are deduplicated first, keyed by (business, review id), so the
    repeated rows of a hot business are removed across many tasks before its
    list is assembled.
    """
    pairs = reviews.select("business_id", "review_id").distinct()
    return pairs.groupBy("business_id").agg(F.array_sort(F.collect_list("review_id")).alias("review_ids")).withColumn(
        "n", F.size("review_ids").cast("bigint")
    )


@dataclass
class IngestedReviews:
    reviews: DataFrame
    unparsed: DataFrame
    conflicting_ids: DataFrame


def ingest_business_reviews(raw: DataFrame) -> IngestedReviews:
    """Typed reviews with exact repeats removed, plus the rows and ids that need attention.

    ``unparsed`` holds rows whose non-empty stars or date did not parse;
    ``conflicting_ids`` lists review ids that occur with differing content.
    """
    distinct = raw.distinct()
    typed = distinct.select(
        "review_id", "user_id", "business_id",
        decimal_number("stars").alias("stars"),
        iso_date("date").alias("review_date"),
        "text", "useful", "funny", "cool",
    )
    unparsed = distinct.where(
        (F.col("stars").isNotNull() & decimal_number("stars").isNull())
        | (F.col("date").isNotNull() & iso_date("date").isNull())
    )
    conflicting = distinct.groupBy("review_id").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") > 1)
    return IngestedReviews(typed, unparsed, conflicting)


def read_business_reviews_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Business reviews from header CSV files with quoted multi-line text, under the declared schema.

    Pass the export's NULL marker (e.g. ``\\N``) as ``null_value`` to keep empty
    text apart from missing text.
    """
    return read_multiline_csv(spark, path, BUSINESS_REVIEW_SCHEMA, null_value=null_value)


def write_ingested(ingested: IngestedReviews, out_dir: str) -> None:
    """Write the typed table and both reports as Parquet under ``out_dir``."""
    ingested.reviews.write.mode("errorifexists").parquet(f"{out_dir}/reviews")
    ingested.unparsed.write.mode("errorifexists").parquet(f"{out_dir}/unparsed")
    ingested.conflicting_ids.write.mode("errorifexists").parquet(f"{out_dir}/conflicting_ids")


def rated_business_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with whole-number stars 1 to 5 and non-NULL text: stars (int), text."""
    return reviews.select(whole_number_in("stars", 1, 5).alias("stars"), "text").where(
        F.col("stars").isNotNull() & F.col("text").isNotNull()
    )


def review_length_by_stars(reviews: DataFrame) -> DataFrame:
    """Reviews and mean length in words per whole star value."""
    rated = rated_business_reviews(reviews)
    return rated.groupBy("stars").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg(length_in_words("text")).alias("avg_words"))


def labelled(reviews: DataFrame) -> DataFrame:
    """Add ``label``: the trimmed stars as a decimal number."""
    return reviews.withColumn("label", decimal_number("stars"))


def clean_reviews_for_training(reviews: DataFrame, stars: tuple[float, ...] = (2.0, 4.0)) -> DataFrame:
    """Training rows: stars among ``stars`` and text and all three vote counts present."""
    rows = labelled(reviews).where(
        F.col("label").isin(list(stars))
        & F.col("text").isNotNull()
        & F.col("useful").isNotNull()
        & F.col("funny").isNotNull()
        & F.col("cool").isNotNull()
    )
    return rows.select("review_id", "text", "label")


def extreme_reviews(reviews: DataFrame, stars: tuple[float, ...] = (1.0, 5.0)) -> DataFrame:
    """Text and label of reviews whose stars are among ``stars``; no other check."""
    return labelled(reviews).where(F.col("label").isin(list(stars))).select("text", "label")


EXPORT_SCHEMA = "text string, label double"


def export_extreme_reviews(reviews: DataFrame, out_dir: str, null_value: str | None = None) -> DataFrame:
    """Write one- and five-star text and label as headerless CSV into a new folder.

    Fails if the folder exists. With ``null_value`` missing text is written as
    that marker, so empty and missing text stay apart when read back.
    """
    rows = extreme_reviews(reviews)
    write_csv(rows, out_dir, header=False, mode="errorifexists", null_value=null_value)
    return rows


def read_export(spark: SparkSession, out_dir: str, null_value: str | None = None) -> DataFrame:
    """Read an export written by :func:`export_extreme_reviews` with the same quoting rules."""
    return read_multiline_csv(spark, out_dir, EXPORT_SCHEMA, header=False, null_value=null_value)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_reviews")


def _businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def run_business_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_states(_businesses(spark, data_dir))


def run_us_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return us_restaurants(_businesses(spark, data_dir))


def run_tag_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_cuisine(us_restaurants(_businesses(spark, data_dir)))


def run_cuisines_found(spark: SparkSession, data_dir: str) -> DataFrame:
    return cuisines_found(tag_cuisine(us_restaurants(_businesses(spark, data_dir))))


def run_cuisine_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = tag_cuisine(us_restaurants(_businesses(spark, data_dir)))
    return cuisine_review_stats(tagged, _reviews(spark, data_dir))


def run_business_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_review_counts(_businesses(spark, data_dir), _reviews(spark, data_dir))


def run_review_ids_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_ids_by_business(_reviews(spark, data_dir))


def run_ingest_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_business_reviews(_reviews(spark, data_dir)).reviews


def run_conflicting_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_business_reviews(_reviews(spark, data_dir)).conflicting_ids


def run_unparsed_business_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_business_reviews(_reviews(spark, data_dir)).unparsed


def run_business_review_length_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_length_by_stars(_reviews(spark, data_dir))


def run_top_words_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = rated_business_reviews(_reviews(spark, data_dir))
    return top_words(rated, read_table(spark, data_dir, "stop_words"), "stars", 10)


def run_clean_reviews_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews_for_training(_reviews(spark, data_dir))


def run_export_extreme_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export into a new folder under the checkpoint folder and return the rows read back from it."""
    out_dir = scratch_path(spark, "extreme-reviews")
    export_extreme_reviews(_reviews(spark, data_dir), out_dir, null_value=NULL_MARK)
    return read_export(spark, out_dir, null_value=NULL_MARK)


# Equivalent DuckDB SQL for the jobs above. DuckDB's lower() uses Unicode's simple case
# mapping; Spark uses the full one ('İ' becomes 'i' plus U+0307), so the SQL spells it out.
_STARS = (
    r"CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), "
    r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
    r"THEN TRY_CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END"
)
_US = ", ".join(f"'{s}'" for s in US_STATES)
_US_RESTAURANTS = f"""
us AS (SELECT business_id, replace(name, '"', '') AS name, replace(address, '"', '') AS address, city, state,
              postal_code, latitude, longitude, stars, review_count, is_open, categories
       FROM businesses WHERE state IN ({_US}) AND contains(categories, 'Restaurants'))
"""
_CUISINE_CASE = """CASE
  WHEN contains(categories, 'African') THEN 'African'
  WHEN contains(categories, 'Korean') THEN 'Korean'
  WHEN contains(categories, 'Chinese') THEN 'Chinese'
  WHEN contains(categories, 'Japanese') THEN 'Japanese'
  WHEN contains(categories, 'Italian') THEN 'Italian'
  WHEN contains(categories, 'Mexican') THEN 'Hispanic'
  WHEN contains(categories, 'American') THEN 'American'
  WHEN contains(name, 'African') OR contains(name, 'Pap') THEN 'African'
  WHEN contains(name, 'Korean') OR contains(name, 'Kimchi') THEN 'Korean'
  WHEN contains(name, 'Chinese') OR contains(name, 'Dumplings') OR contains(name, 'Fried Rice')
       OR contains(name, 'Noodles') THEN 'Chinese'
  WHEN contains(name, 'Japanese') OR contains(name, 'Sushi') OR contains(name, 'Sashimi')
       OR contains(name, 'Ramen') OR contains(name, 'Curry') THEN 'Japanese'
  WHEN contains(name, 'Italian') OR contains(name, 'Pizza') OR contains(name, 'Pasta') THEN 'Italian'
  WHEN contains(name, 'Burritos') OR contains(name, 'Tacos') OR contains(name, 'Tortillas')
       OR contains(name, 'Tamales') THEN 'Hispanic'
  WHEN contains(name, 'Burgers') OR contains(name, 'Fries') THEN 'American'
END"""
_TAGGED = f"WITH {_US_RESTAURANTS}, tagged AS (SELECT business_id, name, state, categories, {_CUISINE_CASE} AS cuisine FROM us)"

BUSINESS_STATES_SQL = "SELECT state, count(*)::BIGINT AS n FROM businesses GROUP BY state"

US_RESTAURANTS_SQL = f"WITH {_US_RESTAURANTS} SELECT * FROM us"

TAG_CUISINE_SQL = _TAGGED + " SELECT * FROM tagged"

CUISINES_FOUND_SQL = _TAGGED + " SELECT cuisine, count(*)::BIGINT AS n_rows FROM tagged GROUP BY cuisine"

CUISINE_REVIEW_STATS_SQL = _TAGGED + f"""
, r AS (SELECT DISTINCT business_id, cuisine FROM tagged WHERE cuisine IS NOT NULL),
s AS (SELECT business_id, {_STARS} AS v FROM business_reviews)
SELECT cuisine, count(DISTINCT r.business_id)::BIGINT AS n_restaurants, count(s.business_id)::BIGINT AS n_reviews,
       avg(v) AS avg_stars
FROM r LEFT JOIN s USING (business_id) GROUP BY cuisine
"""

BUSINESS_REVIEW_COUNTS_SQL = f"""
WITH b AS (SELECT DISTINCT business_id, replace(name, '"', '') AS name FROM businesses),
s AS (SELECT business_id, review_id, {_STARS} AS v FROM business_reviews)
SELECT business_id, name, count(s.business_id)::BIGINT AS n_rows, count(DISTINCT review_id)::BIGINT AS n_reviews,
       avg(v) AS avg_stars
FROM b LEFT JOIN s USING (business_id) GROUP BY business_id, name
"""

REVIEW_IDS_BY_BUSINESS_SQL = """
SELECT business_id, list_sort(list(DISTINCT review_id)) AS review_ids, count(DISTINCT review_id)::BIGINT AS n
FROM business_reviews GROUP BY business_id
"""

INGEST_BUSINESS_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, {_STARS} AS stars,
       CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS review_date,
       text, useful, funny, cool
FROM (SELECT DISTINCT * FROM business_reviews)
"""

_RATED = f"""
WITH s AS (SELECT {_STARS} AS v, text FROM business_reviews),
rated AS (SELECT CAST(v AS INTEGER) AS stars, text FROM s
          WHERE v BETWEEN 1 AND 5 AND v = floor(v) AND text IS NOT NULL)
"""

BUSINESS_REVIEW_LENGTH_BY_STARS_SQL = _RATED + r"""
SELECT stars, count(*)::BIGINT AS n_reviews,
       avg(greatest(1, len(regexp_extract_all(text, '[\p{L}\p{N}_]+')))) AS avg_words
FROM rated GROUP BY stars
"""

TOP_WORDS_BY_STARS_SQL = _RATED + r"""
, w AS (SELECT stars, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]+')) AS word
        FROM rated),
c AS (SELECT stars, word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY stars ORDER BY n DESC, word) AS rk FROM c)
SELECT stars, CAST(rk AS INTEGER) AS rank, word, n::BIGINT AS n FROM r WHERE rk <= 10
"""

CLEAN_REVIEWS_FOR_TRAINING_SQL = f"""
SELECT review_id, text, label FROM (SELECT *, {_STARS} AS label FROM business_reviews)
WHERE label IN (2.0, 4.0) AND text IS NOT NULL AND useful IS NOT NULL AND funny IS NOT NULL AND cool IS NOT NULL
"""

EXPORT_EXTREME_REVIEWS_SQL = f"""
SELECT text, label FROM (SELECT *, {_STARS} AS label FROM business_reviews) WHERE label IN (1.0, 5.0)
"""

CONFLICTING_REVIEW_IDS_SQL = """
SELECT review_id, count(*)::BIGINT AS versions FROM (SELECT DISTINCT * FROM business_reviews)
GROUP BY review_id HAVING count(*) > 1
"""

UNPARSED_BUSINESS_REVIEWS_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM business_reviews)
WHERE (stars IS NOT NULL AND ({_STARS}) IS NULL)
   OR (date IS NOT NULL AND NOT (regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL))
"""
