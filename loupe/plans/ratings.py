"""Jobs on star ratings of businesses: harsh and kind reviewers, and ratings month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.functions.parse import iso_date, whole_number_in
from loupe.sources.tables import read_table


def distinct_ratings(reviews: DataFrame, *cols: str | Column) -> DataFrame:
    """``cols`` and the whole ``rating`` from 1 to 5 of each review row; rows equal in every column count once.

    A fingerprint of the row stands in for its other columns, so no text is shuffled.
    """
    fingerprint = F.sha2(F.to_json(F.struct(*reviews.columns)), 256).alias("_row")
    rated = reviews.select(*cols, whole_number_in("stars", 1, 5).alias("rating"), fingerprint)
    return rated.where(F.col("rating").isNotNull()).distinct().drop("_row")


def reviewer_leanings(reviews: DataFrame) -> DataFrame:
    """Per user, the mean of their stars and of what others gave the same businesses.

    Ratings that no other user's rating can be held against are left out. Each user's ratings of a
    business are summed before they meet the sums of the business, so a busy user or business costs
    one row for each pair of the two.
    """
    own = distinct_ratings(reviews, "user_id", "business_id").groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    everyone = own.groupBy("business_id").agg(F.sum("n").alias("n_all"), F.sum("total").alias("total_all"))
    compared = own.join(everyone, "business_id").where(F.col("n_all") > F.col("n"))
    others_mean = (F.col("total_all") - F.col("total")) / (F.col("n_all") - F.col("n"))
    return compared.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum("total") / F.sum("n")).alias("own_stars"),
        (F.sum(F.col("n") * others_mean) / F.sum("n")).alias("others_stars"),
    )


def business_rating_trend(reviews: DataFrame, months: int = 12) -> DataFrame:
    """Ratings of each business and month, and of the ``months`` calendar months that end with it.

    Ratings are first summed by month, so the window over a business has one row for each of its months.
    """
    dated = distinct_ratings(reviews, "business_id", F.trunc(iso_date("date"), "month").alias("month")).where("month is not null")
    monthly = dated.groupBy("business_id", "month").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total"))
    number = F.year("month") * 12 + F.month("month")
    lately = Window.partitionBy("business_id").orderBy(number).rangeBetween(1 - months, 0)
    return monthly.select(
        "business_id", "month", "n_ratings",
        (F.col("total") / F.col("n_ratings")).alias("avg_stars"),
        F.sum("n_ratings").over(lately).alias("n_year"),
        (F.sum("total").over(lately) / F.sum("n_ratings").over(lately)).alias("avg_year"),
    )


def run_reviewer_leanings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviewer_leanings(read_table(spark, data_dir, "business_reviews"))


def run_business_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_rating_trend(read_table(spark, data_dir, "business_reviews"))


# Equivalent DuckDB SQL for the jobs above.
_RATINGS = """
WITH v AS (SELECT *, TRY_CAST(regexp_replace(stars, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS rating FROM (SELECT DISTINCT * FROM business_reviews)),
r AS (SELECT * FROM v WHERE rating IN (1, 2, 3, 4, 5))
"""

REVIEWER_LEANINGS_SQL = _RATINGS + """
, c AS (SELECT user_id, rating,
               sum(rating) OVER (PARTITION BY business_id) - sum(rating) OVER (PARTITION BY business_id, user_id) AS total,
               count(*) OVER (PARTITION BY business_id) - count(*) OVER (PARTITION BY business_id, user_id) AS n FROM r)
SELECT user_id, count(*)::BIGINT AS n_ratings, avg(rating) AS own_stars, avg(total / n) AS others_stars FROM c WHERE n > 0 GROUP BY user_id
"""

BUSINESS_RATING_TREND_SQL = _RATINGS + """
, d AS (SELECT business_id, rating, date_trunc('month', TRY_CAST(date AS DATE))::DATE AS month FROM r
        WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
m AS (SELECT business_id, month, count(*)::BIGINT AS n_ratings, avg(rating) AS avg_stars FROM d WHERE month IS NOT NULL GROUP BY ALL)
SELECT m.*, count(*)::BIGINT AS n_year, avg(rating) AS avg_year
FROM m JOIN d ON d.business_id = m.business_id AND d.month <= m.month AND d.month > m.month - INTERVAL 12 MONTH GROUP BY ALL
"""
