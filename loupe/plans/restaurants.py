"""Jobs for restaurant pages: what else guests reviewed, the best of each state, and the nearest rival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.functions.parse import whole_number_in
from loupe.operators.cooccurrence import shared_members
from loupe.operators.filters import label_by_rules
from loupe.operators.nearest import nearest_place
from loupe.operators.ranking import top_k_by_group
from loupe.plans.business import CUISINE_RULES, TAG_CUISINE_SQL, US_RESTAURANTS_SQL, tag_cuisine, us_restaurants
from loupe.session import scratch_path
from loupe.sources.tables import read_table

# Three-star reviews that are added to each restaurant, so that a few reviews don't decide.
ADDED_REVIEWS = 5


def also_reviewed_restaurants(businesses: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """For each US restaurant, the ``k`` others with most reviewers in common; ties to the smaller id."""
    listed = us_restaurants(businesses).select("business_id", "name").distinct()
    seen = reviews.join(listed, "business_id", "left_semi").select("business_id", "user_id")
    pairs = shared_members(seen, "business_id", "user_id")
    both = pairs.select(F.inline(F.array(*(F.struct(F.col(x).alias("business_id"), F.col(y).alias("other_id"), "n_common") for x, y in ("ab", "ba")))))
    best = top_k_by_group(both, ["business_id"], k, [F.desc("n_common"), F.col("other_id")])
    names = listed.select(F.col("business_id").alias("other_id"), F.col("name").alias("other_name"))
    return best.join(names, "other_id").select("business_id", "rank", "other_id", "other_name", "n_common")


def restaurant_guide(businesses: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best restaurants of each state and cuisine by mean stars, with five three-star reviews added to each.

    Repeated review rows count once. Reviews are summed for each business before they meet the restaurants.
    """
    stars = whole_number_in("stars", 1, 5)
    totals = reviews.distinct().where(stars.isNotNull()).groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"), F.sum(stars).alias("total"))
    tagged = tag_cuisine(us_restaurants(businesses)).where("cuisine is not null").select("business_id", "name", "state", "cuisine").distinct()
    score = (F.col("total") + 3 * ADDED_REVIEWS) / (F.col("n_reviews") + ADDED_REVIEWS)
    rated = tagged.join(totals, "business_id").withColumn("score", score)
    best = top_k_by_group(rated, ["state", "cuisine"], k, [F.desc("score"), F.desc("n_reviews"), F.col("business_id")])
    return best.select("state", "cuisine", "rank", "business_id", "name", "n_reviews", "score")


def write_guide(guide: DataFrame, out_dir: str) -> None:
    """Write the guide with one folder for each state."""
    guide.repartition("state").sortWithinPartitions("state", "cuisine", "rank").write.partitionBy("state").parquet(out_dir)


def read_guide(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = "cuisine string, rank int, business_id string, name string, n_reviews bigint, score double, state string"
    return spark.read.schema(columns).parquet(out_dir).select("state", "cuisine", "rank", "business_id", "name", "n_reviews", "score")


def nearest_rival(businesses: DataFrame) -> DataFrame:
    """For each US restaurant, the nearest other one of its cuisine; equal distances go to the smaller id.

    Restaurants without a cuisine or a place on the globe are left out. Those that share a place are each
    other's rivals, so only places with a single restaurant are searched around.
    """
    tagged = label_by_rules(us_restaurants(businesses), CUISINE_RULES, "cuisine").where("cuisine is not null")
    located = tagged.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    # one spelling for each place: all longitudes meet at a pole, and 180 degrees east is 180 degrees west
    lon = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    place = ["cuisine", "lat", "lon"]
    listed = located.select("business_id", "cuisine", F.col("latitude").alias("lat"), lon.alias("lon")).distinct()
    first_two = top_k_by_group(listed, place, 2, [F.col("business_id")]).groupBy(place)
    places = first_two.agg(F.min("business_id").alias("first"), F.max("business_id").alias("second"))
    nearest = nearest_place(places, "cuisine", "first")
    neighbour = F.when(F.col("business_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    shared = F.col("first") < F.col("second")
    return listed.join(places, place).join(nearest, "first", "left").select(
        "business_id", "cuisine",
        F.when(shared, neighbour).otherwise(F.col("near")).alias("rival_id"),
        F.when(shared, 0.0).otherwise(F.col("km")).alias("km"),
    )


def run_also_reviewed_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_reviewed_restaurants(read_table(spark, data_dir, "businesses"), read_table(spark, data_dir, "business_reviews"))


def run_restaurant_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the guide to a new folder below the session's shared folder, and return it as read from there."""
    out_dir = scratch_path(spark, "restaurant-guide")
    write_guide(restaurant_guide(read_table(spark, data_dir, "businesses"), read_table(spark, data_dir, "business_reviews")), out_dir)
    return read_guide(spark, out_dir)


def run_nearest_rival(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_rival(read_table(spark, data_dir, "businesses"))


# Equivalent DuckDB SQL for the jobs above.
ALSO_REVIEWED_RESTAURANTS_SQL = f"""
WITH us AS ({US_RESTAURANTS_SQL}), listed AS (SELECT DISTINCT business_id, name FROM us),
seen AS (SELECT DISTINCT business_id, user_id FROM business_reviews SEMI JOIN listed USING (business_id)),
pairs AS (SELECT a.business_id, b.business_id AS other_id, count(*)::BIGINT AS n_common
          FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY n_common DESC, other_id)::INTEGER AS rank FROM pairs)
SELECT r.business_id, rank, other_id, name AS other_name, n_common
FROM ranked r JOIN listed ON other_id = listed.business_id WHERE rank <= 5
"""

RESTAURANT_GUIDE_SQL = f"""
WITH tagged AS ({TAG_CUISINE_SQL}), r AS (SELECT DISTINCT business_id, name, state, cuisine FROM tagged WHERE cuisine IS NOT NULL),
v AS (SELECT business_id, TRY_CAST(regexp_replace(stars, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS stars FROM (SELECT DISTINCT * FROM business_reviews)),
t AS (SELECT business_id, count(*)::BIGINT AS n_reviews, sum(stars) AS total FROM v WHERE stars IN (1, 2, 3, 4, 5) GROUP BY ALL),
s AS (SELECT *, (total + 15) / (n_reviews + 5) AS score FROM r JOIN t USING (business_id))
SELECT state, cuisine, row_number() OVER (PARTITION BY state, cuisine ORDER BY score DESC, n_reviews DESC, business_id)::INTEGER AS rank,
       business_id, name, n_reviews, score FROM s QUALIFY rank <= 10
"""

# Compares every two restaurants of a cuisine.
NEAREST_RIVAL_SQL = f"""
WITH tagged AS ({TAG_CUISINE_SQL}), r AS (
  SELECT DISTINCT business_id, cuisine, latitude AS lat, longitude AS lon FROM tagged JOIN businesses USING (business_id)
  WHERE cuisine IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT a.business_id, b.business_id AS rival_id, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
      FROM r a JOIN r b ON a.cuisine = b.cuisine AND a.business_id <> b.business_id),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY round(km, 9), rival_id) = 1)
SELECT business_id, cuisine, rival_id, km FROM r LEFT JOIN n USING (business_id)
"""
