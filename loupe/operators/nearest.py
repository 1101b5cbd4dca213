"""Nearest neighbours on the globe, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Grids of cubes around the globe: the coarsest is one cube of side 4 (earth radii), and each has a quarter of the side before.
FINEST = 20


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two places given in degrees (haversine formula)."""

    def half_sine_squared(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    h = half_sine_squared(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_sine_squared(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _straight_line(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda s, x: s + x))


def _side(level: Column) -> Column:
    return F.pow(F.lit(4.0), 1 - level)


def nearest_place(places: DataFrame, group: str, key: str) -> DataFrame:
    """For each place, the nearest other of its group: ``key``, ``near`` (its key) and ``km``.

    ``places`` has ``lat`` and ``lon`` in degrees, and no two rows of a group at one place. Equal distances, to a
    micrometre, go to the smaller key. A place that is alone in its group gives no row.

    Places are filed under their cube in each grid. Another place in the finest shared cube bounds the
    distance to the nearest, and the search looks at the few cubes of about that size within the bound. A
    place is alone in the next finer cube, so few places look at any cube, however many lie in it.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    spot = F.array(F.cos(lat) * F.cos(lon) + 1, F.cos(lat) * F.sin(lon) + 1, F.sin(lat) + 1)
    located = places.select(group, F.col(key).alias("id"), "lat", "lon", spot.alias("spot"))
    level = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level")
    cube = F.transform("spot", lambda x: F.floor(x / _side(F.col("level"))))
    filed = located.select("*", level).withColumn("cube", cube)
    cube_key = [group, "level", "cube"]

    ends = filed.groupBy(cube_key).agg(*(f(F.struct("id", "spot")).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))))
    shared = filed.join(ends.where("low.id < high.id"), cube_key)
    other = F.when(F.col("low.id") == F.col("id"), F.col("high.spot")).otherwise(F.col("low.spot"))
    bound = F.min(_straight_line(F.col("spot"), other)) * (1 + 1e-9) + 1e-14
    bounded = shared.groupBy(group, "id", "lat", "lon", "spot").agg(bound.alias("bound"))

    # the finest grid whose cubes are twice as wide as the bound, so that at most two along each axis are in reach
    fitting = F.floor(1 - F.log2(2 * F.col("bound")) / 2).cast("int")
    reach = bounded.withColumn("level", F.greatest(F.lit(0), F.least(F.lit(FINEST), fitting)))
    for axis in range(3):
        lowest, highest = (F.floor((F.col("spot")[axis] + sign * F.col("bound")) / _side(F.col("level"))) for sign in (-1, 1))
        reach = reach.withColumn(f"c{axis}", F.explode(F.sequence(lowest, highest)))
    asked = reach.select(group, "level", F.array("c0", "c1", "c2").alias("cube"), *(F.col(c).alias(f"from_{c}") for c in ("id", "lat", "lon")))
    met = asked.join(filed.drop("spot"), cube_key).where("id <> from_id")
    km = great_circle_km(F.col("from_lat"), F.col("from_lon"), F.col("lat"), F.col("lon"))
    best = F.min(F.struct(F.round(km, 9).alias("rounded"), "id", km.alias("km"))).alias("best")
    return met.groupBy(F.col("from_id").alias(key)).agg(best).select(key, F.col("best.id").alias("near"), "best.km")
